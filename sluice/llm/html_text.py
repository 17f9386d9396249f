"""Main text of web pages, by a vote of each host's pages on where it stands.

Pages of one host share a template, but a single page can mislead: a long
comment or a short article looks like something else. So every page first scores
its own containers and votes for the path of the best one, written as tags and
classes without numbers. The path with most votes on a host then says where the
text of all its pages is read; pages that lack it use their own best container.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from .common import col, stored, without

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article body div main section table tbody td tr".split())
#: Never part of an article's text.
DROPPED = frozenset(
    "aside audio button canvas dialog footer form head iframe map menu nav noscript object script select style svg template textarea video".split()
)
#: Words in a class or id that mark what surrounds an article.
AROUND = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus
    footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion
    recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe teaser teasers toolbar widget""".split()
)
#: Behind these words a class tells what an element has or lacks, not what it is.
HAVING = frozenset("has have having no with without".split())
#: Words that make a class tell how a page is set up, such as ``comments-open``.
STATES = frozenset("closed disabled enabled off on open".split())
#: Words that mark what readers wrote.
REMARKS = frozenset("comment comments discussion disqus replies respond".split())
#: Words in a class or id that mark the text itself.
TEXTUAL = frozenset("article articlebody body content entry main post story text".split())
#: Elements that hold running text.
TOLD = frozenset("blockquote h1 h2 h3 h4 h5 h6 p".split())
#: An open element of the second kind is closed when one of the first starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME = re.compile(r"[a-z]+").findall
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def marks(names: str) -> set[str]:
    """The words of these classes and id that say an element surrounds the article."""
    found = set()
    for name in names.split():
        words = NAME(CAMEL.sub(" ", name).lower())
        if STATES.isdisjoint(words):
            found |= AROUND.intersection(words[: next((i for i, w in enumerate(words) if w in HAVING), len(words))])
    return found


class Page(HTMLParser):
    """Elements in page order, each with its parent, and the text blocks inside them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.labels, self.around, self.textual = ["#page"], [-1], [""], [set()], [False]
        self.hidden, self.open, self.unclosed = [False], [0], Counter()
        # Elements with equal paths have equal numbers.
        self.numbers: dict[tuple[int, str], int] = {}
        self.path_numbers = [0]
        self.blocks: list[tuple[int, str]] = []
        self.words: list[str] = []
        self.at = 0
        # Markup that is cut off at the end of the page is no text.
        cut = html.rfind("<")
        if cut > html.rfind(">") and re.match(r"[a-zA-Z/!?]", html[cut + 1 : cut + 2]):
            html = html[:cut]
        self.feed(html)
        self.close()
        self._end_block()
        self._settle()

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of a comment; an open one lasts to the end of the page."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def _end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                self.blocks.append((self.at, text))
            self.words = []

    def _close_to(self, place: int) -> None:
        for i in self.open[place:]:
            self.unclosed[self.tags[i]] -= 1
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE and not attrs and tag not in ("br", "a"):
            # Plain markup inside a block changes nothing.
            return
        if tag in VOID:
            if tag == "br":
                self.words.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        inline = tag in INLINE
        if not inline:
            self._end_block()
            shut = CLOSED_BY.get(tag, ())
            for place in range(len(self.open) - 1, 0, -1):
                name = self.tags[self.open[place]]
                if name == "p" or name in shut:
                    self._close_to(place)
                    break
                if name not in INLINE:
                    break
        about = dict(attrs)
        classes, own_id = about.get("class") or "", about.get("id") or ""
        names = set(NAME(CAMEL.sub(" ", f"{classes} {own_id}").lower())) if classes or own_id else set()
        style = (about.get("style") or "").replace(" ", "")
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.labels.append(".".join([tag, *dict.fromkeys("".join(NAME(c)) for c in classes.lower().split())]))
        self.path_numbers.append(self.numbers.setdefault((self.path_numbers[self.open[-1]], self.labels[-1]), len(self.numbers) + 1))
        self.hidden.append("hidden" in about or about.get("aria-hidden") == "true" or "display:none" in style)
        self.around.append(marks(f"{classes} {own_id}") if names & AROUND else set())
        self.textual.append(bool(names & TEXTUAL) or about.get("role") == "main")
        self.open.append(len(self.tags) - 1)
        self.unclosed[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if not self.unclosed[tag]:
            return
        for place in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[place]]
            if name == tag:
                return self._close_to(place)
            if tag in INLINE and name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.words:
            self.at = self.open[-1]
        self.words.append(data)

    def _settle(self) -> None:
        """Find out which elements are left out, and how much text each of the others holds."""
        n = len(self.tags)
        remark = [False] * n
        for i in range(1, n) if any(self.around) else ():
            remark[i] = remark[self.parents[i]] or not REMARKS.isdisjoint(self.around[i])
        # What holds the first article is no hidden element, whatever it says. Readers' comments are often articles too.
        first = next((i for i, t in enumerate(self.tags) if t in ("article", "main") and not remark[i]), 0)
        wraps = set(self._upwards(first))
        self.out, named, in_article = [False] * n, [False] * n, [False] * n
        for i in range(1, n):
            up, tag = self.parents[i], self.tags[i]
            in_article[i] = in_article[up] or tag in ("article", "main")
            left_out = tag in DROPPED or (tag == "header" and not in_article[up]) or (self.hidden[i] and i not in wraps)
            self.out[i] = self.out[up] or (left_out and tag not in ("html", "body"))
            named[i] = bool(self.around[i]) and tag not in ("html", "body")
        if any(named):
            self._leave_out(named, remark, in_article, first)
        self.held, links = [0] * n, [0] * n
        for at, text in self.blocks:
            if not self.out[at]:
                self.held[at] += len(text)
        for i in range(n - 1, 0, -1):
            self.held[self.parents[i]] += self.held[i]
            links[self.parents[i]] += self.held[i] if self.tags[i] == "a" else links[i]
        self.scores = [
            (h - k) * (1.3 if t == "article" else 1.2 if t == "main" or s else 0.9 if t in ("body", "html", "#page") else 1.0)
            for h, k, t, s in zip(self.held, links, self.tags, self.textual)
        ]

    def _upwards(self, at: int) -> Iterator[int]:
        while at > 0:
            yield at
            at = self.parents[at]

    def _leave_out(self, named: list[bool], remark: list[bool], in_article: list[bool], first: int) -> None:
        """Leave out elements named like surroundings, however long they are.

        If no paragraph, heading or article has text apart from them, the name
        misleads: the first article stays with what holds it, or without one the
        element with most text of its own. What readers wrote never stays.
        """
        owner, linked, own, told = [0] * len(named), [False] * len(named), Counter(), False
        for i in range(1, len(named)):
            up = self.parents[i]
            owner[i], linked[i] = i if named[i] else owner[up], linked[up] or self.tags[i] == "a"
        for at, text in self.blocks:
            if not (self.out[at] or linked[at] or remark[at]):
                own[owner[at]] += len(text)
                told = told or (not owner[at] and (in_article[at] or self.tags[at] in TOLD))
        kept = set()
        if not told and (first or not own[0]):
            kept = set(self._upwards(first or max(own, key=own.get, default=0)))
        for i in range(1, len(named)):
            self.out[i] = self.out[i] or self.out[self.parents[i]] or (named[i] and i not in kept)

    def path(self, at: int) -> str:
        labels = []
        while at > 0:
            labels.append(self.labels[at])
            at = self.parents[at]
        return "/".join(reversed(labels))

    def best(self, path: str | None = None) -> int:
        """The container with the highest score, the innermost of equals; with a path, among those it leads to."""
        found, most, wanted = 0, 0.0, 0
        for label in path.split("/") if path else ():
            wanted = self.numbers.get((wanted, label))
            if wanted is None:
                return 0
        for i in range(1, len(self.tags)):
            if self.tags[i] in CONTAINERS and self.scores[i] >= most and self.scores[i] > 0 and not self.out[i]:
                if not path or self.path_numbers[i] == wanted:
                    found, most = i, self.scores[i]
        return found

    def text(self, within: int) -> str:
        """The blocks inside an element, in page order."""
        inside = [False] * len(self.tags)
        inside[within] = True
        for i in range(within + 1, len(self.tags)):
            inside[i] = inside[self.parents[i]]
        return "\n\n".join(text for at, text in self.blocks if inside[at] and not self.out[at])


def main_text(html: str | None, path: str | None = None) -> str:
    """The text at a host's path, or else at the page's own best container."""
    if not html:
        return ""
    page = Page(html)
    return page.text((page.best(path) if path else 0) or page.best())


@F.arrow_udf(StructType().add("path", StringType()).add("score", DoubleType()))
def _ballot(pages: pa.Array) -> pa.Array:
    paths, scores = [], []
    for html in pages:
        page = Page(html.as_py() or "")
        at = page.best()
        paths.append(page.path(at) if at else None)
        scores.append(float(page.scores[at]) if at else 0.0)
    return pa.StructArray.from_arrays([pa.array(paths, pa.string()), pa.array(scores, pa.float64())], ["path", "score"])


@F.arrow_udf(StringType())
def _text_at(pages: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array([main_text(h.as_py(), p.as_py()) for h, p in zip(pages, paths)], pa.string())


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the ``path`` that most of its pages vote for; ``pages`` has ``host`` and ``html``."""
    votes = (
        pages.select("host", _ballot("html").alias("vote"))
        .filter("vote.path is not null")
        .groupBy("host", "vote.path")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("vote.score").alias("score"))
    )
    first = Window.partitionBy("host").orderBy(F.desc("pages"), F.desc("score"), "path")
    return votes.withColumn("place", F.row_number().over(first)).filter("place = 1").select("host", "path")


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the main text of each page in ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line. Null and empty pages, and
    pages without text, give the empty text. Pages without a ``url`` count as
    one host. An existing column ``text`` is replaced; repeated rows each get
    their row; an empty table gives none.
    """
    pages = without(pages, "text") if html.lower() != "text" else pages
    host = F.lower(F.regexp_extract(F.coalesce(col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?(?:www\.)?([^/:?#]*)", 1))
    rows = pages.select(F.struct(*(col(c) for c in pages.columns)).alias("row"), host.alias("host"), col(html).alias("html"))
    # Written out, so that its true size decides how it is joined.
    winners = stored(host_paths(rows.select("host", "html")), "host-paths")
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c.lower() != "text"]
    return rows.join(winners, "host", "left").select(*kept, _text_at("html", "path").alias("text"))
