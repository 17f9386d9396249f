import time

import pytest

from sluice.llm.html_text import extract_text, host_paths, main_text

# Made-up pages.
FULL = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/">Menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><div id="sidebar"><p>Other things to read that are rather long indeed.</p></div>
<div class="wrap"><article class="post comments-open"><header><h1>A title &amp; more</h1></header>
<p>First <b>bold</b> text,<br>next
   line.<p>Second &lt;p&gt; &eacute;&#233;</p><div class="ad-box">Buy!</div><ul><li>one<li>two</ul>
<form>Name <input></form><aside>Aside</aside><table><tr><td>cell<td>cell 2</table></article></div>
<section id="comments"><article><p>Nice one, says a reader at length, and goes on for longer than all of the article does, again and again.</p></article></section>
<footer>&copy; me</footer>"""
WANT = ["A title & more", "First bold text, next line.", "Second <p> éé", "one", "two", "cell", "cell 2"]


def test_page_without_its_surroundings():
    assert main_text(FULL).split("\n\n") == WANT


@pytest.mark.parametrize("html", [None, "", " ", "<html>", "<p", "</p></div>", "<!-- open", "<script>x", "&amp", "<nav>menu</nav>"])
def test_broken_pages(html):
    assert main_text(html) in ("", "&")


@pytest.mark.parametrize("name", ["page has-sidebar", "no-comments", "layout-with-sidebar", "hasSidebar", "text-widget", "widget"])
def test_text_in_an_element_named_like_its_surroundings(name):
    text = "A text that is the whole point of this page."
    small = '<div class="sidebar">Else</div>'
    assert main_text(f'<body><div class="{name}"><p>{text}</p>{small}</div>{small}</body>') == text


@pytest.mark.parametrize("share", [0.6, 0.9, 0.99])
@pytest.mark.parametrize("name", ["comment-list", "comments-area", "sidebar-widget", "comments", "sidebar"])
def test_long_surroundings_are_not_the_article(share, name):
    """The remarks are made up."""
    text = "A short article that says all there is to say."
    long = f"<article><p>{'I read it all and have much to add. ' * int(share / (1 - share) * 2)}</p></article>"
    around = f'<div class="{name}">{long * 3}</div>'
    for page in (f"<article><p>{text}</p></article>{around}", f"<article><p>{text}</p>{around}</article>", f"<div><p>{text}</p></div>{around}",
                 f"{around}<div><p>{text}</p></div>", f"<main><div><p>{text}</p></div>{around}</main>"):
        assert main_text(f"<html><body>{page}</body></html>") == text


def test_many_unmatched_tags():
    started = time.process_time()
    assert main_text("<div>" * 16_000 + "text" + "</section>" * 20_000) == "text"
    assert time.process_time() - started < 2


def test_open_comments():
    assert main_text("<script>var s='<!--';</script><article>Text</article>") == "Text"
    assert main_text("<article>Text</article><!-- open <p>no text</p> at all") == "Text"


def test_plain_and_long_pages():
    assert main_text("<p>just text</p><p>more</p>") == "just text\n\nmore"
    long = "<div>" * 3_000 + "deep" + "<p>x</p>" * 20_000
    assert main_text(long).startswith("deep\n\nx\n\nx")


def page(text, note=""):
    return f'<body><div class="box{len(text)} body"><p>{text}</p></div><div class="low"><p>{note}</p></div></body>'


def test_host_consensus_corrects_single_pages(spark):
    rows = [(i, "https://www.a.example/p", page(f"Article text number {i} that is long enough.", "note")) for i in range(8)]
    rows += [(8, "http://a.example:80/x", page("Short.", "A note below that is much longer than the article of this page."))]
    rows += [(9, "http://b.example/", "<body><main>Other host</main></body>"), (10, None, page("No url")), (11, None, None), (11, None, None)]
    df = spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id bigint, url string, html string, host string")
    got = extract_text(df)
    assert got.columns == ["page_id", "url", "html", "host", "text"]
    texts = {r.page_id: r.text for r in got.collect()}
    assert got.count() == len(rows)
    assert texts[8] == "Short." and texts[9] == "Other host" and texts[10] == "No url" and texts[11] == ""
    paths = {r.host: r.path for r in host_paths(df.selectExpr("lower(parse_url(url, 'HOST')) host", "html")).collect()}
    assert paths["www.a.example"] == "body/div.box.body"
    assert extract_text(df.limit(0)).count() == 0
