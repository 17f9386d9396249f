"""Replace personal data and secrets by surrogates of the same kind and form.

Each detected entity is drawn a stand-in from a keyed hash of its canonical
form, so all its mentions, in whatever notation, get the same one. Stand-ins
keep what readers and programs rely on: the grouping of a phone number, a valid
check digit, an address that parses, the gender and script of a name. Draws are
checked over the whole corpus: if two entities would share a stand-in, or a
stand-in is somebody's real data, the loser draws again until none is left.

Everything here is column expressions and joins. Only rows about entities are
shuffled by key; a document meets its few entities by a key of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import col, row_key, stored, text_of, without

MALE = "Mr|Mister|Sir|Lord|Herrn?|Monsieur|Señor|Sr|[Гг]-н|[Гг]осподин"
FEMALE = "Mrs|Ms|Miss|Madam|Lady|Dame|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Dra|[Гг]-жа|[Гг]оспожа"
EITHER = (
    r"Mx|Dr|Dr\. (?:med|phil|jur|rer\. ?nat)|Doctor|Doktor|Docteur|Prof|Professor|Professorin|Professeur|Rev|Reverend"
    "|Capt|Captain|Lt|Lieutenant|Sgt|Sergeant|Col|Colonel|Senator|[Дд]-р|[Дд]октор|[Пп]роф|[Пп]рофессор"
)
#: One or more forms of address, as in "Frau Prof. Dr.".
TITLES = rf"(?:(?:{MALE}|{FEMALE}|{EITHER})\.? )+"
#: A part of a name; hyphens and apostrophes belong to it before a capital.
NAME_WORD = r"\p{Lu}(?:\p{L}|[-'’](?=\p{Lu}))+"
#: Initials stay as they are, like the forms of address before them.
INITIALS = r"(?:\p{Lu}\. ?){0,3}"
NAMED = rf"{TITLES}{INITIALS}{NAME_WORD}(?: {NAME_WORD})?"
#: Words that start many sentences. Behind a title they may be names, alone they are not taken for one.
ORDINARY = """A An And As At But By Can Do For From He Her Here His How I If In Is It Its May My No Not Now Of On Or Our She So That The Their Then There
    These They This Those To We What When Where Which Who Why Will With You Your Aber Als Am An Auch Auf Aus Bei Da Das Dem Den Der Des Die Dies Diese Dieser
    Doch Du Ein Eine Er Es Für Hier Ich Ihr Ihre Im Ist Ja Mit Nach Nicht Nun Nur Sein Seine Sie Sind Und Von Vor War Was Wenn Wer Wie Wir Zu Zum Zur Ce Ces
    Cette Dans De Des Du Elle En Et Il Ils Je La Le Les Leur Mais Nous On Ou Où Par Pour Qui Sa Se Ses Si Son Sur Un Une Vous Al Con Del El Ella En Esta Este
    Los Las Lo No Para Pero Por Que Su Una Uno Y В Во Вы Да Для До Его Ее Её Если За И Из Или Их К Как Когда Мы На Не Но Но О Об Он Она Они От По При С Так Там
    То Ты У Что Это Этот Я""".split()
LABELLED = r"(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: What is replaced. Every part starts at a fixed place, so long runs of one character cost no more than others.
PRIVATE = "|".join(
    [
        EMAIL,
        "(?<![\\p{L}\\w])(?:"
        + "|".join(
            [
                # Four numbers behind such a word are a version.
                r"(?<!(?i:version|release|build|v)[ :.]{1,2})(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
                r"(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
                r"(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5}(?![\w:])",
                # Cards start with 2 to 6, unlike times in milliseconds and book numbers.
                r"(?:[2-6]\d{13,18}|4\d{12}|[2-6]\d{3}([ -])\d{4}\1\d{4}\1\d{4})(?!\w)",
                r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
                r"(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)",
                r"\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\w)",
                r"\d{3}-\d{2}-\d{4}(?!\w)",
                r"AKIA[A-Z0-9]{16}(?!\w)",
                LABELLED + r"[^\s\"']{6,}",
                NAMED,
            ]
        )
        + ")",
    ]
)

#: Syllables of invented names, one for each hexadecimal digit.
LATIN = "ba,de,fi,go,la,me,ni,ro,sa,te,vi,lo,ka,be,ri,no"
CYRILLIC = "ба,де,фи,го,ла,ме,ни,ро,са,те,ви,ло,ка,бе,ри,но"


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, r"\D", "")


def _kind(found: Column) -> Column:
    return (
        F.when(found.rlike(f"^{LABELLED}") | found.startswith("AKIA"), "secret")
        .when(found.contains("@"), "email")
        .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$|^[0-9A-Fa-f]{1,4}:"), "address")
        .when(found.rlike(r"^[A-Z]{2}\d{2}"), "account")
        .when(found.rlike(r"^\d[\d -]{12,}$"), "card")
        .when(found.rlike(r"^[+(\d]"), "phone")
        .otherwise("name")
    )


def _name_parts(found: Column) -> tuple[Column, Column, Column]:
    """The forms of address before a name, its words, and the kind of given name that they tell, or null."""
    titles = F.regexp_extract(found, f"^{TITLES}{INITIALS}", 0)
    words = F.split(found.substr(F.length(titles) + 1, F.length(found)), " ")
    gendered = lambda forms: titles.rlike(rf"(?:^| )(?:{forms})\.? ")
    return titles, words, F.when(gendered(FEMALE), "given name, female").when(gendered(MALE), "given name, male")


def _remainder(account: Column) -> Column:
    """An international account number modulo 97, its first four characters read last; 1 if it is valid."""
    moved = F.concat(account.substr(F.lit(5), F.length(account)), F.substring(account, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: (r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _valid(found: Column) -> Column:
    """Whether a match has the check digits that its kind must have; other numbers only look alike."""
    kind = _kind(found)
    return F.when(kind == "card", F.call_function("luhn_check", _digits(found))).when(kind == "account", _remainder(F.replace(found, F.lit(" "), F.lit(""))) == 1).otherwise(True)


def _entities(found: Column) -> Column:
    """What a match mentions: an array of (kind, canonical form), for a name one for each word."""
    kind = _kind(found)
    _, words, given = _name_parts(found)
    given = F.coalesce(given, F.lit("given name"))
    names = F.transform(
        words, lambda w, i: F.struct(F.when(i < F.size(words) - 1, given).otherwise(F.lit("surname")).alias("kind"), w.alias("canon"))
    )
    canon = (
        F.when(kind == "secret", F.regexp_replace(found, f"^{LABELLED}", ""))
        .when(kind == "email", F.lower(found))
        .when(kind == "address", F.lower(found))
        .when(kind == "account", F.replace(found, F.lit(" "), F.lit("")))
        # A phone number is the same with and without its country code.
        .when(kind == "phone", F.right(_digits(found), F.lit(10)))
        .otherwise(_digits(found))
    )
    return F.when(kind == "name", names).otherwise(F.filter(F.array(F.struct(kind.alias("kind"), canon.alias("canon"))), lambda _: _valid(found)))


def _check_digit(body: Column) -> Column:
    """The digit that completes a card number."""
    digits = F.transform(F.reverse(F.split(body, "")), lambda d, i: d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(digits, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return ((10 - total % 10) % 10).cast("string")


def _draw(key: str) -> Column:
    """The stand-in for columns ``kind``, ``canon`` and ``attempt``. Later attempts have more room."""
    kind, canon, attempt = F.col("kind"), F.col("canon"), F.col("attempt")
    digest = F.sha2(F.concat_ws("\n", F.lit(key), attempt.cast("string"), kind, canon), 512)
    digits = F.translate(digest, "abcdef", "012345")
    letters = F.when(canon.rlike("^[0-9a-f]+$"), F.translate(digest, "0123456789", "abcdefabcd")).otherwise(
        F.translate(digest, "0123456789abcdef", "bcdfghjklmnprstv")
    )

    def alike(text: Column) -> Column:
        """Digits for digits, letters for letters in the same case, the rest as it is."""

        def one(c: Column, i: Column) -> Column:
            at = i % 128 + 1
            return (
                F.when(c.rlike("[0-9]"), digits.substr(at, F.lit(1)))
                .when(c.rlike(r"\p{Lu}"), F.upper(letters.substr(at, F.lit(1))))
                .when(c.rlike(r"\p{L}"), letters.substr(at, F.lit(1)))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(text, ""), one), "")

    n = F.length(canon)
    octet = lambda i: (F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    card = F.concat(F.substring(canon, 1, 1), digits.substr(F.lit(1), n - 2))
    # Area codes start at 2.
    phone = F.concat(F.translate(F.substring(digits, 1, 1), "01", "89"), digits.substr(F.lit(2), n - 1))
    country, number = F.substring(canon, 1, 2), alike(canon.substr(F.lit(5), n))
    account = F.concat(country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), number))).cast("string"), 2, "0"), number)
    # A prefix that is kept for examples.
    long_address = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(digest, 4 * i + 1, 4)) for i in range(6)))
    # Addresses at example.org reach nobody.
    more = letters.substr(F.lit(60), attempt)
    email = F.concat(alike(F.substring_index(canon, "@", 1)), more, F.lit("@mail"), F.substring(digits, 128, 1), F.lit(".example.org"))
    cyrillic = canon.rlike(r"\p{IsCyrillic}")
    syllables = F.when(cyrillic, F.split(F.lit(CYRILLIC), ",")).otherwise(F.split(F.lit(LATIN), ","))
    stem = F.array_join(
        F.transform(F.split(digest.substr(F.lit(1), attempt + 2), ""), lambda h: F.element_at(syllables, F.conv(h, 16, 10).cast("int") + 1)), ""
    )
    ending = (
        F.when(kind.endswith(" female"), F.when(cyrillic, "на").otherwise("na"))
        .when(kind.endswith(" male"), F.when(cyrillic, "н").otherwise("n"))
        .when(kind == "given name", F.when(cyrillic, "ль").otherwise("l"))
        .otherwise(F.when(cyrillic, "ко").otherwise("ster"))
    )
    return (
        F.when(kind == "secret", F.when(canon.startswith("AKIA"), F.concat(F.lit("AKIA"), alike(F.substring(canon, 5, 1_000)))).otherwise(alike(canon)))
        .when(kind == "email", email)
        .when(kind == "account", account)
        .when((kind == "address") & canon.contains(":"), long_address)
        .when(kind == "address", F.concat_ws(".", *(octet(i) for i in range(4))))
        .when(kind == "card", F.concat(card, _check_digit(card)))
        .when(kind == "phone", phone)
        .otherwise(F.initcap(F.concat(stem, ending)))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``canon`` and ``surrogate`` for each distinct entity; no two of a kind share one."""
    known = stored(entities.select("kind", "canon").distinct(), "entities")
    real = known.select("kind", F.col("canon").alias("surrogate"), F.lit(True).alias("real"))
    chosen = known.withColumn("attempt", F.lit(0))
    while True:
        drawn = chosen.select("kind", "canon", "attempt").withColumn("surrogate", _draw(key))
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "canon")).alias("first"))
        checked = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
        lost = (F.col("first.canon") != F.col("canon")) | F.col("real").isNotNull()
        chosen = stored(
            checked.select("kind", "canon", "surrogate", lost.alias("lost"), (F.col("attempt") + lost.cast("int")).alias("attempt")),
            "surrogates",
        )
        if chosen.filter("lost").isEmpty():
            return chosen.select("kind", "canon", "surrogate")


def _with_bare_names(surrogates: Column) -> Column:
    """What is replaced in a document with these entities: also its names where they stand without a title."""
    names = F.filter(F.map_keys(surrogates), lambda k: k.startswith("given name") | k.startswith("surname"))
    words = F.array_except(F.transform(names, lambda k: F.substring_index(k, ":", -1)), F.array(*map(F.lit, dict.fromkeys(ORDINARY))))
    # In this order no word comes before a longer one that it starts.
    one = F.concat(F.lit("(?:"), F.array_join(F.reverse(F.array_sort(words)), "|"), F.lit(r")(?=s?(?![\p{L}\w]))"))
    bare = F.concat(F.lit(PRIVATE + r"|(?<![\p{L}\w])"), one, F.lit("(?: "), one, F.lit(")*"))
    return F.when(F.size(words) > 0, bare).otherwise(PRIVATE)


def _rewritten(found: Column, surrogates: Column) -> Column:
    """A match in its own notation, with the stand-ins of what it mentions."""
    kind, entities = _kind(found), _entities(found)
    titles, words, given = _name_parts(found)
    named = lambda kind, canon: F.element_at(surrogates, F.concat_ws(":", kind, canon))
    # A name without a title, or with one for all, is known by what other mentions in the document tell.
    kinds = [F.lit(k) for k in ("given name, female", "given name, male", "given name", "surname")]
    name = F.transform(
        words, lambda w, i: F.coalesce(named(F.when(i < F.size(words) - 1, given).otherwise("surname"), w), *(named(k, w) for k in kinds))
    )
    only = named(F.get(entities, F.lit(0))["kind"], F.get(entities, F.lit(0))["canon"])
    # A country code stays.
    code = F.when(kind == "phone", _digits(found).substr(F.lit(1), F.greatest(F.length(_digits(found)) - 10, F.lit(0)))).otherwise("")
    filled = F.when(kind == "account", r"[0-9A-Z]").otherwise("[0-9]")
    placed = F.aggregate(
        F.split(found, ""),
        F.struct(F.lit("").alias("done"), F.concat(code, only).alias("rest")),
        lambda s, c: F.when(
            F.regexp_like(c, filled),
            F.struct(F.concat(s["done"], F.substring(s["rest"], 1, 1)).alias("done"), s["rest"].substr(F.lit(2), F.lit(99)).alias("rest")),
        ).otherwise(F.struct(F.concat(s["done"], c).alias("done"), s["rest"].alias("rest"))),
        lambda s: s["done"],
    )
    return (
        F.when(kind == "name", F.concat(titles, F.array_join(name, " ")))
        .when(only.isNull(), found)
        .when(kind == "secret", F.concat(F.regexp_extract(found, f"^(?:{LABELLED})?", 0), only))
        .when(kind.isin("card", "phone", "account"), placed)
        .otherwise(only)
    )


def replace_private(docs: DataFrame, key: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with surrogates in the text and their number in ``n_replaced``.

    E-mail and IP addresses, card, account, phone and social-security numbers,
    labelled secrets, access keys and names behind a form of address are replaced, and
    the same names where they stand alone in that document; all else in the text
    stays as it is. ``key`` decides the stand-ins. Null and
    empty texts stay so. Repeated rows get equal results; an existing column
    ``n_replaced`` is replaced; an empty table gives no rows.
    """
    docs = without(docs, "n_replaced")
    keys = row_key(text, doc_id)
    found = F.regexp_extract_all(text_of(text), F.lit(PRIVATE), F.lit(0))
    mentions = stored(
        docs.select(*keys, F.explode(F.array_distinct(F.flatten(F.transform(found, _entities)))).alias("entity"))
        .select("k1", "k2", "entity.kind", "entity.canon")
        .distinct(),
        "mentions",
    )
    by_row = (
        mentions.join(assign_surrogates(mentions, key), ["kind", "canon"])
        .groupBy("k1", "k2")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "canon"), "surrogate"))).alias("surrogates"))
        .withColumn("private", _with_bare_names(F.col("surrogates")))
    )
    row = F.struct(*(col(c) for c in docs.columns)).alias("row")
    joined = docs.select(row, *keys).join(by_row, ["k1", "k2"], "left")
    old = F.col("row")[text]
    matches = F.regexp_extract_all(old, F.col("private"), F.lit(0))
    new = F.array_join(
        F.flatten(
            F.transform(
                F.arrays_zip(F.split(old, F.col("private"), -1), F.transform(matches, lambda m: _rewritten(m, F.col("surrogates")))),
                lambda z: F.array(z["0"], z["1"]),
            )
        ),
        "",
    )
    has = F.col("surrogates").isNotNull()
    return joined.select(
        *((F.when(has, new).otherwise(old).alias(c) if c == text else F.col("row")[c].alias(c)) for c in docs.columns),
        F.when(has, F.size(F.filter(matches, _valid))).otherwise(0).alias("n_replaced"),
    )
