"""Personal data and the terms that give it away.

Emails, IP addresses, card and phone numbers are found by pattern. A term that keeps
appearing in the same texts as one of them discloses it even when the value itself is
gone: how much is estimated from the corpus, by comparing how often the term comes with
the value to how often it appears at all. Terms above the disclosure threshold are found
as well, wherever they stand.
Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawform.llm.common import if_small, saved

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
_LOCAL = "A-Za-z0-9._%+-"
# A match can only start where a run of its first characters starts, or right behind
# the match before it: saying so keeps the search linear in long runs.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD = r"\p{L}{4,}+"
SPANS = "array<struct<start:int,end:int,value:string>>"


def _passes_luhn(digits: Column) -> Column:
    def add(total, nth):
        digit = F.substring(digits, -nth, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(nth % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits) <= 19, _passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern``, leftmost first and not overlapping, with their places.

    The text between the matches gives their places: both come from the same search.
    """
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state, match):
        begins = state["at"] + match["gap"]
        ends = begins + F.length(match["value"])
        span = F.struct(begins.alias("start"), ends.alias("end"), match["value"].alias("value"))
        return F.struct(ends.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matches = F.zip_with(
        values,
        F.slice(gaps, F.lit(1), F.size(values)),
        lambda value, gap: F.struct(value.alias("value"), F.coalesce(gap, F.lit(0)).alias("gap")),
    )
    return F.when(
        F.rlike(text, pattern), F.aggregate(matches, start, add, lambda state: state["spans"])
    ).otherwise(F.array().cast(SPANS))


def _spans_of(text: Column, rank: int, kind: str) -> Column:
    held = F.filter(located(text, F.lit(PATTERNS[kind])), lambda s: _holds(kind, s["value"]))
    return F.transform(
        held,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["value"].alias("value"),
        ),
    )


def pattern_spans(text: Column) -> Column:
    """Spans (start, rank, end, kind, value) of all personal data in ``text``, in order."""
    return F.array_sort(F.concat(*(_spans_of(text, r, k) for r, k in enumerate(KINDS))))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def disclosing_words(found: DataFrame, threshold: float, least_documents: int) -> DataFrame:
    """The words of each text that disclose personal data of this or another text.

    ``found`` needs ``text``, ``text_hash`` and ``base``. With the information content of a
    value as -log of its share of all texts, a term discloses it if their pointwise mutual
    information is at least ``threshold`` of that. Copies of one text count once.

    Returns ``text_hash`` and ``words``, as the text spells them, for texts that have any.
    """
    total = float(found.select("text_hash").distinct().count())

    def discloses(together: Column, with_term: str) -> Column:
        information = F.log(F.lit(total) / F.col("with_entity"))
        mutual = F.log(together * total / F.col(with_term) / F.col("with_entity"))
        return (information > 0) & (mutual >= threshold * information)

    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)))
    term = F.explode(F.array_distinct(F.transform(words, F.lower))).alias("term")
    values = F.array_distinct(F.transform("base", lambda s: F.lower(s["value"])))
    holders = (
        found.where(F.size("base") > 0)
        .select("text_hash", F.explode(values).alias("entity"))
        .distinct()
    )
    # A value in fewer texts cannot come with a term in enough of them.
    entities = (
        holders.groupBy("entity")
        .agg(F.count("*").alias("with_entity"))
        .where(F.col("with_entity") >= least_documents)
    )
    holders = saved(holders.join(if_small(entities), "entity"), "holders")
    holding = if_small(holders.select("text_hash").distinct())
    beside = saved(
        found.join(holding, "text_hash", "left_semi").select("text_hash", term).distinct(),
        "beside",
    )
    # A term is in at least as many texts as it is in together with any personal data, which
    # rules out common words before the corpus is searched for the others.
    counted = (
        beside.groupBy("term")
        .agg(F.count("*").alias("beside_any"))
        .where(F.col("beside_any") >= least_documents)
    )
    likely = saved(
        beside.join(if_small(counted), "term")
        .join(holders, "text_hash")
        .where(discloses(F.least("beside_any", "with_entity"), "beside_any"))
        .groupBy("entity", "with_entity", "term", "beside_any")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= least_documents)
        .where(discloses(F.col("together"), "beside_any")),
        "terms",
    )
    wanted = if_small(likely.select("term").distinct())
    # Each of n copies counts as 1/n, so that the words need no shuffle to drop copies.
    copies = found.groupBy("text_hash").agg(F.count("*").alias("n")).where("n > 1")
    appears = (
        found.join(if_small(copies), "text_hash", "left")
        .select((1 / F.coalesce("n", F.lit(1))).alias("part"), term)
        .join(wanted, "term")
        .groupBy("term")
        .agg(F.round(F.sum("part")).alias("with_term"))
    )
    terms = saved(
        likely.join(appears, "term")
        .where(discloses(F.col("together"), "with_term"))
        .select("term")
        .distinct(),
        "disclosing",
    )
    return (
        found.select("text_hash", F.explode(words).alias("word"))
        .join(if_small(terms), F.lower("word") == F.col("term"))
        .groupBy("text_hash")
        .agg(F.collect_set("word").alias("words"))
    )


def _with_spans(texts: DataFrame, threshold: float, least_documents: int) -> DataFrame:
    """``texts`` (``row``, ``text``) with ``base`` and ``spans``; ``row`` may be any column."""
    found = saved(
        texts.select(
            "*", F.xxhash64("text").alias("text_hash"), pattern_spans(F.col("text")).alias("base")
        ),
        "private-data",
    )
    words = saved(disclosing_words(found, threshold, least_documents), "words")
    # The words are letters only, and a word is a whole run of letters.
    pattern = F.concat(
        F.lit(r"(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})")
    )
    added = F.transform(
        located(F.col("text"), pattern),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), s["end"].alias("end"),
            F.lit(TERM).alias("kind"),
        ),
    )
    plain = F.transform(
        "base",
        lambda s: F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return (
        found.join(if_small(words), "text_hash", "left")
        .withColumn("base", plain)
        .select(
            "row",
            "text",
            "base",
            F.when(F.col("words").isNull(), F.col("base"))
            # A word inside an address is that address's already.
            .otherwise(F.array_sort(F.concat("base", _apart(added, F.col("base")))))
            .alias("spans"),
        )
    )


def find_private_data(
    docs: DataFrame,
    row_key: str = "doc_id",
    threshold: float = 0.95,
    least_documents: int = 3,
) -> DataFrame:
    """Spans of personal data, and of terms that disclose it, in every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``row_key`` names a
    column to return beside ``doc_id``. A null text is empty and has no spans. A term must
    come with the same personal data in ``least_documents`` different texts, at any distance;
    it is then found everywhere, also in texts without that data. Repeated rows are returned
    as often as they occur, but count as one text.

    Returns ``doc_id``, the ``row_key`` column, ``base`` (emails, addresses and numbers)
    and ``spans`` (those and the terms), both arrays of (start, rank, end, kind) in order;
    places are in code points, the end exclusive.
    """
    keys = list(dict.fromkeys(["doc_id", row_key]))
    texts = docs.select(F.struct(*keys).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = _with_spans(texts, threshold, least_documents)
    return found.select(*(f"row.{k}" for k in keys), "base", "spans")


def hide_private_data(
    docs: DataFrame, threshold: float = 0.95, least_documents: int = 3
) -> DataFrame:
    """``docs`` with the spans of ``find_private_data`` generalised in ``text``.

    All columns and rows are returned, whatever the columns' names; a null text stays null.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    row = F.struct(F.col("text").isNull().alias("no text"), *others)
    texts = docs.select(row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    found = _with_spans(texts, threshold, least_documents)
    text = F.when(~F.col("row")["no text"], without_private_data(F.col("text"), F.col("spans")))
    return found.select(
        *(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)
    )


def _apart(added: Column, base: Column) -> Column:
    return F.filter(
        added,
        lambda a: ~F.exists(base, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])),
    )


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def without_private_data(text: Column, spans: Column) -> Column:
    """``text`` with each span generalised to its kind in brackets; overlapping spans
    become one."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(state, span):
        parts = F.concat(
            state["parts"],
            F.array(
                F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
            ),
        )
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"),
        )

    def rest(state):
        after = F.substring(text, state["at"] + 1, F.length(text))
        return F.concat(F.array_join(state["parts"], ""), after)

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, rest)).otherwise(text)
