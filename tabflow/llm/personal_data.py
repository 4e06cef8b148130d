"""Finding personal data by pattern and by context.

E-mail and IP addresses, card and phone numbers are found by their form. They are
the seeds of a bootstrap: the two words before a seed form a pattern, and
patterns that mostly precede personal data also mark the other identifiers that
follow them. Confidence passes between patterns and identifiers for a few rounds
on their graph, whose edges are distinct (pattern, identifier) pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.session import checkpoint_root

# Possessive quantifiers and look-behinds only save backtracking; they match what
# the plain forms match.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this can't hold the kind.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Words of 6 characters or more with a digit.
IDENTIFIER = r"(?<![A-Za-z0-9._/+@-])(?=[A-Za-z._/+@-]*+[0-9])[A-Za-z0-9._/+@-]{6,}+"
#: Running totals are taken in chunks of this many values, as each value copies its chunk's totals.
CHUNK = 256
SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], first: int) -> Column:
    """For each integer of an array, it and all before it combined, starting from `first`."""

    def totals(part: Column) -> Column:
        """`first`, then the running totals of the part."""
        return F.aggregate(part, F.array(F.lit(first)), lambda sums, x: F.concat(sums, F.array(combine(F.element_at(sums, -1), x))))

    def joined(chunks: Column) -> Column:
        before = totals(F.transform(chunks, lambda sums: F.element_at(sums, -1)))
        shifted = F.zip_with(
            chunks,
            F.slice(before, 1, F.size(chunks)),
            lambda sums, sofar: F.transform(F.slice(sums, 2, CHUNK), lambda total: combine(sofar, total)),
        )
        return F.flatten(shifted)

    def chunked(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(CHUNK))
        return F.transform(starts, lambda start: totals(F.slice(numbers, start, CHUNK)))

    return bound(bound(values, chunked), joined)


def _words_before(gap: Column) -> Column:
    """The last two words of the text before a match, in lower case."""
    return F.lower(F.reverse(F.regexp_extract(F.reverse(gap), r"^(?:[\x20\x09-\x0D]++[^\x20\x09-\x0D]++){2}", 0)))


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their place in code points and the two words before.

    Splitting the text by the same pattern gives the lengths between matches.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.zip_with(
        F.split(text, pattern, -1),
        matches,
        lambda gap, match: F.struct(F.length(gap) + F.length(match), match, _words_before(gap)).cast("struct<size:int,value:string,before:string>"),
    )

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda part: part["size"]), lambda total, size: total + size, 0)
        return F.zip_with(
            found, ends, lambda part, end: F.struct(end - F.length(part["value"]), end, part["value"], part["before"])
        ).cast(SPAN)

    # What follows the last match has none of its own.
    found = bound(F.filter(parts, lambda part: part["value"].isNotNull()), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def apart(others: Column, known: Column) -> Column:
    """The spans of `others` that share no character with one of `known`, by start.

    Sorted by start, a span meets a known one before it if the greatest end so far
    lies behind its start, and one after it if the next start lies before its end.
    """
    never = 2**31 - 1

    def marked(found: Column, seed: bool) -> Column:
        return F.transform(found, lambda span: span.withField("known", F.lit(seed)))

    def free(ordered: Column) -> Column:
        ends = running(F.transform(ordered, lambda s: F.when(s["known"], s["end"]).otherwise(0)), F.greatest, 0)
        starts = F.reverse(F.transform(ordered, lambda s: F.when(s["known"], s["start"]).otherwise(never)))
        limits = F.zip_with(ends, F.reverse(running(starts, F.least, never)), lambda behind, ahead: F.struct(behind.alias("behind"), ahead.alias("ahead")))
        judged = F.zip_with(
            ordered, limits, lambda s, at: F.when(~s["known"] & (at["behind"] <= s["start"]) & (at["ahead"] >= s["end"]), s.dropFields("known"))
        )
        return F.filter(judged, lambda span: span.isNotNull())

    together = F.sort_array(F.concat(marked(others, False), marked(known, True)))
    return F.when(F.size(others) > 0, bound(together, free)).otherwise(others)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _long_enough(span: Column) -> Column:
    """Whether a number has as many digits as cards have."""
    return F.length(_digits(span["value"])).between(13, 19)


def _holds(kind: str) -> Callable[[Column], Column]:
    """The test that a match of a kind must pass."""

    def holds(span: Column) -> Column:
        digits = _digits(span["value"])
        if kind == "ip":
            too_long = F.lit(256)
            return F.forall(F.split(span["value"], r"\."), lambda part: F.coalesce(part.try_cast("int"), too_long) <= 255)
        if kind == "card":
            return F.when(_long_enough(span), passes_luhn(digits)).otherwise(False)
        if kind == "phone":
            return F.length(digits).between(9, 15)
        return F.lit(True)

    return holds


def _listed(kind: str, found: Column) -> Column:
    return F.transform(found, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))


def _mentions(found: Column, seed: bool = False, identifier: bool = True) -> Column:
    return F.transform(found, lambda span: span.withField("seed", F.lit(seed)).withField("identifier", F.lit(identifier)))


def trusted_patterns(mentions: DataFrame, rounds: int = 3, confidence: float = 0.8) -> DataFrame:
    """Patterns that mostly precede personal data.

    `mentions` has before (the pattern), value (the identifier) and seed. A
    pattern's score is the mean score of its identifiers, with two unknown ones
    added so that a pattern needs many; an identifier scores 1 if it is a seed,
    else as its best pattern.
    """
    edges = mentions.groupBy("before", "value").agg(F.max("seed").alias("seed")).checkpoint()
    seeds = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    scores = seeds
    for _ in range(rounds):
        patterns = edges.join(scores, "value").groupBy("before").agg((F.sum("score") / (F.count("*") + 2)).alias("trust"))
        patterns = patterns.where(F.col("trust") >= confidence).checkpoint()
        found = edges.join(patterns, "before").groupBy("value").agg(F.max("trust").alias("trust"))
        scores = seeds.join(found, "value", "left").select("value", F.greatest("score", F.coalesce("trust", F.lit(0.0))).alias("score"))
    return patterns


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", confidence: float = 0.8) -> DataFrame:
    """Find personal data in every text.

    Returns the id, n_email, n_ip, n_card and n_phone, base_sha256 and spans.
    Spans are kind:start:end, comma-joined, by kind in that order and then by
    start, in code points with an exclusive end; base_sha256 is the digest of
    the spans found by form. Spans of kind context follow them: identifiers that
    share no character with those and stand after words that mostly precede
    personal data in this corpus.

    Null and empty texts have no spans. Every row gives a row, also with a null
    or repeated id. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    for kind, pattern in KINDS.items():
        matched = F.when(text.contains(_NEEDS[kind]), spans(text, pattern)).otherwise(F.array().cast(SPAN))
        found = found.withColumn(kind, F.filter(matched, _holds(kind)))
        if kind == "card":
            found = found.withColumn("no_cards", F.filter(matched, lambda span: _long_enough(span) & ~_holds("card")(span)))
    found = found.withColumn("others", spans(text, IDENTIFIER)).drop("text")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    known = F.concat(*KINDS)

    # Numbers that only look like cards speak against the words before them, also when written in groups.
    mentions = _mentions(known, seed=True), _mentions(apart(F.col("others"), known)), _mentions(F.col("no_cards"), identifier=False)
    mentions = found.select("row", F.inline(F.concat(*mentions))).where("before != ''")
    patterns = trusted_patterns(mentions, confidence=confidence)
    added = mentions.where("identifier and not seed").join(patterns, "before", "left_semi").groupBy("row")
    added = added.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("added"))

    base = reduce(F.concat, [_listed(kind, F.col(kind)) for kind in KINDS])
    context = _listed("context", F.coalesce("added", F.array().cast("array<struct<start:int,end:int>>")))
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_column),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, context), ",").alias("spans"),
    )
