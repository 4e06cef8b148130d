"""Quality rules: repetition inside a text, and lines that many documents of a host share.

Menus, notices and other boilerplate are lines that a host repeats on many
pages. Lines are normalised and hashed, the distinct documents of a host are
counted per line, and lines above the limit count as removed. A document that
loses most of its words that way has no text of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.row_keys import with_row_key
from tabflow.session import new_run_folder

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3


def _lines(text: Column) -> Column:
    """The lines that have a word, with their place, the hash of their normal form and their number of words.

    The normal form ignores case, the digits' values and white space.
    """
    plain = F.transform(
        F.split(F.lower(text), "\n"),
        lambda line: F.trim(F.regexp_replace(F.regexp_replace(line, SPACES, " "), "[0-9]", "0")),
    )
    described = F.transform(
        plain,
        lambda line, place: F.when(
            line != "",
            F.struct(
                place.alias("place"),
                F.xxhash64(line).alias("line"),
                (F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("words"),
            ),
        ),
    )
    return F.array_compact(described)


def with_repeated_words(docs: DataFrame, words: str, name: str) -> DataFrame:
    """Add how many of the words lie in a window of three that occurs at least twice.

    Each step is a column of its own, as the next one refers to it once per word.
    """
    at, ordered, places = F.col(words), F.col("__ordered"), F.col("__places")
    starts = F.slice(at, F.lit(1), F.greatest(F.size(at) - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda word, k: F.xxhash64(word, F.get(at, k + 1), F.get(at, k + 2)))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    sorted_windows = F.sort_array(F.transform("__windows", lambda window, k: F.struct(window.alias("window"), k.alias("place"))))
    twice = F.filter(
        ordered,
        lambda one, k: F.coalesce(F.get(ordered, k + 1)["window"] == one["window"], F.lit(False))
        | F.coalesce(F.get(ordered, k - 1)["window"] == one["window"], F.lit(False)),
    )
    covered = F.transform(places, lambda place, k: F.coalesce(F.least(F.get(places, k + 1) - place, F.lit(WINDOW)), F.lit(WINDOW)))
    return (
        docs.withColumn("__windows", windows)
        .withColumn("__ordered", F.when(repeats, sorted_windows))
        .withColumn("__places", F.sort_array(F.transform(twice, lambda one: one["place"])))
        .withColumn(name, F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
        .drop("__windows", "__ordered", "__places")
    )


def measured(docs: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """Per document its key, host, lines, and counts of words, symbols and repetition."""
    body = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(F.col(key).alias("key"), F.col(host).alias("host"), body.alias("body"))
    split = read.withColumn("words", F.array_remove(F.split("body", SPACES), ""))
    raw = F.filter(F.split("body", "\n"), lambda line: F.regexp_replace(line, SPACES, "") != "")
    counted = with_repeated_words(split, "words", "n_repeat_words").withColumn("raw", raw)
    return counted.select(
        "key",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("raw") - F.size(F.array_distinct("raw"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        _lines(F.col("body")).alias("lines"),
    )


def line_quality(
    docs: DataFrame,
    limit: int = 10,
    least_left: float = 0.5,
    least_words: int = 50,
    most_repeated: float = 0.5,
    id_column: str = "doc_id",
    host_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Judge documents by their own repetition and by the lines they share with others.

    A line is removed where more than `limit` documents of one host have it. Returns
    per row of `docs` its id, n_words, word_chars, n_symbols, n_dup_lines (lines equal
    to an earlier one), n_repeat_words (words in windows of three that occur twice),
    base_failed (fewer than `least_words` words, or more than `most_repeated` of them
    repeated), removed (places of removed lines, from 0), left_words, and kept: not
    base_failed, and `least_left` of the words are left.

    Null and empty texts have no words and fail. Rows are judged one by one, also where
    ids are null or repeated; rows without a host count as one host. Other columns
    are ignored. Each text is read once; what is counted over documents, and looked up
    again, is a hash per line.
    """
    rows, key = with_row_key(docs, id_column)
    path = new_run_folder(docs.sparkSession, "lines")
    ids = [] if key == id_column else [F.col(id_column).cast("long").alias("id")]
    measured(rows, key, host_column, text_column).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)

    distinct = stored.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: line["line"]))).alias("line"))
    shared = distinct.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > limit)
    lines = stored.select("key", "host", F.explode("lines").alias("at")).select("key", "host", "at.*")
    common = lines.join(shared.select(F.col("host").alias("of"), F.col("line").alias("common")), F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")))
    removed = common.groupBy("key").agg(F.sum("words").alias("lost"), F.sort_array(F.collect_list("place")).alias("removed"))

    judged = stored.drop("host", "lines").join(removed, "key", "left")
    if ids:
        judged = judged.join(rows.select(F.col(key).alias("key"), *ids), "key")
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return judged.select(
        F.col("id" if ids else "key").alias(id_column),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        left.alias("left_words"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
    )


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines at the `removed` places, as `line_quality` gives them."""
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n")
