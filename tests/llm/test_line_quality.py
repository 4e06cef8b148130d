"""Repetition and shared lines against plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tabflow.llm.line_quality import line_quality, without_lines

WORDS = r"[^\x20\x09-\x0D]+"


def _expected(rows, limit):
    def normal(line):
        return re.sub("[0-9]", "0", " ".join(re.findall(WORDS, line)).lower())

    shared = Counter()
    for _, text, host in rows:
        shared.update({(host, normal(line)) for line in (text or "").split("\n") if re.search(WORDS, line)})
    found = []
    for doc_id, text, host in rows:
        text = text or ""
        words, lines = re.findall(WORDS, text), text.split("\n")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        with_word = [line for line in lines if re.search(WORDS, line)]
        removed = [k for k, line in enumerate(lines) if re.search(WORDS, line) and shared[host, normal(line)] > limit]
        left = len(words) - sum(len(re.findall(WORDS, lines[k])) for k in removed)
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        found.append(
            (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(with_word) - len(set(with_word)),
             len(covered), failed, removed, left, not failed and 2 * left >= len(words))
        )
    return sorted(found, key=str)


def _rows():
    """Made-up pages: menus shared within a host, repeated passages, symbols and odd white space."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcé#<😀A", k=rng.randint(1, 5))) for _ in range(300)]
    menus = [" ".join(rng.choices(words, k=30)) + f" {k}" for k in range(4)]
    rows = []
    for k in range(150):
        lines = [" ".join(rng.choices(words, k=rng.randint(0, 25))) for _ in range(rng.randint(1, 6))]
        lines += [menus[k % 4].replace(" ", "\t ").upper() if k % 5 else menus[k % 4]] * rng.randint(0, 3)
        lines += [lines[0]] * (k % 3)
        rng.shuffle(lines)
        rows.append((k, "\n".join(lines), ("a", "b", None)[min(k % 6, 2)]))
    return [*rows, (500, None, "a"), (501, "", "a"), (502, " \n\x0b\r\n", "a"), (503, "one two", None), (504, "x y z " * 20_000, "b")]


def test_equals_plain_python(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, source string, kept boolean").repartition(4)
    judged = line_quality(docs, limit=5)
    assert sorted((tuple(r) for r in judged.collect()), key=str) == _expected(rows, 5)
    texts = {k: text for k, text, _ in rows}
    cleaned = docs.drop("kept").join(judged, "doc_id").select("doc_id", "removed", without_lines(F.col("text"), F.col("removed")).alias("left"))
    for r in cleaned.where("text is not null").collect():
        assert r.left == "\n".join(line for k, line in enumerate(texts[r.doc_id].split("\n")) if k not in r.removed)


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark):
    rows = [(k if k % 4 else None, text, host) for k, text, host in _rows()] + [(1, "other text", "a"), (1, "other text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted((tuple(r) for r in line_quality(docs, limit=5).collect()), key=str) == _expected(rows, 5)


def test_empty_table(spark):
    assert line_quality(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
