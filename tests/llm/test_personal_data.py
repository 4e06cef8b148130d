"""Personal data against a plain version in Python, also in texts with very many matches."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tabflow.llm.personal_data import apart, personal_data, running

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, value: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _plain(text: str) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, form in FORMS.items() for m in re.finditer(form, text) if _holds(kind, m[0])]


def test_spans_equal_those_of_a_plain_version(spark):
    # Made-up scraps that join into addresses, numbers and near misses.
    rng = random.Random(7)
    scraps = ["a@b.cc", "x.y@z", "@", ".", "1.2.3.4", "10.0.0.256", "4111 1111 1111 1111", "4111-1111", "+1 (017) 555-0100", "+", " ", "\n", "é😀", "word", "77", "-"]
    texts = ["".join(rng.choices(scraps, k=rng.randint(0, 30))) for _ in range(400)]
    # One text has more matches than one chunk of running totals.
    texts.append(" ".join(f"user{k}@mail.example 10.0.{k % 300}.1" for k in range(20_000)))
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = _plain(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), texts[row.doc_id][:200]
        assert row.spans.split(",")[: len(expected)] == (expected or [""])[: len(expected)]


def test_running_totals_and_spans_apart(spark):
    rng = random.Random(3)
    span = "array<struct<start:int,end:int,value:string,before:string>>"

    def some(count):
        return [(start, start + rng.randint(1, 9), "v", "b") for start in (rng.randrange(3000) for _ in range(count))]

    rows = [(k, some(n), some(m), [rng.randrange(9) for _ in range(n)]) for k, (n, m) in enumerate([(0, 0), (0, 5), (5, 0), (300, 300), (700, 40), (256, 1), (257, 2)])]
    table = spark.createDataFrame(rows, f"id int, others {span}, known {span}, numbers array<int>")
    table = table.select("id", apart(F.col("others"), F.col("known")).alias("free"), running(F.col("numbers"), lambda a, b: a + b, 0).alias("sums"))
    for row in table.collect():
        _, others, known, numbers = rows[row.id]
        assert sorted(map(tuple, row.free)) == sorted(o for o in others if not any(k[0] < o[1] and k[1] > o[0] for k in known))
        assert row.sums == [sum(numbers[: k + 1]) for k in range(len(numbers))]
