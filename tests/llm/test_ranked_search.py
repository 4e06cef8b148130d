"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

from tabflow.llm.ranked_search import search_items

TERMS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _terms(text):
    return re.findall(TERMS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(docs, items, best=10):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    documents, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    result = {}
    for item, text in items:
        scores = []
        for doc_id, own in counts:
            m = 25 + 75 * own.total() * documents // length
            score = 0
            for t in _terms(text):
                w = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                score += w * (10**9 * own[t] // (1000 * own[t] + 8 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        result[item] = [(k + 1, None if none else i, -s) for k, (s, none, i) in enumerate(sorted(scores)[:best])]
    return {item: rows for item, rows in result.items() if rows}


def test_equals_brute_force_with_odd_rows(spark):
    # Made-up texts with ties, copies, null ids and texts, and two long words that differ in the order of letters only.
    rng = random.Random(9)
    words = ["".join(rng.choices("abé9", k=rng.randint(1, 3))) for _ in range(60)]
    pattern = "".join("ab"[bin(k).count("1") % 2] for k in range(2048))
    mirror = pattern.translate(str.maketrans("ab", "ba"))
    docs = [(i, " ".join(rng.choice(words).capitalize() + rng.choice(["", ".", "-x", "\n"]) for _ in range(rng.randint(1, 80)))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(None, docs[5][1]), (7, docs[7][1]), (2000, None), (2001, ""), (2002, "!?"), (2003, pattern), (2004, mirror)]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(8)] + [(20, docs[5][1]), (21, None), (22, "..."), (23, "unseen"), (24, pattern)]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*r, "x") for r in [*items, (None, "a b")]], "item_id long, text string, doc_id string")
    found = defaultdict(list)
    for r in search_items(table, asked).orderBy("item_id", "rank").collect():
        found[r.item_id].append((r.rank, r.doc_id, r.score))
    assert dict(found) == _brute_force(docs, items)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_items(docs, asked).count() == search_items(some, items).count() == search_items(docs, items).count() == 0
