"""The training-data operators on small made-up tables, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabflow.llm.exact_copies import exact_copies, without_exact_copies
from tabflow.llm.language_model import text_scores
from tabflow.llm.mixing import mix_sources
from tabflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from tabflow.llm.neighbours import nearest_neighbours
from tabflow.llm.packing import pack_documents
from tabflow.llm.personal_data import personal_data
from tabflow.llm.quality import isotonic, quality_scores
from tabflow.llm.toxicity import toxicity_scores
from tabflow.llm.url_filter import Rule, judge_urls

COLUMNS = "doc_id long, text string, lang string, source string, score string"


def _texts() -> list[str | None]:
    """Made-up prose with copies, near copies, empty, null and very long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    prose = [[rng.choice(words) for _ in range(rng.randint(1, 120))] for _ in range(60)]
    near = [p[:-1] + ["changed"] for p in prose[:15]]
    texts = [" ".join(p) + "." for p in prose + near]
    return [*texts, *(t.replace(" ", " \n") for t in texts[:10]), None, "", "  ", None, "word", "Word", "x" * 50_000, " ".join(words * 30)]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra column has the name of a result column.
    rows = [(i, t, ("en", "fr", None)[i % 3], f"s{min(i % 7, 3)}", "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_near_duplicates_equal_comparing_all_pairs(docs):
    sets = {}
    for i, text in enumerate(_texts()):
        words = _words(text)
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in near_duplicates(docs, width=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == component
    assert all(r.n_shingles == len(sets[i]) and r.kept == (component[i] == i) for i, r in found.items())


def test_links_of_documents_that_their_bucket_centre_does_not_link(spark):
    # A chain: each made-up text shares most words with the next, the ends little.
    words = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(words[12 * k : 12 * k + 200])) for k in range(12)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=2).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("digest", [None, lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2))])
def test_exact_copies_also_when_digests_collide(docs, digest):
    groups = defaultdict(list)
    for i, text in enumerate(_texts()):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    result = exact_copies(docs) if digest is None else exact_copies(docs, digest=digest)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in result.collect()} == expected
    assert without_exact_copies(docs).count() == len(groups)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts: unlike ones share id 1, rows are repeated, and some have no id.
    texts = {k: " ".join(f"{k}{n}" for n in range(40)) for k in "abcd"}
    rows = [(0, "a"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (None, "d"), (None, "a")]
    table = spark.createDataFrame([(k, texts[t]) for k, t in rows], "doc_id long, text string")
    expected = sorted([(0, texts["a"]), (1, texts["b"]), (2, texts["c"]), (-1, texts["d"])])
    for remove in (without_exact_copies, without_near_duplicates):
        left = remove(table)
        assert left.columns == table.columns
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in left.collect()) == expected


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, length=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(_texts()):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows[:-1])]).tolist()
        assert sum(r.length for r in rows) <= 256


def test_mixing_moves_a_shortage_to_siblings_first(spark):
    rows = [(k, "w " * 10, "a", "x") for k in range(100)] + [(1000 + k, "w " * 10, "a", "y") for k in range(1000)]
    rows += [(5000 + k, "w " * 10, "b", "z") for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    levels = {"domain": "domain", "source": "source"}
    mixed = mix_sources(docs, levels, {}, share=1000 / 2100, seed=3)
    assert Counter(r.source for r in mixed.collect()) == {"x": 100, "y": 400, "z": 500}
    twice = mix_sources(docs, levels, {"b": 0.0, "a/x": 4.0}, share=400 / 2100, max_epochs=3, seed=3)
    counts = Counter(r.source for r in twice.collect())
    assert counts == {"x": 300, "y": 100}


def test_text_scores_against_direct_counts(docs):
    tokens = {i: [*_words(t), None] for i, t in enumerate(_texts())}
    counts = Counter(w for i, own in tokens.items() if i % 4 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for r in text_scores(docs, F.col("doc_id") % 4 != 0).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
        assert r.score < 0


def test_text_scores_count_pairs_too_rare_for_the_filter(spark, monkeypatch):
    # Made-up texts; from 41 tokens on, pairs need a larger count than any has here.
    texts = ["a b c d", "a b d c", "b a a c", "c d a b", "d d d b", "a b a e", "", None, "e f", "b c zz a"]
    tokens = {i: [*_words(t), None] for i, t in enumerate(texts)}
    learnt = [own for i, own in tokens.items() if i < 9]
    counts = Counter(w for own in learnt for w in own)
    pairs = Counter(p for own in learnt for p in zip([None, *own], own, strict=False))
    total, kinds = sum(counts.values()), len(counts)
    monkeypatch.setattr("tabflow.llm.language_model.FILTERED", 4)
    monkeypatch.setattr("tabflow.llm.language_model.COUNTED", 10)
    monkeypatch.setattr("tabflow.llm.language_model.CHUNK", 12)
    assert max(pairs.values()) < total / 4

    scored = text_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2), F.col("doc_id") < 9)
    found = {r.doc_id: r.score for r in scored.collect()}
    for i, own in tokens.items():
        chances = [
            0.1 * pairs[before, w] / max(counts[before], 1) + 0.9 * (counts[w] or kinds) / (total + kinds)
            for before, w in zip([None, *own], own, strict=False)
        ]
        assert found[i] == pytest.approx(np.log10(chances).sum())


def test_neighbours_against_brute_force(spark):
    # Random directions have no clusters that would help an index.
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 64), (9002, [float("nan")] * 64), (9003, [None] * 64), (9004, [1.0])]
    found = defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].append((r.rank, r.vec_id))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for i, near in found.items():
        exact = np.argsort(-np.where(np.arange(3000) == i, -np.inf, vectors.astype(float) @ vectors[i].astype(float)))[:20]
        hits += len({v for _, v in near} & set(exact.tolist()))
    assert hits / (20 * len(found)) >= 0.95


def test_urls(spark):
    rows = [(1, "http://A.Example.NET/en/x?q"), (2, "https://example.net"), (3, "http://ads.example.com/de/"), (4, "https://ads.org/"), (5, None), (6, "no scheme"), (7, "http://ok.org/fr/#x")]
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("allow", "org", "/fr/")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, F.col("host").contains("ads")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        2: ("example.net", "", None, "allow"),
        3: ("ads.example.com", "/de/", None, "block"),
        4: ("ads.org", "/", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("ok.org", "/fr/", "org/fr/", "allow"),
    }


def test_personal_data_and_what_its_context_reveals(spark):
    # Made-up addresses and account names.
    rows = [(k, f"Please contact me user{k}@mail.example for more.") for k in range(40)]
    rows += [(100, "Please contact me ACC-2291-77 today."), (101, "😀 x@y.zz 10.0.0.256 1.2.3.4, 4111 1111 1111 1111"), (102, None), (103, "build 20260105 done")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[100].spans == "context:18:29" and found[100].n_email == 0
    assert found[101].spans == "email:2:8,ip:20:27,card:29:48"
    assert found[102].spans == found[103].spans == ""


def test_words_before_every_kind_of_personal_data_reveal_identifiers(spark):
    # Made-up addresses, numbers and account names. The order numbers look like cards, but only one in ten passes for one.
    def card(k, check):
        digits = f"4{k:014d}"
        total = sum(sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(digits))
        digits += str((-total + check) % 10)
        return " ".join(digits[n : n + 4] for n in range(0, 16, 4))

    texts = []
    for k in range(120):
        name = chr(97 + k % 26) + chr(97 + k // 26)
        texts += [f"Please write to {name}@mail.example soon.", f"You can call me +1 (017) 555-{k:04d} today.", f"He paid by card {card(k, 0)} then."]
        texts += [f"We sent order number {card(1000 + k, k % 10)} out."]
    before = ["Please write to", "You can call me", "He paid by card", "We sent order number", "We built version"]
    texts += [f"{words} ACC-2291-77 now." for words in before]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data(rows).collect()}
    assert [found[len(texts) - 5 + k] for k in range(5)] == [*["context:16:27"] * 3, "", ""]
    assert all(found[k].startswith(("email", "phone", "card")[k % 4]) for k in range(480) if k % 4 < 3)


def test_classifiers_on_held_out_rows(spark):
    # Made-up texts: bad ones are full of symbols, toxic ones have one of three marked words.
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(1200):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(rng.randint(5, 60))]
        good, toxic = k % 4 != 0, k % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["vilest", "vilely", "nastiest"])
        rows.append((k, " ".join(words if good else [w + "$$#" for w in words])))
        labels.append((k, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") % 3 != 0
    quality = {r.doc_id: r for r in quality_scores(docs, marks, learn).collect()}
    toxicity = {r.doc_id: r for r in toxicity_scores(docs, marks, learn).collect()}
    held = [row for row in labels if row[0] % 3 == 0]
    assert np.mean([quality[k].predicted == good for k, good, _ in held]) > 0.95
    assert np.mean([toxicity[k].predicted == toxic for k, _, toxic in held]) > 0.95
    assert all(0 <= x[k].score <= 1 for x in (quality, toxicity) for k in (5000, 5001))


def test_isotonic():
    assert np.all(np.diff(isotonic(np.array([9.0, 9, 9, 9]), np.array([1.0, 5, 3, 9]))) >= 0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    everything = F.lit(True)
    results = [
        near_duplicates(docs),
        exact_copies(docs),
        pack_documents(docs),
        mix_sources(docs, {"lang": "lang"}, {}),
        text_scores(docs, everything),
        personal_data(docs),
        quality_scores(docs, labels, everything),
        toxicity_scores(docs, labels, everything),
        nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), everything),
        judge_urls(spark.createDataFrame([], "page_id long, url string"), [], F.lit(False)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
