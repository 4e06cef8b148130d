"""Near-duplicate documents by min-max hashing.

Every document is reduced to the set of its word shingles. Each of a number of
hash permutations is evaluated once and gives two signature values, the set's
minimum and its maximum; either one is equal for two sets with a probability
equal to their Jaccard similarity. Bands of signature values bring candidates
together, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.components import connected_components
from tabflow.llm.row_keys import with_row_key
from tabflow.llm.shingles import shingle_sets
from tabflow.llm.words import mix
from tabflow.session import checkpoint_root, share_package

SIGNATURE = "id long, n long, digest binary, bands array<long>"
BLOCK = 4096


def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20260105)
    return (
        rng.integers(0, 1 << 31, size=(count, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
        rng.integers(0, 1 << 32, size=(count, 1), dtype=np.uint32),
    )


def min_max_signature(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Minima, then maxima, of the set under each permutation."""
    low = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(len(factors), dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), BLOCK):
        values = short[None, start : start + BLOCK] * factors + shifts
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _signatures(width: int, bands: int, rows: int):
    count = -(-bands * rows // 2)
    factors, shifts = _permutations(count)
    # Neighbours in a band come from different permutations.
    order = np.random.default_rng(7).permutation(2 * count)[: bands * rows].reshape(bands, rows)
    places = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                with np.errstate(over="ignore"):
                    digests.append(np.array([shingles.sum(), mix(shingles + np.uint64(1)).sum()]).tobytes())
                    if len(shingles):
                        signature = min_max_signature(shingles, factors, shifts)[order].astype(np.uint64)
                        keys.append(mix(((signature + np.uint64(1)) * places).sum(axis=1)).view(np.int64))
                    else:
                        keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "digest", "bands"],
            )

    return sign


def _full_sets(width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return build


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) and whether their full sets are similar enough to link them."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return (
        pairs.join(right, "b")
        .join(left, "a")
        .withColumn("shared", shared)
        .select("a", "b", (100 * F.col("shared") >= percent * union).alias("linked"))
    )


def _meetings(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents around one centre that may be linked.

    `spokes` has (centre, id, component, apart); a pair needs two components and a
    document that is apart. Around a centre, shingles are put in order: first those
    that the centre lacks, rare ones ahead, then those it has. The first shingle
    that two linked sets share comes early in both, as nearly all of each set must
    follow it. A document unlike its centre has many shingles that the centre
    lacks, so it meets only documents that share its rare ones, not the whole group.
    """
    own = sets.select("id", F.col("shingles").alias("own"))
    central = sets.select(F.col("id").alias("centre"), F.col("shingles").alias("central"))
    n = F.size("own")
    around = (
        spokes.join(own, "id")
        .join(central, "centre")
        .select(*spokes.columns, n.alias("n"), F.array_except("own", "central").alias("new"), F.array_intersect("own", "central").alias("known"))
        .withColumn("early", F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1)
        .withColumn("known", F.slice("known", F.lit(1), F.greatest(F.col("early") - F.size("new"), F.lit(0))))
        .checkpoint()
    )
    new = around.select("centre", "id", F.explode("new").alias("shingle"))
    repeated = new.groupBy("centre", "shingle").agg(F.count("*").alias("times")).where("times > 1")
    found_again = new.join(repeated, ["centre", "shingle"]).groupBy("centre", "id")
    found_again = found_again.agg(F.array_sort(F.collect_list(F.struct("times", "shingle")))["shingle"].alias("again"))
    again = F.coalesce("again", F.array().cast("array<bigint>"))
    entries = (
        around.join(found_again, ["centre", "id"], "left")
        .withColumn("alone", F.size("new") - F.size(again))
        .select(*spokes.columns, "n", "early", "alone", F.posexplode(F.concat(again, "known")).alias("place", "shingle"))
        .withColumn("place", F.col("place") + F.col("alone"))
        .where("place < early")
        .select(*spokes.columns, "shingle", "n", (F.col("n") - F.col("place")).alias("left"))
        .checkpoint()
    )
    x, y = entries.where("apart").alias("x"), entries.alias("y")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    met = x.join(
        y,
        (F.col("x.centre") == F.col("y.centre"))
        & (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("y.apart") | (F.col("x.id") < F.col("y.id")))
        & enough,
    )
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    bands: int = 25,
    rows: int = 5,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` % or more.

    Returns one row per document: the id, n_shingles, component_id (the smallest
    id reachable over links, the document itself included) and kept (whether it
    is that document). With 25 bands of 5 values a pair at 80 % is missed once in
    20,000 times, and pairs above it more rarely still.

    Documents with equal sets enter the search once. Within a bucket all
    documents are compared with one centre; documents that this leaves outside
    the centre's component are then compared with those around the centre with
    which they share a shingle early in an order that puts the centre's own
    shingles last. No link can lie elsewhere, so a bucket of n near copies costs
    about n comparisons, not n squared.

    Null and empty texts have no shingles and are linked with nothing. Rows with
    a null id are kept and linked with nothing. Rows that share an id count as
    one document. Other columns are ignored.
    """
    share_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(_signatures(width, bands, rows), SIGNATURE).checkpoint()

    usable = signed.where("n > 0 and id is not null")
    unique = usable.groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    unique = unique.checkpoint()
    entries = unique.select("id", "n", F.posexplode("bands").alias("band", "value")).select(
        "id", "n", F.xxhash64("band", "value").alias("bucket")
    )
    shared = entries.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    members = entries.join(shared.select("bucket", "centre"), "bucket").checkpoint()

    wanted = members.select("id").distinct()
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(_full_sets(width), "id long, shingles array<long>").checkpoint()
    spokes = members.where("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    near_centre = _confirmed(spokes, sets, percent).checkpoint()
    links = near_centre.where("linked").select("a", "b")
    found = connected_components(links)

    # What the centres left apart: documents outside the component of their centre.
    placed = (
        near_centre.select(F.col("a").alias("centre"), F.col("b").alias("id"))
        .join(found.select(F.col("node").alias("id"), "component"), "id", "left")
        .join(found.select(F.col("node").alias("centre"), F.col("component").alias("hub")), "centre", "left")
        .select("centre", "id", F.coalesce("component", "id").alias("component"), F.coalesce("hub", "centre").alias("hub"))
        .select("centre", "id", "component", (F.col("component") != F.col("hub")).alias("apart"))
        .checkpoint()
    )
    crowded = placed.where("apart").select("centre").distinct()
    others = _meetings(placed.join(crowded, "centre", "left_semi"), sets, percent)
    more = _confirmed(others, sets, percent).where("linked").select("a", "b").checkpoint()
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    groups = unique.select("digest", F.col("id").alias("node")).join(found, "node", "left")
    groups = groups.select("digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return signed.join(groups, "digest", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows left when one of each group of near-duplicates stays, that with the smallest id.

    Rows are judged one by one, also where ids are null or repeated.
    """
    rows, key = with_row_key(docs, id_column)
    dropped = near_duplicates(rows, key, **options).where("not kept").select(key)
    return rows.join(dropped, key, "left_anti").select(docs.columns)
