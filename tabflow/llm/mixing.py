"""Mixing sources to target weights.

Sources form a tree, such as domain, language, source. A token budget is handed
down the tree by weight. A child that has fewer tokens than its share takes what
it has, and its siblings share the rest; only what a whole family can't supply
goes back to the level above. Each leaf then takes whole epochs of its documents
and, for what is left, the first documents of one more epoch, whose order comes
from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.session import checkpoint_root

#: Up to this many leaves their table is broadcast; beyond it, joins shuffle.
BROADCAST_LEAVES = 100_000
#: Bits of the order hash by which the end of a prefix is narrowed down, at a time.
DIGIT = 12


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _path(levels: list[str]) -> Column:
    return F.concat_ws("/", *levels)


def share_out(leaves: DataFrame, levels: list[str], weights: Mapping[str, float], budget: Column) -> DataFrame:
    """Add `target` to leaves, a table with the level columns and `supply`.

    `weights` maps paths like "news" or "news/en" to weights among siblings;
    others weigh 1. A path that weighs 0 gets nothing.
    """
    known = F.create_map(*[F.lit(x) for item in weights.items() for x in (item[0], float(item[1]))]) if weights else None

    def weight(depth: int) -> Column:
        return F.lit(1.0) if known is None else F.coalesce(F.try_element_at(known, _path(levels[:depth])), F.lit(1.0))

    allowed = F.lit(True)
    for depth in range(1, len(levels) + 1):
        allowed = allowed & (weight(depth) > 0)
    leaves = leaves.withColumn("supply", F.when(allowed, F.col("supply").cast("double")).otherwise(0.0))
    total = leaves.agg(F.least(F.sum("supply"), budget.cast("double"))).first()[0] or 0.0
    above = None
    for depth in range(1, len(levels) + 1):
        keys, parents = levels[:depth], levels[: depth - 1]
        nodes = leaves.groupBy(*keys).agg(F.sum("supply").alias("has")).withColumn("weight", weight(depth))
        nodes = nodes.join(above, parents) if parents else nodes.withColumn("parent", F.lit(total))
        family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
        by_need = family.orderBy(F.when(F.col("weight") > 0, F.col("has") / F.col("weight")).otherwise(0.0), keys[-1])
        smaller = by_need.rowsBetween(Window.unboundedPreceding, -1)
        larger = by_need.rowsBetween(0, Window.unboundedFollowing)
        # The share per weight if this node and all larger ones divide what the smaller ones leave.
        level = (F.col("parent") - F.coalesce(F.sum("has").over(smaller), F.lit(0.0))) / F.sum("weight").over(larger)
        nodes = nodes.withColumn("level", F.when(F.col("weight") > 0, level))
        short = F.col("has") > F.col("level") * F.col("weight")
        settled = F.max(F.when(short, F.col("level"))).over(family)
        target = F.coalesce(F.least("has", F.col("weight") * settled), F.col("has"))
        above = nodes.select(*keys, target.alias("parent"))
    return leaves.join(above.withColumnRenamed("parent", "target"), levels)


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, str],
    weights: Mapping[str, float],
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Choose documents so that the sources' tokens approach their weights.

    `levels` names the tree's levels, outermost first, with an SQL expression
    for each. The budget is `share` times the tokens of all documents; tokens are
    words. No document is taken more than `max_epochs` times. A leaf's choice ends at
    the document boundary nearest to its budget. Returns the chosen
    documents with their columns and `mix_epoch`, from 0; a document that is taken
    twice comes twice.

    A null level counts as "". Documents without words come with the others of
    their place in the order. Rows with one id, null included, share a place.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    names = [f"mix_{name}" for name in levels]
    clashing = {*names, "mix_epoch"} & set(docs.columns)
    if clashing:
        raise ValueError(f"documents already have columns named {sorted(clashing)}")
    placed = {f"mix_{name}": F.coalesce(F.expr(column).cast("string"), F.lit("")) for name, column in levels.items()}
    key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    sizes = docs.select(key.alias("key"), count_words(F.col(text_column)).alias("tokens"), *[c.alias(n) for n, c in placed.items()])
    sizes = sizes.checkpoint()

    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")).withColumn("supply", F.col("tokens") * max_epochs)
    leaves = share_out(leaves, names, weights, F.sum("tokens") * share)
    epochs = F.when(F.col("tokens") > 0, F.floor((F.col("target") + 0.5) / F.col("tokens"))).otherwise(F.lit(0))
    leaves = leaves.select(*names, epochs.alias("epochs"), (F.col("target") + 0.5 - epochs * F.col("tokens")).alias("rest")).checkpoint()
    small = leaves.count() <= BROADCAST_LEAVES

    def with_leaf(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(table) if small else table, names)

    # Narrow down the place in the order at which each leaf's prefix ends.
    order = F.xxhash64("key", F.lit(seed), "epochs")
    rows = with_leaf(sizes, leaves).select(*names, "tokens", order.alias("place"))
    ends, cuts = leaves.select(*names, "rest"), None
    for shift in (64 - DIGIT, 64 - 2 * DIGIT, 0):
        part = F.shiftright("place", shift)
        sums = rows.groupBy(*names, part.alias("part")).agg(F.sum("tokens").alias("tokens"))
        running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("part"))
        reached = with_leaf(sums.withColumn("running", running), ends)
        # The prefix ends at the document boundary nearest to the budget.
        full = F.col("running") - (0 if shift else F.col("tokens") / 2) <= F.col("rest")
        ends = reached.groupBy(*names).agg(
            F.max(F.when(full, F.col("part"))).alias("last"),
            F.min(F.when(~full, F.col("part"))).alias("next"),
            (F.first("rest") - F.coalesce(F.max(F.when(full, F.col("running"))), F.lit(0))).alias("rest"),
        )
        if shift:
            ends = ends.checkpoint()
            rows = with_leaf(rows, ends.select(*names, "next")).where(part == F.col("next")).drop("next")
        through = F.shiftleft("last", shift).bitwiseOR(F.lit((1 << shift) - 1))
        found = ends.select(*names, through.alias("through"))
        cuts = found if cuts is None else cuts.unionByName(found)
    cuts = cuts.groupBy(*names).agg(F.max("through").alias("through"))
    plan = leaves.select(*names, "epochs").join(cuts, names, "left").checkpoint()

    taken = F.col("epochs") + F.when(F.xxhash64(key, F.lit(seed), "epochs") <= F.col("through"), 1).otherwise(0)
    chosen = with_leaf(docs.withColumns(placed), plan).withColumn("mix_taken", taken).where("mix_taken > 0")
    return chosen.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(0), F.col("mix_taken").cast("int") - 1)).alias("mix_epoch"))
