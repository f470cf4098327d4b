"""Mixing documents to target weights by hierarchical budgeting.

Weights are given along a tree of groups, say domain, language and source. The token
budget flows from the root down. A group that can't use its share (its tokens times the
allowed epochs) leaves the rest to its siblings; only when all siblings are full does it
reach the level above. Each leaf then takes its tokens from seeded epochs: whole epochs
first, then a prefix of the next one's order. Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.session import staged

from .corpus import read_table

BUCKETS = 4_096
SPACES = r"[\x20\x09-\x0D]+"

# shares of the default mixture: a node's weight among its siblings; nodes not named weigh 1
WEIGHTS = {
    "long": 2.0, "short": 3.0,
    "long/en": 5.0, "long/de": 2.0, "long/fr": 2.0, "long/es": 1.0,
    "short/en": 4.0, "short/de": 2.0, "short/fr": 2.0, "short/es": 2.0,
}
LONG_FROM = 8_000
BUDGET_SHARE = 1.0  # as many tokens as there are; groups short of their share are repeated
EPOCHS = 4


def token_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, float], budget: float, epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with each leaf's ``budget`` in tokens.

    Among siblings, those that fill up at the common rate are found by one ordered pass:
    in order of capacity by weight, a group is full if the rate that the rest would get
    exceeds its own. Groups of weight 0 get nothing, and leave the groups above them no room.
    """
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None

    def weight_of(path: list[str]) -> Column:
        return F.coalesce(F.element_at(table, F.concat_ws("/", *path)), F.lit(1.0)) if weights else F.lit(1.0)

    wanted = F.least(*[weight_of(levels[:depth]) for depth in range(1, len(levels) + 1)], F.lit(1.0)) > 0
    useful = F.when(wanted, F.col("tokens")).otherwise(0)
    budgets = None
    for depth in range(1, len(levels) + 1):
        own, parent = levels[:depth], levels[: depth - 1]
        nodes = leaves.groupBy(own).agg((F.sum(useful) * epochs).cast("double").alias("room")).withColumn("weight", weight_of(own))
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("given", F.lit(float(budget)))
        siblings = Window.partitionBy(parent)
        order = siblings.orderBy(F.when(F.col("weight") > 0, F.col("room") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), levels[depth - 1])
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
        heavier = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
        nodes = nodes.withColumn("full", (F.col("weight") > 0) & (left * F.col("weight") >= F.col("room") * heavier))
        spare = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.greatest(spare, F.lit(0.0)) * F.col("weight") / F.nullif(open_weight, F.lit(0.0))
        share = F.when(F.col("full"), F.col("room")).otherwise(F.coalesce(share, F.lit(0.0)))
        budgets = nodes.select(*own, share.alias("given"))
    return leaves.join(budgets, levels).withColumnRenamed("given", "budget")


def mixed(
    docs: DataFrame, levels: dict[str, Column], weights: dict[str, float], budget_share: float, epochs: int = EPOCHS, seed: int = 1,
    tokens: str = "tokens", epoch: str = "epoch",
) -> DataFrame:
    """``docs`` drawn to the target weights, one row for each time a document is taken.

    ``levels`` names the groups from the top down, ``weights`` the weight of each node by its
    path ('web/en'). The budget is ``budget_share`` of all tokens. Added columns: the levels,
    ``tokens`` and ``epoch`` (from 0); columns of those names are replaced, and names that
    begin with '_mix' are reserved. A null group counts as ''. A leaf exceeds its budget by less
    than one document; rows that repeat id and text are taken or left together. Documents
    without tokens come along with the first epoch of a leaf that takes at least one whole epoch.

    An epoch's order goes by hash buckets and then by hash, so the prefix is found from
    bucket sums; only the hashes of the bucket at its end are sorted, never texts.
    """
    names = list(levels)
    own = [c for c in docs.columns if c not in (*names, tokens, epoch)]
    rows = docs.withColumn("_mix_place", F.xxhash64(F.lit(seed), "doc_id", "text"))
    rows = rows.withColumn("_mix_bucket", F.pmod("_mix_place", F.lit(BUCKETS)))
    rows = rows.select(*own, "_mix_place", "_mix_bucket", *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()])
    words = token_count(F.col("text"))
    sums = staged(rows.groupBy(*names, "_mix_bucket").agg(F.sum(words).alias("_mix_tokens")), "buckets")
    leaves = sums.groupBy(names).agg(F.sum("_mix_tokens").alias("tokens")).where("tokens > 0")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, names, weights, min(budget_share, epochs) * total, epochs)
    plan = plan.withColumn("_mix_whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    plan = plan.select(*names, "_mix_whole", (F.col("budget") - F.col("_mix_whole") * F.col("tokens")).alias("_mix_rest"))

    # where in the order of buckets the last, partial epoch of each leaf ends
    turn = F.xxhash64(F.lit(seed), "_mix_whole", "_mix_bucket")
    ordered = sums.join(plan, names).withColumn("turn", turn)
    before = Window.partitionBy(names).orderBy("turn", "_mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_mix_rest") - F.coalesce(F.sum("_mix_tokens").over(before), F.lit(0))
    end = F.max(F.when(F.col("left") > 1e-6, F.struct("turn", "left"))).alias("end")
    ends = ordered.withColumn("left", left).groupBy(*names, "_mix_whole").agg(end)
    ends = staged(ends.select(*names, "_mix_whole", F.col("end.turn").alias("_mix_end"), F.col("end.left").alias("_mix_left")), "ends")

    # and where in that bucket's order of hashes
    taken = rows.join(ends, names).withColumn("_mix_turn", turn)
    order = F.struct(F.xxhash64("_mix_whole", "_mix_place"), "_mix_place")
    last = taken.where("_mix_turn = _mix_end").groupBy(*names, "_mix_left", order.alias("at")).agg(F.sum(words).alias("n"))
    before = Window.partitionBy(names).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("so_far", F.coalesce(F.sum("n").over(before), F.lit(0))).where("so_far < _mix_left")
    cuts = last.groupBy(names).agg(F.max("at").alias("_mix_cut"))
    more = (F.col("_mix_turn") < F.col("_mix_end")) | ((F.col("_mix_turn") == F.col("_mix_end")) & (order <= F.col("_mix_cut")))
    times = F.col("_mix_whole") + F.coalesce(more, F.lit(False)).cast("long")
    chosen = taken.join(staged(cuts, "cuts"), names, "left").withColumn("_mix_times", times).where("_mix_times > 0")
    return chosen.select(*own, *names, words.alias(tokens), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_mix_times") - 1)).alias(epoch))


def by_form_language_source(docs: DataFrame, mark: str = "") -> DataFrame:
    """The default mixture: long and short documents, then language, then source. ``mark`` leads the added names."""
    form = F.when(F.length("text") >= LONG_FROM, "long").otherwise("short")
    levels = {f"{mark}domain": form, f"{mark}language": F.col("lang"), f"{mark}origin": F.col("source")}
    return mixed(docs, levels, WEIGHTS, BUDGET_SHARE, tokens=f"{mark}tokens", epoch=f"{mark}epoch")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents taken for the default mixture: doc_id, tree path, tokens, epoch."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return by_form_language_source(docs).select("doc_id", "domain", "language", "origin", "tokens", "epoch")
