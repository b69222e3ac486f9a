"""Mix sources of documents to target weights, with a cap on how often a source may repeat.

Capped water-filling: every source gets its weight's share of the wanted total; a source
whose share exceeds ``max_epochs`` times its size is clamped there, and the excess is shared
by the others in proportion to their weights, until no share is above its cap.  Sorted by
cap over weight, the clamped sources come first, so running sums give that fixed point.

Documents are then repeated whole as often as their source's rate says, and a seeded
selection is taken once more for the fraction: documents stand in a seeded random order
within their source, and those that end before the fraction of the source's size are
taken.  The order is cut into blocks, so no task sees a whole source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from synclog.llm.words import WORD
from synclog.session import materialize

BLOCK_ROWS = 50_000
# The plan has one row per source; up to this size it is sent to every task, so that no document moves.
SENT_PLAN_BYTES = 8_000_000


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """(source, source_size, target) from one row of (source, source_size) per source.

    Sources in code-point order, null last, take the ``weights`` in turn.  ``share`` is the
    wanted total as a multiple of all sizes; if all caps together are less, every source
    is clamped.  Sources of size 0 get target 0.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    every = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
    )
    # The level that the remaining total would reach if exactly the sources before this one were clamped.
    filled = ranked.withColumn(
        "reached", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # It rises as long as clamping is right and falls afterwards, so the highest one is the common level.
    settled = filled.withColumn("common", F.max("reached").over(every))
    target = F.least(F.col("cap"), F.col("weight") * F.col("common"))
    return settled.select("source", "source_size", target.alias("target"))


def _place(seed: int) -> Column:
    """A document's place in the seeded random order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", word_count())


def source_plan(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """(source, source_size, target, whole, cut): one row per source of ``docs`` (doc_id, text, source).

    The mix takes every document of a source ``whole`` times, and once more those whose place is at
    most ``cut`` (null: none).
    """
    rows = docs.select("source", word_count().alias("size"), _place(seed).alias("place"))
    blocks = max(1, docs.count() // BLOCK_ROWS)
    rows = materialize(rows.withColumn("block", F.floor((F.col("place") / 2.0**64 + 0.5) * blocks)))
    per_block = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(per_block.groupBy("source").agg(F.sum("block_size").alias("source_size")), list(weights), share, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(targets.withColumn("whole", F.floor(rate)).withColumn("wanted", (rate - F.floor(rate)) * F.col("source_size")))
    # Only the block that the wanted size ends in has to be put in order.
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select(F.col("source").alias("of"), F.col("block").alias("at"), "block_size", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("start"))
    last = starts.join(targets.select("source", "wanted"), F.col("of").eqNullSafe(F.col("source"))).filter(
        (F.col("wanted") > 0) & (F.col("start") <= F.col("wanted")) & (F.col("wanted") < F.col("start") + F.col("block_size"))).drop("source")
    inside = rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    # A document is taken if its middle lies before the wanted size, which rounds to the nearer side.
    taken = inside.withColumn("middle", F.col("start") + so_far - F.col("size") / 2.0)
    cuts = taken.groupBy(F.col("source").alias("of")).agg(
        # Every place of earlier blocks is smaller.
        F.coalesce(F.max(F.when(F.col("middle") < F.col("wanted"), F.col("place"))), F.min("place") - 1).alias("cut"))
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "source_size", "target", "whole", "cut")


def mix(docs: DataFrame, weights=(5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 0, name: str = "mix") -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source) with a struct column ``name``: size, source_size, target, copies.

    ``copies`` says how often the mix takes the row.  Null texts have size 0.  Equal rows have
    the same place and are taken alike.  An empty table gives an empty mix.  A column that is
    called ``name`` already is replaced; all others stay.
    """
    plan = materialize(source_plan(docs, weights, share, max_epochs, seed).select(F.struct("*").alias("__plan")))
    plan_bytes = plan.agg(F.sum(F.coalesce(F.octet_length("__plan.source"), F.lit(0)) + 64)).first()[0] or 0
    if plan_bytes <= SENT_PLAN_BYTES:
        plan = F.broadcast(plan)
    once_more = F.coalesce(_place(seed) <= F.col("__plan.cut"), F.lit(False)).cast("long")
    mixed = F.struct(word_count().alias("size"), "__plan.source_size", "__plan.target", (F.col("__plan.whole") + once_more).alias("copies"))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("__plan.source"))).withColumn(name, mixed).drop("__plan")
