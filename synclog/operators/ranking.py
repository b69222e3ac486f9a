"""Distributed ranks that never put a whole key, or the whole table, into one task.

``row_number()`` over an unpartitioned window runs as a single task, and over a window
partitioned by a hot key it sorts that key's rows in one task.  Both helpers here cut the
ordering column into blocks, rank inside each bounded block, and add the running total of
the earlier blocks' sizes, which is a small table of one row per block.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows whose ordering value falls in the same block are ranked by one task.  Block
# sizes are in units of the ordering column (seq or journalid), which is unique per
# key, so a block never holds more than this many rows of one key.
DEFAULT_BLOCK = 1 << 16


def block_rank(
    df: DataFrame,
    order_col: str,
    partition_cols=(),
    rank_name: str = "rank",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``rank_name`` = 1.. by ascending ``order_col`` within ``partition_cols``.

    ``order_col`` must be an integer column unique within each partition (seq, journalid).
    The work is partitioned by (key, block), so neither a hot key nor a global rank lands
    in one task; the prefix sums run over the per-block counts only.
    """
    parts = list(partition_cols)
    blk = "__blk"
    with_blk = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block)))
    in_block = Window.partitionBy(*parts, blk).orderBy(order_col)
    ranked = with_blk.withColumn("__rn", F.row_number().over(in_block))
    counts = with_blk.groupBy(*parts, blk).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*parts).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (
        ranked.join(offsets, on=[*parts, blk], how="inner")
        .withColumn(rank_name, (F.col("__off") + F.col("__rn")).cast("long"))
        .drop(blk, "__rn", "__off")
    )


def range_rank(df: DataFrame, order_cols, rank_name: str = "rank", num_partitions=None) -> DataFrame:
    """Add ``rank_name`` = 1..n by a total order over ``order_cols`` (ties must not occur).

    The frame is range-partitioned on the ordering, so each partition holds a contiguous
    slice; a row's rank is its index inside the partition plus the sizes of all earlier
    partitions.  The partition-size table has one row per partition, a size bounded by
    configuration, so it is broadcast.  The partitioned frame is checkpointed first so
    that both uses see the same range bounds even if executors are lost.
    """
    from synclog.session import materialize

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    parted = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    )
    parted = materialize(parted)
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    counts = parted.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (
        parted.join(F.broadcast(offsets), "__pid")
        .withColumn(rank_name, (F.col("__off") + local + 1).cast("long"))
        .drop("__pid", "__mid", "__off")
    )


def last_before(df: DataFrame, order_col: str, partition_cols, values: dict, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add for each name in ``values`` its newest non-null value among the earlier rows of the same key.

    ``values`` maps names to Columns; ``order_col`` is an integer unique within each key.  As above,
    a key is cut into blocks, and only one row per block tells the later ones what came before.
    """
    parts, blk = list(partition_cols), "__blk"
    own = {f"__own_{name}": value for name, value in values.items()}
    rows = df.withColumns({blk: F.floor(F.col(order_col) / F.lit(block)), **own})
    newest = rows.groupBy(*parts, blk).agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in own])
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.select(*parts, blk, *[F.last(f"__own_{n}", ignorenulls=True).over(earlier(parts, blk)).alias(f"__old_{n}") for n in values])
    within = {n: F.last(f"__own_{n}", ignorenulls=True).over(earlier([*parts, blk], order_col)) for n in values}
    found = rows.withColumns(within).join(carried, [*parts, blk])
    return found.withColumns({n: F.coalesce(n, f"__old_{n}") for n in values}).drop(blk, *own, *[f"__old_{n}" for n in values])
