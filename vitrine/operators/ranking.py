"""Distributed global ranking.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Here rows are range-partitioned on the ordering (sampled bounds, so hot
values of the first column are split by the later ones), sorted within each
partition and checkpointed to reliable storage, which fixes partition contents
and order. The only data that reaches the driver is one count per partition;
a row's global position is its partition's offset plus its position inside
the partition, read from ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION_BITS = 33


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> tuple[DataFrame, int]:
    """Add a 1-based position by ``order`` (which must be a total order) and return the row count.

    Uses ``DataFrame.checkpoint`` under the session's checkpoint directory.
    """
    parts = _partition_count(df)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    fixed = ranged.checkpoint(eager=True)
    counts = {
        r["pid"]: r["n"]
        for r in fixed.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    n_parts = fixed.rdd.getNumPartitions()
    offsets, total = [], 0
    for pid in range(n_parts):
        offsets.append(total)
        total += counts.get(pid, 0)
    mid = F.monotonically_increasing_id()
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    offset_array = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array().cast("array<long>")
    out = (
        fixed.withColumn("_mid", mid)
        .withColumn(name, F.element_at(offset_array, F.shiftright(F.col("_mid"), _POSITION_BITS).cast("int") + 1)
                    + pos + 1)
        .drop("_mid")
    )
    return out, total


def ntile_of(position: Column, total: int, n: int) -> Column:
    """Tile number 1..n of a 1-based position among ``total`` rows, as SQL NTILE assigns it.

    The first ``total mod n`` tiles hold one row more than the others.
    """
    q, r = divmod(total, n)
    big = r * (q + 1)
    first = ((position - 1) / F.lit(q + 1)).cast("int") + 1
    if q == 0:
        return first
    rest = F.lit(r) + ((position - F.lit(big) - 1) / F.lit(q)).cast("int") + 1
    return F.when(position <= F.lit(big), first).otherwise(rest).cast("int")
