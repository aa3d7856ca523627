"""Dimensional-modelling operators: surrogate keys, unknown members and type 2 history."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ranking import global_positions


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored surrogate key, 0 when none (the unknown member -1 does not count)."""
    v = df.agg(F.max(key).alias("m")).collect()[0]["m"]
    return max(int(v or 0), 0)


def assign_surrogate_keys(new_rows: DataFrame, business_key: str, key: str, base: int) -> DataFrame:
    """Give new rows keys base+1, base+2, ... in ascending binary order of the business key."""
    ranked, _ = global_positions(new_rows.drop(key), [F.col(business_key).asc()], "_pos")
    return ranked.withColumn(key, (F.lit(base) + F.col("_pos")).cast("long")).drop("_pos")


def seed_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Add the unknown member (key -1) unless the dimension already holds it."""
    key = next(iter(values))
    spark = dim.sparkSession
    row = spark.range(1).select(
        *[
            (F.lit(values[c]) if c in values else F.lit(None)).cast(dim.schema[c].dataType).alias(c)
            for c in dim.columns
        ]
    )
    return dim.unionByName(row.join(dim.select(key), key, "left_anti"))


@dataclass
class Scd2Result:
    table: DataFrame
    expired: DataFrame  # surrogate keys expired in this load
    inserted: DataFrame  # rows added in this load


def scd2_apply(
    existing: DataFrame,
    source: DataFrame,
    business_key: str,
    key: str,
    tracked: tuple[str, ...],
    clock,
    base: int | None = None,
) -> Scd2Result:
    """Apply one snapshot to a type 2 dimension.

    Current versions whose tracked columns differ (NULL read as '') are
    expired at ``clock``; every source member then lacking a current version
    gets a new open version starting at ``clock`` with the next surrogate keys.
    Vanished members stay current and untracked changes add nothing. ``base``
    is the largest stored key when the caller knows it (0 for a first load).
    """
    ts = F.lit(clock).cast("timestamp_ntz")
    cur = existing.where(F.col("is_current") & (F.col(key) != -1))
    src = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns])
    diff = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(t), F.lit("")) != F.coalesce(F.col(f"s_{t}"), F.lit("")) for t in tracked],
    )
    expired = (
        cur.join(src, cur[business_key] == src[f"s_{business_key}"], "inner")
        .where(diff)
        .select(F.col(key).alias("_expire"))
    )
    flagged = existing.join(expired, existing[key] == expired["_expire"], "left")
    hit = F.col("_expire").isNotNull()
    updated = flagged.select(
        *[
            F.when(hit, ts).otherwise(F.col(c)).alias(c) if c == "effective_end_date"
            else F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.col(c)
            for c in existing.columns
        ]
    )
    still_current = cur.join(expired, cur[key] == expired["_expire"], "left_anti").select(business_key)
    fresh = source.join(still_current, business_key, "left_anti")
    base = max_key(existing, key) if base is None else base
    fresh = fresh.select(
        *[
            F.col(c) if c in source.columns
            else ts.alias(c) if c == "effective_start_date"
            else F.lit(True).alias(c) if c == "is_current"
            else F.lit(None).cast(existing.schema[c].dataType).alias(c)
            for c in existing.columns
        ]
    )
    inserted = assign_surrogate_keys(fresh, business_key, key, base).select(*existing.columns)
    return Scd2Result(updated.unionByName(inserted), expired, inserted)
