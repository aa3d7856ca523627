"""Join, lookup and upsert operators."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_key(
    df: DataFrame, dim: DataFrame | None, on: str, dim_on: str, key: str, out: str, current_only: bool = True
) -> DataFrame:
    """Swap a business key for the dimension's surrogate key, or -1 when none matches.

    Without a dimension (``None``) the key is NULL: its readers don't need it, so nothing is joined.
    """
    if dim is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    d = dim.where(F.col("is_current")) if current_only else dim
    d = d.where(F.col(key) != -1).select(F.col(dim_on).alias("_bk"), F.col(key).alias("_sk"))
    joined = df.join(d, df[on] == d["_bk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_sk"), F.lit(-1).cast("long"))).drop("_bk", "_sk")


@dataclass
class Upsert:
    """Result of an upsert: the new table and each row's action (insert, update or keep)."""

    table: DataFrame
    tagged: DataFrame

    def counts(self) -> dict[str, int]:
        rows = self.tagged.groupBy("_action").count().collect()
        got = {r["_action"]: r["count"] for r in rows}
        return {a: int(got.get(a, 0)) for a in ("insert", "update", "keep")}


def upsert(target: DataFrame, source: DataFrame, keys: list[str], preserve: tuple[str, ...] = ()) -> Upsert:
    """Merge ``source`` into ``target`` by ``keys``.

    Every matched row is overwritten by the source row (a match always counts
    as an update, and a source NULL overwrites), unmatched source rows are
    inserted and target-only rows are kept; nothing is deleted. Columns in
    ``preserve`` keep the target's value on a match (a stable surrogate key).
    One full outer join on the keys does the work.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s_cols = [c for c in cols if c in source.columns]
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in s_cols], F.lit(True).alias("_in_s"))
    cond = None
    for k in keys:
        e = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = e if cond is None else cond & e
    j = t.join(s, cond, "full_outer")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    out = []
    for c in cols:
        if c in preserve:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}") if c in s_cols else F.lit(None)).alias(c))
        elif c in s_cols:
            out.append(F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_s & ~in_t, F.lit(None)).otherwise(F.col(f"t_{c}")).alias(c))
    action = F.when(in_s & in_t, "update").when(in_s, "insert").otherwise("keep").alias("_action")
    tagged = j.select(*out, action)
    return Upsert(tagged.drop("_action"), tagged)


def first_arrivals(
    df: DataFrame, key_cols: list[Column], key_names: list[str], null_key: Column, run_col: str = "run_date"
) -> DataFrame:
    """Rows that an incremental, key-deduplicating append would store, computed in one pass.

    A row is kept when no row with the same key arrived in an earlier run;
    rows sharing a key inside its first run are all kept, and rows with a NULL
    key part are always kept. The per-key first run is a partial aggregate
    (map-side combined), joined back by a semi join on the key, where it already
    lies. A hot key costs one pre-aggregated row there, and adaptive execution can
    split its rows over tasks. NULL-key rows skip the shuffle entirely.
    """
    nulls = df.where(null_key)
    keyed = df.where(~null_key).select("*", *key_cols)
    firsts = keyed.groupBy(*[F.col(k).alias(f"_first{k}") for k in key_names]).agg(F.min(run_col).alias("_first_run"))
    same_key = [F.col(k) == F.col(f"_first{k}") for k in key_names]
    # No run precedes the first. An equality would become a join key, and the first runs would be shuffled again for it.
    in_first_run = reduce(lambda a, b: a & b, same_key) & (F.col(run_col) <= F.col("_first_run"))
    kept = keyed.join(firsts, in_first_run, "left_semi").select(*df.columns)
    return kept.unionByName(nulls)


def compare_states(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Every key of two states of a table with ``change``: added, removed, changed or same.

    Keys must be unique within each state. NULL equals NULL, in keys too. One full outer join on the keys.
    """
    rest = [c for c in before.columns if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(k).alias(f"{name}_{k}") for k in keys], F.struct(F.lit(True), *rest).alias(name))

    same_key = [F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}")) for k in keys]
    j = side(before, "_b").join(side(after, "_a"), reduce(lambda x, y: x & y, same_key), "full_outer")
    change = (
        F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
        .when(F.col("_b").eqNullSafe(F.col("_a")), "same").otherwise("changed")
    )
    return j.select(*[F.coalesce(f"_b_{k}", f"_a_{k}").alias(k) for k in keys], change.alias("change"))
