"""One-call views of the warehouse over a folder of raw feed tables.

``Warehouse`` reads the raw feeds, derives Bronze history as an in-order
daily ingest would store it, rebuilds Silver and first-loads Gold, all as lazy
DataFrames. Stored, incremental loads with an audit log live in
:mod:`vitrine.plans.jobs`; both paths share the same layer functions.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.bronze import bronze_history
from vitrine.plans.gold import GOLD_SILVER_INPUTS, Gold, gold_closure, load_gold
from vitrine.plans.jobs import scratch_root
from vitrine.plans.silver import Silver, build_silver
from vitrine.sources.feeds import FEEDS, read_raw_feeds
from vitrine.sources.store import TableStore


def load_clock(raw: dict[str, DataFrame]) -> dt.datetime:
    """Midnight after the latest arrival in any feed: a load time that follows all its data."""
    arrivals = reduce(DataFrame.unionByName, [df.select("received_at") for df in raw.values()])
    latest = arrivals.agg(F.max("received_at").alias("m")).collect()[0]["m"]
    day = (latest.date() if latest else dt.date(2000, 1, 1)) + dt.timedelta(days=1)
    return dt.datetime.combine(day, dt.time())


class Warehouse:
    """Lazily derived layers over ``feed_dir``/<feed>.parquet."""

    def __init__(
        self, spark: SparkSession, feed_dir: str, clock: dt.datetime | None = None,
        received_before: dt.datetime | None = None,
    ):
        self.spark = spark
        self.feed_dir = feed_dir
        self._clock = clock
        self.received_before = received_before

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        """Raw feeds, limited to rows received before ``received_before`` when it is set."""
        raw = read_raw_feeds(self.spark, self.feed_dir)
        if self.received_before is not None:
            cut = F.lit(self.received_before).cast("timestamp_ntz")
            raw = {k: v.where(F.col("received_at") < cut) for k, v in raw.items()}
        return raw

    @cached_property
    def clock(self) -> dt.datetime:
        return self._clock or load_clock(self.raw)

    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        return bronze_history(self.raw)

    def silver(self, only: set[str] | None = None) -> Silver:
        return build_silver(self.bronze, only)

    def materialized_silver(self, only: set[str] | None = None) -> Silver:
        """Silver tables (``only`` and their parents), each written once to the shared checkpoint folder.

        Gold reads a Silver table several times (key ranking, joins), so each
        is computed once. As Parquet tables they let every reader open only the
        columns that it needs and give the planner their sizes, and a lost
        executor has no lineage to replay.
        """
        def keep(name: str, df: DataFrame) -> DataFrame:
            if name not in self._silver_done:
                self._scratch.write(df, "silver", name)
                self._silver_done[name] = self._scratch.read_latest("silver", name)
            return self._silver_done[name]

        return build_silver(self.bronze, only, on_table=keep)

    @cached_property
    def _scratch(self) -> TableStore:
        return TableStore(self.spark, scratch_root(self.spark, "silver"))

    @cached_property
    def _silver_done(self) -> dict[str, DataFrame]:
        return {}

    @property
    def all_silver(self) -> Silver:
        return self.materialized_silver()

    def gold(self, only: set[str] | None = None, all_keys: bool = True) -> Gold:
        """Gold tables ``only`` and those they need; without ``all_keys`` no dimension is built just for its keys."""
        wanted = gold_closure(only, all_keys)
        silver = self.materialized_silver(set().union(*(GOLD_SILVER_INPUTS[t] for t in wanted)))
        # Only the type 2 dimensions stamp the load clock; other tables skip the job that derives it.
        dated = {"dim_seller", "dim_customer"} & wanted
        return load_gold(silver.tables, self.clock if dated else None, only=only, all_keys=all_keys)


__all__ = ["Warehouse", "load_clock", "FEEDS"]
