"""Bronze: append-only raw history with lineage.

``bronze_history`` computes, in one set-based pass, exactly the rows that
running the incremental ingest once per arrival day would have stored: a row
enters unless its key entered in an earlier run. It is the backfill form of
:func:`vitrine.plans.jobs.ingest_runs`, which writes the same rows run by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.relational import first_arrivals
from vitrine.sources.feeds import FEEDS, Feed, key_columns, key_is_null


def with_run(df: DataFrame) -> DataFrame:
    """Add the ingest run a raw row belongs to: the date it was received."""
    return df.withColumn("run_date", F.to_date("received_at"))


def run_batch_id(prefix: str = "bronze") -> F.Column:
    """Deterministic batch id of a run: prefix plus the run date."""
    return F.concat(F.lit(prefix + "-"), F.date_format("run_date", "yyyyMMdd"))


def feed_history(raw: DataFrame, feed: Feed, batch_prefix: str = "bronze") -> DataFrame:
    """Bronze rows of one feed after ingesting every arrival day in order."""
    df = with_run(raw)
    keys = key_columns(feed)
    names = [f"_k{i}" for i in range(len(keys))]
    kept = first_arrivals(df, keys, names, key_is_null(feed))
    return kept.withColumn("batch_id", run_batch_id(batch_prefix)).withColumn(
        "load_timestamp", F.col("received_at")
    )


def bronze_history(raw: dict[str, DataFrame], batch_prefix: str = "bronze") -> dict[str, DataFrame]:
    """Bronze history of every feed present in ``raw``."""
    return {name: feed_history(df, FEEDS[name], batch_prefix) for name, df in raw.items()}


def ingest_counts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per run of one feed: rows read and rows appended by an in-order incremental ingest."""
    read = with_run(raw).groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_read"))
    appended = feed_history(raw, feed).groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_appended"))
    return (
        read.join(appended, "run_date", "left")
        .select(
            F.lit(feed.name).alias("feed"),
            "run_date",
            F.col("rows_read").cast("long"),
            F.coalesce("rows_appended", F.lit(0)).cast("long").alias("rows_appended"),
        )
    )
