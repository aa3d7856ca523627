"""Replays of monthly loads: dimension history and surrogate-key stability, plus upsert action counts.

Each month's load reads Silver rebuilt from the rows received up to that
month's end and applies the dimension load to the previous month's result.
The dimension is written as a table in the shared folder after every load and
read back, so lineage does not grow with the number of months and a lost
executor recomputes one month, not all. (Chaining ``checkpoint()`` calls
month after month instead made each later load measurably slower.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans import gold as G
from vitrine.plans.silver import build_silver
from vitrine.plans.bronze import bronze_history
from vitrine.sources.feeds import read_raw_feeds


def arrival_months(raw: dict[str, DataFrame], feeds: list[str]) -> list[dt.date]:
    """First days of the calendar months in which any of ``feeds`` received rows (one row per month)."""
    months = None
    for f in feeds:
        m = raw[f].select(F.trunc(F.to_date("received_at"), "month").alias("m")).distinct()
        months = m if months is None else months.union(m)
    return sorted(r["m"] for r in months.distinct().collect() if r["m"] is not None)


def _next_month(d: dt.date) -> dt.date:
    return (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def _midnight(d: dt.date) -> dt.datetime:
    return dt.datetime.combine(d, dt.time())


def _bronze_once(raw: dict[str, DataFrame], feeds: list[str]) -> dict[str, DataFrame]:
    """Bronze history of ``feeds``, checkpointed once.

    Bronze is append-only and a row's admission depends only on earlier runs,
    so the Bronze of any earlier load is this history limited to runs before
    that load: each month filters it instead of re-deriving it.
    """
    return {f: df.checkpoint(eager=True) for f, df in bronze_history({f: raw[f] for f in feeds}).items()}


class _Months:
    """Writes each month's tables under a fresh folder of the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, name: str):
        from vitrine.plans.jobs import scratch_root
        from vitrine.sources.store import TableStore

        self.store = TableStore(spark, scratch_root(spark, name))

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        self.store.write(df, "history", table)
        return self.store.read_latest("history", table)


def _until(bronze: dict[str, DataFrame], end: dt.date) -> dict[str, DataFrame]:
    return {f: df.where(F.col("run_date") < F.lit(end)) for f, df in bronze.items()}


def customer_history_replay(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every version of every person after replaying one customer-dimension load per arrival month."""
    raw = read_raw_feeds(spark, feed_dir)
    feeds = ["shoppers", "geo_points"]
    bronze = _bronze_once(raw, feeds)
    months = _Months(spark, "customer-history")
    dim = None
    for month in arrival_months(raw, feeds):
        end = _next_month(month)
        silver = build_silver(_until(bronze, end), {"customers", "geolocation"})
        res = G.load_dim_customer(dim, silver["customers"], silver["geolocation"], _midnight(end))
        dim = months.keep(res.table, "dim_customer")
    versions = dim.where(F.col("customer_key") != -1)
    w = Window.partitionBy("customer_unique_id").orderBy("effective_start_date", "customer_key")
    return versions.select(
        "customer_unique_id",
        F.row_number().over(w).cast("int").alias("version"),
        "customer_zip_code_prefix", "customer_city", "customer_state", "effective_start_date",
        "effective_end_date", "is_current",
    )


def surrogate_key_stability(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product and seller keys after monthly reloads, with the month each member was first inserted."""
    raw = read_raw_feeds(spark, feed_dir)
    feeds = ["catalog_products", "category_names", "merchants", "geo_points"]
    bronze = _bronze_once(raw, feeds)
    months = _Months(spark, "key-stability")
    products = sellers = None
    first_product = first_seller = None
    for month in arrival_months(raw, feeds):
        end = _next_month(month)
        silver = build_silver(_until(bronze, end), {"products", "category_translation", "sellers", "geolocation"})
        products = G.load_dim_product(products, silver["products"], silver["category_translation"]).table
        products = months.keep(products, "dim_product")
        sellers = G.load_dim_seller(sellers, silver["sellers"], silver["geolocation"], _midnight(end)).table
        sellers = months.keep(sellers, "dim_seller")
        p_new = products.where(F.col("product_key") != -1).select(
            F.col("product_id").alias("business_id"), F.col("product_key").alias("surrogate_key"),
            F.lit(month).alias("first_month"))
        s_new = sellers.where(F.col("seller_key") != -1).select(
            F.col("seller_id").alias("business_id"), F.col("seller_key").alias("surrogate_key"),
            F.lit(month).alias("first_month"))
        first_product = months.keep(p_new if first_product is None else first_product.unionByName(
            p_new.join(first_product.select("surrogate_key"), "surrogate_key", "left_anti")), "first_product")
        first_seller = months.keep(s_new if first_seller is None else first_seller.unionByName(
            s_new.join(first_seller.select("surrogate_key"), "surrogate_key", "left_anti")), "first_seller")
    parts = []
    if first_product is not None:
        parts.append(first_product.select(F.lit("product").alias("dimension"), "business_id", "surrogate_key",
                                          "first_month"))
    if first_seller is not None:
        parts.append(first_seller.select(F.lit("seller").alias("dimension"), "business_id", "surrogate_key",
                                         "first_month"))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]
