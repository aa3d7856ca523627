"""Approximate aggregates: mergeable distinct-count sketches, quantiles and heavy hitters.

* Distinct buyers per month are HyperLogLog sketches (``hll_sketch_agg``),
  stored per month; any range of months is estimated by merging the stored
  sketches (``hll_union_agg``), never by re-reading the orders.
* Delivery-day quantiles use ``percentile_approx``, whose partial aggregates
  merge across tasks with a rank error of at most n / accuracy.
* Heavy-hitter sellers are counted with a partial (map-side) aggregate per
  seller, which keeps one row per seller per task, so a seller holding a
  tenth of all items costs nothing extra; the counts are exact, within any
  error bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.plans.analytics import purchases_by_person
from vitrine.plans.silver import data_only

HLL_LG_K = 14


def monthly_buyer_sketches(silver) -> DataFrame:
    """One HyperLogLog sketch of distinct buyers per purchase month."""
    p = purchases_by_person(silver["orders"], silver["customers"])
    return p.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month")).agg(
        F.hll_sketch_agg("person", HLL_LG_K).alias("sketch")
    )


def approx_distinct_buyers_by_month(silver) -> DataFrame:
    """Estimated distinct buyers per purchase month."""
    s = monthly_buyer_sketches(silver)
    return s.select("purchase_month", F.hll_sketch_estimate("sketch").cast("long").alias("buyers"))


def buyers_between(sketches: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Estimated distinct buyers over the months in [start, end], merged from stored month sketches."""
    rng = sketches.where(F.col("purchase_month").between(F.lit(start), F.lit(end)))
    return rng.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("buyers"))


def buyers_of_all_ranges(sketches: DataFrame) -> DataFrame:
    """Estimated distinct buyers for every pair of months with orders, merged from stored month sketches.

    Each month's sketch goes to every month that a range holding it can start in; a running union from each start then
    answers all ranges. The work depends on the number of months, not on that of orders.
    """
    months = sketches.where("purchase_month IS NOT NULL")
    first = months.agg(F.min("purchase_month")).first()[0]
    starts = F.explode(F.sequence(F.lit(first), "purchase_month", F.expr("INTERVAL 1 MONTH")))
    running = Window.partitionBy("from_month").orderBy("purchase_month")
    return (
        months.withColumn("from_month", starts)
        .join(months.select(F.col("purchase_month").alias("from_month")), "from_month", "left_semi")
        .select("from_month", F.col("purchase_month").alias("to_month"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch").over(running)).cast("long").alias("buyers"))
    )


def approx_delivery_days_quantiles(gold, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state."""
    o = gold["fact_orders"].where(C.is_delivered(F.col("order_status")))
    o = o.where(F.col("delivered_date_key").isNotNull() & F.col("purchase_date_key").isNotNull())
    d = gold["dim_customer"].select(F.col("customer_key").alias("_ck"), "customer_state")
    j = o.join(d, o["customer_key"] == d["_ck"], "left")
    days = F.datediff(C.key_to_date(F.col("delivered_date_key")), C.key_to_date(F.col("purchase_date_key")))
    j = j.withColumn("days", days)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return j.groupBy("customer_state").agg(F.count(F.lit(1)).cast("long").alias("orders"), q.alias("q")).select(
        "customer_state", "orders", F.col("q")[0].cast("double").alias("p50_days"),
        F.col("q")[1].cast("double").alias("p90_days"),
    )


def approx_top_sellers(silver, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of delivered order items, with their item counts."""
    o = data_only(silver["orders"]).where(C.is_delivered(F.col("order_status"))).select(F.col("order_id").alias("_oid"))
    i = data_only(silver["order_items"])
    items = i.join(o, i["order_id"] == o["_oid"], "left_semi")
    per_seller = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_items"))
    total = items.agg(F.count(F.lit(1)).alias("n"))
    return per_seller.crossJoin(total).where(F.col("approx_items") >= F.col("n") * share).select(
        "seller_id", F.col("approx_items").cast("long")
    )
