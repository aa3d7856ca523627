"""The four analytical reports and the headline sales figures, over the Gold star schema.

Reports aggregate first and window afterwards, so every window runs over
aggregated rows (categories by year, months), never over raw facts. The RFM
quintiles use a distributed global ranking instead of a single-task NTILE.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.operators.ranking import global_positions, ntile_of

RFM_AS_OF = dt.date(2018, 10, 17)


def _delivered_lines(fact_order_items: DataFrame, fact_orders: DataFrame, *order_columns: str) -> DataFrame:
    o = fact_orders.where(C.is_delivered(F.col("order_status"))).select(
        F.col("order_id").alias("_oid"), F.col("purchase_date_key").alias("_order_date_key"), *order_columns
    )
    i = fact_order_items
    return i.join(o, i["order_id"] == o["_oid"], "inner").drop("_oid")


def _year_month(df: DataFrame, dim_date: DataFrame, key: str) -> DataFrame:
    d = F.broadcast(
        dim_date.select(F.col("date_key").alias("_dk"), "year_number", "month_number", "month_name")
    )
    return df.join(d, df[key] == d["_dk"], "inner").drop("_dk")


def yoy_category_growth(gold) -> DataFrame:
    """Delivered revenue by English category and purchase year with the previous sales year's revenue."""
    lines = _delivered_lines(gold["fact_order_items"], gold["fact_orders"])
    p = gold["dim_product"].select(F.col("product_key").alias("_pk"), "category_name_en")
    lines = lines.join(p, lines["product_key"] == p["_pk"], "inner").where(F.col("category_name_en").isNotNull())
    lines = _year_month(lines, gold["dim_date"], "_order_date_key")
    agg = lines.groupBy(F.col("category_name_en").alias("product_category"), F.col("year_number").alias("order_year")).agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(38,2)").alias("total_revenue")
    ).where(F.col("total_revenue").isNotNull())
    w = Window.partitionBy("product_category").orderBy("order_year")
    prev = F.coalesce(F.lag("total_revenue").over(w).cast("double"), F.lit(0.0))
    out = agg.withColumn("prev_year_revenue", prev)
    out = out.withColumn("yoy_growth_pct", C.growth_label("total_revenue", "prev_year_revenue"))
    return out.select(
        "product_category", F.col("order_year").cast("int"), "total_revenue", "prev_year_revenue", "yoy_growth_pct"
    ).orderBy("product_category", "order_year")


def monthly_revenue_trend(gold, month_order: str = "name") -> DataFrame:
    """Monthly delivered revenue with a running total and a three-row moving average.

    ``month_order="name"`` ranks months by year then month name (as the
    original report's windows do); ``"calendar"`` ranks them chronologically.
    The output is always in calendar order.
    """
    lines = _delivered_lines(gold["fact_order_items"], gold["fact_orders"])
    lines = _year_month(lines, gold["dim_date"], "_order_date_key")
    agg = lines.groupBy("year_number", "month_number", "month_name").agg(
        F.sum(F.col("price") + F.col("freight_value")).cast("decimal(38,2)").alias("monthly_total")
    ).where(F.col("monthly_total").isNotNull())
    order = ["year_number", "month_name"] if month_order == "name" else ["year_number", "month_number"]
    # One row per month: this window runs over a few dozen aggregated rows.
    w = Window.orderBy(*order)
    running = F.sum("monthly_total").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(38,2)")
    moving = F.round(F.avg("monthly_total").over(w.rowsBetween(-2, 0)), 2).cast("double")
    out = agg.withColumn("running_total", running).withColumn("moving_avg_3mo", moving)
    return out.orderBy("year_number", "month_number").select(
        F.col("year_number").cast("int").alias("order_year"), "month_name", "monthly_total", "running_total",
        "moving_avg_3mo",
    )


def rfm_base(gold, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and price-only spend per customer key over delivered orders with items."""
    lines = _delivered_lines(gold["fact_order_items"], gold["fact_orders"], "customer_key")
    return lines.groupBy("customer_key").agg(
        F.datediff(F.lit(as_of), F.max(C.key_to_date(F.col("_order_date_key")))).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("price").cast("decimal(38,2)").alias("monetary"),
    )


def rfm_segments(gold, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Quintile scores 1..5 (5 best) on recency, frequency and monetary value, and a named segment."""
    base = rfm_base(gold, as_of)
    scored, n = global_positions(base, [F.col("recency_days").desc(), F.col("customer_key").asc()], "_r")
    scored = scored.withColumn("r_score", ntile_of(F.col("_r"), n, 5)).drop("_r")
    scored, _ = global_positions(scored, [F.col("frequency").asc(), F.col("customer_key").asc()], "_f")
    scored = scored.withColumn("f_score", ntile_of(F.col("_f"), n, 5)).drop("_f")
    scored, _ = global_positions(scored, [F.col("monetary").asc_nulls_first(), F.col("customer_key").asc()], "_m")
    scored = scored.withColumn("m_score", ntile_of(F.col("_m"), n, 5)).drop("_m")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r <= 2) & (f >= 4) & (m >= 4), "At Risk (High Value)")
        .when((r <= 2) & (f <= 2), "Lost / Churned")
        .otherwise("Regular")
    )
    return scored.select(
        F.col("customer_key").cast("long"), "recency_days", F.col("frequency").cast("long"), "monetary",
        "r_score", "f_score", "m_score", segment.alias("customer_segment"),
    ).orderBy(F.col("m_score").desc(), F.col("f_score").desc(), "customer_key")


def review_score_by_delay(gold) -> DataFrame:
    """Mean review score and review count by delivery-delay bucket, best bucket first."""
    o = gold["fact_orders"].where(C.is_delivered(F.col("order_status")))
    o = o.where(F.col("delivered_date_key").isNotNull() & F.col("estimated_delivery_date_key").isNotNull())
    o = o.select(
        F.col("order_id").alias("_oid"),
        F.datediff(C.key_to_date(F.col("delivered_date_key")), C.key_to_date(F.col("estimated_delivery_date_key"))).alias(
            "delay"
        ),
    )
    r = gold["fact_reviews"]
    j = r.join(o, r["order_id"] == o["_oid"], "inner")
    d = F.col("delay")
    bucket = (
        F.when(d <= 0, "On time / early")
        .when(d.between(1, 5), "1-5 days late")
        .when(d.between(6, 15), "6-15 days late")
        .otherwise("15+ days late")
    )
    agg = j.groupBy(bucket.alias("delay_bucket")).agg(
        F.sum("review_score").alias("_s"), F.count("review_score").alias("_n"), F.count(F.lit(1)).alias("order_count")
    )
    avg = F.expr(C.mean_to_cents_sql("_s", "_n")).cast("double")
    return agg.select("delay_bucket", avg.alias("avg_review_score"), F.col("order_count").cast("long")).orderBy(
        F.col("avg_review_score").desc_nulls_last(), "delay_bucket"
    )


def _eligible_items(gold) -> DataFrame:
    return gold["fact_order_items"].where(F.col("is_revenue_eligible"))


def sales_kpis(gold) -> DataFrame:
    """Order count, eligible item revenue, eligible orders and average order value."""
    orders = gold["fact_orders"].agg(F.count(F.lit(1)).alias("total_orders"))
    items = _eligible_items(gold).agg(
        F.sum("price").cast("decimal(38,2)").alias("eligible_revenue"),
        F.count_distinct("order_id").alias("eligible_orders"),
    )
    aov = F.expr(C.mean_to_cents_sql("eligible_revenue", "eligible_orders"))
    return orders.crossJoin(items).select(
        F.col("total_orders").cast("long"), "eligible_revenue", F.col("eligible_orders").cast("long"),
        aov.alias("avg_order_value"),
    )


def revenue_by_year(gold) -> DataFrame:
    """Eligible item revenue (price only) per purchase year."""
    i = _year_month(_eligible_items(gold), gold["dim_date"], "purchase_date_key")
    return (
        i.groupBy(F.col("year_number").cast("int").alias("order_year"))
        .agg(F.sum("price").cast("decimal(38,2)").alias("revenue"))
        .orderBy("order_year")
    )


def category_revenue(gold) -> DataFrame:
    """Eligible item revenue per English category, unknown product and NULL category left out."""
    i = _eligible_items(gold)
    p = gold["dim_product"].where(F.col("product_key") != -1).select(F.col("product_key").alias("_pk"), "category_name_en")
    j = i.join(p, i["product_key"] == p["_pk"], "inner").where(F.col("category_name_en").isNotNull())
    return j.groupBy(F.col("category_name_en").alias("product_category")).agg(
        F.sum("price").cast("decimal(38,2)").alias("revenue")
    )


def top_categories(gold, k: int = 10) -> DataFrame:
    """The k categories with the most eligible revenue; ties by category name."""
    top = category_revenue(gold).orderBy(F.col("revenue").desc_nulls_last(), F.col("product_category")).limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_category"))
    return top.select(F.row_number().over(w).cast("int").alias("category_rank"), "product_category", "revenue")


def payment_mix(gold) -> DataFrame:
    """Share of each payment type among all recorded payments, by count and by value."""
    agg = gold["fact_payments"].groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("payment_value").cast("decimal(38,2)").alias("value_sum")
    )
    # The window spans one row per payment type.
    w = Window.partitionBy()
    return agg.select(
        "payment_type",
        F.col("payment_count").cast("long"),
        (F.col("payment_count") / F.sum("payment_count").over(w)).cast("double").alias("count_share"),
        "value_sum",
        (F.col("value_sum").cast("double") / F.sum(F.col("value_sum").cast("double")).over(w)).alias("value_share"),
    )
