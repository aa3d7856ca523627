"""Business analytics over the warehouse: sellers, delivery, funnel, cohorts and reconciliations.

All of them aggregate with map-side partial aggregates before any shuffle,
so a dominant seller, landing page or state costs one pre-aggregated row per
task rather than a hot task, and none drops or caps a group.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.plans.gold import calendar
from vitrine.plans.silver import data_only


def _delivered_orders(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.where(C.is_delivered(F.col("order_status")))


def _days(later_key: str, earlier_key: str):
    return F.datediff(C.key_to_date(F.col(later_key)), C.key_to_date(F.col(earlier_key)))


def seller_scorecard(gold) -> DataFrame:
    """Per seller: delivered orders, items, revenue, freight, mean review score and late share.

    Lines are summed to one row per seller and order first, so every measure comes from a single join of the
    facts, all on the order's partitioning.
    """
    late = (F.col("delivered_date_key") > F.col("estimated_delivery_date_key")).cast("double")
    orders = _delivered_orders(gold["fact_orders"]).select("order_id", late.alias("late"))
    scores = gold["fact_reviews"].groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scores")
    )
    sold = gold["fact_order_items"].select("order_id", "seller_key", "price", "freight_value").join(orders, "order_id")
    per_order = sold.groupBy("order_id", "seller_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"),
        F.max("late").alias("late"),
    )
    return per_order.join(scores, "order_id", "left").groupBy(F.col("seller_key").cast("long").alias("seller_key")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("freight").cast("decimal(38,2)").alias("freight"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("scores")).alias("avg_review_score"),
        F.avg("late").alias("late_share"),
    )


EARTH_RADIUS_KM = 6371


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km; NULL if a coordinate is missing or not on the globe."""
    known = lambda x, limit: F.when(F.abs(x) <= limit, F.radians(x.cast("double")))
    a, b, c, d = known(lat1, 90), known(lng1, 180), known(lat2, 90), known(lng2, 180)
    half = F.sin((c - a) / 2) ** 2 + F.cos(a) * F.cos(c) * F.sin((d - b) / 2) ** 2
    # Opposite points can come out a trifle above 1. A NULL must stay one, which least() would drop.
    return F.when(half.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def freight_by_distance(gold, band_km: int = 100) -> DataFrame:
    """Items, mean freight and mean days to delivery for each band of distance between seller and customer."""
    place = lambda dim, who: gold[dim].select(
        f"{who}_key", F.col("geolocation_lat").alias(f"{who}_lat"), F.col("geolocation_lng").alias(f"{who}_lng"))
    orders = gold["fact_orders"].select(
        "order_id", "customer_key", _days("delivered_date_key", "purchase_date_key").alias("days"))
    km = distance_km(*[F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")])
    return (
        gold["fact_order_items"].select("order_id", "seller_key", "freight_value").join(orders, "order_id")
        .join(place("dim_seller", "seller"), "seller_key", "left").join(place("dim_customer", "customer"), "customer_key", "left")
        .groupBy((F.floor(km / band_km) * band_km).cast("int").alias("distance_from_km"))
        .agg(F.count(F.lit(1)).alias("items"), F.try_divide(F.sum("freight_value").cast("double"), F.count("freight_value")).alias("mean_freight"),
             F.avg("days").alias("mean_delivery_days"))
    )


def delivery_sla_by_seller_state(gold) -> DataFrame:
    """Delivered orders and late ones per lane from seller state to customer state; an order counts once in each lane."""
    sellers = gold["dim_seller"].select("seller_key", "seller_state")
    buyers = gold["dim_customer"].select("customer_key", "customer_state")
    lanes = gold["fact_order_items"].join(sellers, "seller_key").select("order_id", "seller_state").distinct()
    orders = _delivered_orders(gold["fact_orders"]).join(buyers, "customer_key")
    late = F.col("delivered_date_key") > F.col("estimated_delivery_date_key")
    return (
        lanes.join(orders, "order_id").groupBy("seller_state", "customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), F.count(late).alias("measured_orders"), F.count_if(late).alias("late_orders"))
        .withColumn("late_share", F.try_divide(F.col("late_orders").cast("double"), F.col("measured_orders")))
    )


def categories_bought_together(gold) -> DataFrame:
    """Category pairs that share an order, with shares and lift. An order's pairs are bounded by its own categories."""
    products = gold["dim_product"].where("product_key <> -1 AND category_name_en IS NOT NULL")
    baskets = (
        gold["fact_order_items"].join(products.select("product_key", "category_name_en"), "product_key")
        .groupBy("order_id").agg(F.array_sort(F.collect_set("category_name_en")).alias("c"))
    )
    # One pass counts every category (as a pair with itself) and every pair.
    found = baskets.select(F.explode(F.flatten(F.transform("c", lambda a, i: F.transform(
        F.slice("c", i + 1, F.size("c") - i), lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    counts = found.groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    alone = counts.where("a = b")
    total = baskets.agg(F.count(F.lit(1)).alias("all"))
    return (
        counts.where("a <> b").join(alone.select("a", F.col("n").alias("n_a")), "a")
        .join(alone.select("b", F.col("n").alias("n_b")), "b").crossJoin(F.broadcast(total))  # one row
        .select(
            F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("n").alias("orders_together"),
            (F.col("n") / F.col("n_a")).alias("share_of_a"), (F.col("n") / F.col("n_b")).alias("share_of_b"),
            (F.col("n").cast("double") * F.col("all") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def daily_sales(items: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Eligible sales per calendar day, and the mean revenue of the seven days up to it.

    ``items`` must reach back six days before ``first_day``. Days without sales count as 0.
    """
    sold = items.where("is_revenue_eligible").groupBy(F.col("purchase_date_key").alias("date_key")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    days = calendar(items.sparkSession, first_day - dt.timedelta(days=6), last_day).select("date_key", "full_date")
    zero = F.lit(0)
    week = Window.orderBy("full_date").rowsBetween(-6, 0)  # one row per day of the period
    return (
        days.join(sold, "date_key", "left").select(
            F.col("full_date").alias("sale_date"), F.coalesce("orders", zero).alias("orders"), F.coalesce("items", zero).alias("items"),
            F.coalesce("revenue", zero).cast("decimal(38,2)").alias("revenue"), "full_date")
        .withColumn("revenue_7_days", F.sum("revenue").over(week).cast("double") / 7)
        .where(F.col("full_date") >= F.lit(first_day)).drop("full_date")
    )


def state_delivery_performance(gold) -> DataFrame:
    """Per customer state: delivered orders, mean delivery days and share delivered after the estimate."""
    o = _delivered_orders(gold["fact_orders"])
    d = gold["dim_customer"].select(F.col("customer_key").alias("_ck"), "customer_state")
    j = o.join(d, o["customer_key"] == d["_ck"], "left")
    has_delivery = F.col("delivered_date_key").isNotNull() & F.col("purchase_date_key").isNotNull()
    has_estimate = F.col("delivered_date_key").isNotNull() & F.col("estimated_delivery_date_key").isNotNull()
    return j.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.avg(F.when(has_delivery, _days("delivered_date_key", "purchase_date_key").cast("double"))).alias(
            "mean_delivery_days"
        ),
        F.avg(
            F.when(has_estimate, (F.col("delivered_date_key") > F.col("estimated_delivery_date_key")).cast("double"))
        ).alias("late_share"),
    )


def funnel_conversion_by_origin(gold) -> DataFrame:
    """Leads, converted leads and conversion rate per marketing origin."""
    f = gold["fact_marketing_funnel"]
    return f.groupBy("origin").agg(
        F.count(F.lit(1)).cast("long").alias("leads"),
        F.count(F.when(F.col("is_converted"), 1)).cast("long").alias("converted"),
    ).withColumn("conversion_rate", (F.col("converted") / F.col("leads")).cast("double"))


def landing_page_conversion(gold) -> DataFrame:
    """Per landing page: leads, conversions, conversion rate and mean days from first contact to a win."""
    f = gold["fact_marketing_funnel"]
    won = F.col("is_converted") & F.col("won_date_key").isNotNull()
    return f.groupBy("landing_page_id").agg(
        F.count(F.lit(1)).cast("long").alias("leads"),
        F.count(F.when(F.col("is_converted"), 1)).cast("long").alias("converted"),
        F.avg(F.when(won, _days("won_date_key", "first_contact_date_key").cast("double"))).alias("mean_days_to_win"),
    ).select(
        "landing_page_id", "leads", "converted", (F.col("converted") / F.col("leads")).cast("double").alias(
            "conversion_rate"
        ), "mean_days_to_win",
    )


def purchases_by_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, person, purchase time) for orders with a purchase time and a known person."""
    o = data_only(orders).where(F.col("order_purchase_timestamp").isNotNull())
    c = data_only(customers).select(F.col("customer_id").alias("_cid"), "customer_unique_id")
    return o.join(c, o["customer_id"] == c["_cid"], "inner").where(F.col("customer_unique_id").isNotNull()).select(
        "order_id", F.col("customer_unique_id").alias("person"), "order_purchase_timestamp"
    )


def _month_index(c: str):
    return F.year(c) * 12 + F.month(c)


def cohort_retention(silver) -> DataFrame:
    """Monthly first-purchase cohorts and how many members buy in each later month."""
    p = purchases_by_person(silver["orders"], silver["customers"])
    p = p.select("person", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).distinct()
    firsts = p.groupBy("person").agg(F.min("month").alias("cohort_month"))
    j = p.join(firsts, "person")
    j = j.withColumn("months_since", (_month_index("month") - _month_index("cohort_month")).cast("int"))
    active = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).cast("long").alias("active_persons"))
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_persons", "cohort_size")


def order_payment_mismatch(silver) -> DataFrame:
    """Orders whose payments do not add up to their items' price plus freight (exact decimals)."""
    items = data_only(silver["order_items"]).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).cast("decimal(38,2)").alias(
            "items_total"
        )
    )
    pays = data_only(silver["payments"]).groupBy("order_id").agg(
        F.sum(F.coalesce("payment_value", F.lit(0))).cast("decimal(38,2)").alias("payments_total")
    )
    j = items.join(pays, "order_id", "inner").where(F.col("items_total") != F.col("payments_total"))
    return j.select(
        "order_id", "items_total", "payments_total",
        (F.col("payments_total") - F.col("items_total")).cast("decimal(38,2)").alias("difference"),
    )


# Event time of each feed that has one, read as the Silver tables read it.
EVENT_TIMES = {
    "shop_orders": C.read_time_sql("order_purchase_timestamp"),
    "order_lines": C.read_time_sql("shipping_limit_date"),
    "order_reviews": C.midnight_sql(C.read_time_sql("review_creation_date")),
    "mql_leads": C.midnight_sql(C.read_time_sql("first_contact_date")),
    "won_deals": C.read_time_sql("won_date"),
}


def late_arrivals(raw: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows with a readable event time, rows more than 7 days late, the maximum and early rows."""
    parts = []
    for feed, event in EVENT_TIMES.items():
        rows = raw[feed].selectExpr(
            f"'{feed}' AS feed", f"datediff(to_date(received_at), to_date({event})) AS days_late"
        ).where("days_late IS NOT NULL")
        parts.append(rows)
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("feed").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col("days_late") > 7, 1)).cast("long").alias("late_rows"),
        F.max("days_late").cast("int").alias("max_days_late"),
        F.count(F.when(F.col("days_late") < 0, 1)).cast("long").alias("negative_rows"),
    )


def _eligible_with_category(gold) -> DataFrame:
    i = gold["fact_order_items"].where(F.col("is_revenue_eligible"))
    p = gold["dim_product"].select(F.col("product_key").alias("_pk"), F.col("category_name_en").alias("product_category"))
    return i.join(p, i["product_key"] == p["_pk"], "left")


def freight_share_by_category(gold) -> DataFrame:
    """Per English category: eligible items, mean freight and freight's share of price plus freight."""
    j = _eligible_with_category(gold).where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    agg = j.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.avg(F.col("freight_value").cast("double")).alias("mean_freight"),
        F.sum("freight_value").alias("_f"),
        F.sum(F.col("price") + F.col("freight_value")).alias("_t"),
    )
    share = F.when(F.col("_t") != 0, (F.col("_f") / F.col("_t")).cast("double"))
    return agg.select("product_category", "items", "mean_freight", share.alias("freight_share"))


def category_seller_concentration(gold) -> DataFrame:
    """Per category: sellers, revenue, the top seller (ties to the smaller key) and its share."""
    j = _eligible_with_category(gold).where(F.col("price").isNotNull())
    per_seller = j.groupBy("product_category", "seller_key").agg(F.sum("price").alias("rev"))
    agg = per_seller.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("long").alias("sellers"),
        F.sum("rev").cast("decimal(38,2)").alias("revenue"),
        F.max(F.struct(F.col("rev"), (-F.col("seller_key")).alias("neg_key"))).alias("_top"),
    )
    share = F.when(F.col("revenue") != 0, (F.col("_top.rev") / F.col("revenue")).cast("double"))
    return agg.select(
        "product_category", "sellers", "revenue", (-F.col("_top.neg_key")).cast("long").alias("top_seller_key"),
        share.alias("top_seller_share"),
    )


def customer_as_of_purchase(silver, dim_customer: DataFrame) -> DataFrame:
    """Each order's customer version valid at purchase time (earliest version open to the past), or -1."""
    p = purchases_by_person(silver["orders"], silver["customers"])
    o = data_only(silver["orders"]).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_purchase_timestamp"
    )
    people = p.select(F.col("order_id").alias("_oid"), "person")
    o = o.join(people, o["order_id"] == people["_oid"], "left").drop("_oid")
    d = dim_customer.where(F.col("customer_key") != -1)
    first = d.groupBy("customer_unique_id").agg(F.min("effective_start_date").alias("_first_start"))
    v = d.join(first, "customer_unique_id").select(
        F.col("customer_unique_id").alias("_person"), F.col("customer_key").alias("_key"),
        F.when(F.col("effective_start_date") == F.col("_first_start"), F.lit(None)).otherwise(
            F.col("effective_start_date")
        ).alias("_start"),
        F.col("effective_end_date").alias("_end"),
    )
    ts = F.col("order_purchase_timestamp")
    cond = (
        (o["person"] == v["_person"])
        & (v["_start"].isNull() | (v["_start"] <= ts))
        & (v["_end"].isNull() | (ts < v["_end"]))
    )
    j = o.join(v, cond, "left")
    return j.select("order_id", F.coalesce("_key", F.lit(-1)).cast("long").alias("customer_key_as_of"))


def _time_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN TRY_CAST(trim({x}) AS TIMESTAMP) END")


# Reference SQL (DuckDB dialect, raw feed tables as views) for late_arrivals.
LATE_ARRIVALS_SQL = f"""
WITH e AS (
    SELECT 'shop_orders' AS feed, received_at, {_time_sql('order_purchase_timestamp')} AS t FROM shop_orders
    UNION ALL SELECT 'order_lines', received_at, {_time_sql('shipping_limit_date')} FROM order_lines
    UNION ALL SELECT 'order_reviews', received_at, {_time_sql('review_creation_date')} FROM order_reviews
    UNION ALL SELECT 'mql_leads', received_at, {_time_sql('first_contact_date')} FROM mql_leads
    UNION ALL SELECT 'won_deals', received_at, {_time_sql('won_date')} FROM won_deals
), d AS (
    SELECT feed, date_diff('day', CAST(t AS DATE), CAST(received_at AS DATE)) AS days_late FROM e WHERE t IS NOT NULL
)
SELECT feed, count(*) AS rows, count(*) FILTER (WHERE days_late > 7) AS late_rows,
       CAST(max(days_late) AS INTEGER) AS max_days_late, count(*) FILTER (WHERE days_late < 0) AS negative_rows
FROM d GROUP BY feed
"""
