"""Named queries over a folder of raw feed tables, each a function of (spark, feed_dir).

Every query reads the raw feeds from ``feed_dir`` and derives what it needs
(Bronze history, Silver, Gold) with Spark, so its work grows with the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans import analytics as A
from vitrine.plans import arrivals as AR
from vitrine.plans import previews as P
from vitrine.plans import quality as DQ
from vitrine.plans import reports as R
from vitrine.plans.silver import data_only, geolocation_variants
from vitrine.plans import jobs as J
from vitrine.plans import models as M
from vitrine.plans import sketches as SK
from vitrine.plans import history as H
from vitrine.plans.gold import GOLD_ORDER, load_gold
from vitrine.plans.silver import SILVER_SPECS
from vitrine.sources.feeds import FEEDS
from vitrine.sources.store import TableStore
from vitrine.warehouse import Warehouse

GOLD_FOR_REPORTS = {"fact_order_items", "fact_orders", "dim_product", "dim_date"}


def _gold(spark: SparkSession, feed_dir: str, tables: set[str]):
    return Warehouse(spark, feed_dir).gold(only=tables)


def _report_gold(spark: SparkSession, feed_dir: str, tables: set[str]):
    """Facts with the keys of those dimensions that ``tables`` names, and no others."""
    return Warehouse(spark, feed_dir).gold(only=tables, all_keys=False)


def yoy_category_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Delivered revenue by English category and year with previous-year revenue and growth."""
    return R.yoy_category_growth(_report_gold(spark, feed_dir, GOLD_FOR_REPORTS))


def monthly_revenue_trend_by_name(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly delivered revenue; running total and moving average ranked by year, then month name."""
    return R.monthly_revenue_trend(_report_gold(spark, feed_dir, {"fact_order_items", "fact_orders", "dim_date"}), "name")


def monthly_revenue_trend_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly delivered revenue; chronological running total and three-month moving average."""
    return R.monthly_revenue_trend(
        _report_gold(spark, feed_dir, {"fact_order_items", "fact_orders", "dim_date"}), "calendar"
    )


def rfm_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores and segment per customer key."""
    return R.rfm_segments(_report_gold(spark, feed_dir, {"fact_order_items", "fact_orders", "dim_customer", "dim_date"}))


def review_score_by_delay(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean review score and review count per delivery-delay bucket."""
    return R.review_score_by_delay(_report_gold(spark, feed_dir, {"fact_orders", "fact_reviews", "dim_date"}))


def sales_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order count, eligible revenue, eligible orders and average order value."""
    return R.sales_kpis(_report_gold(spark, feed_dir, {"fact_orders", "fact_order_items"}))


def revenue_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Eligible item revenue per purchase year."""
    return R.revenue_by_year(_report_gold(spark, feed_dir, {"fact_order_items", "dim_date"}))


def top_categories(spark: SparkSession, feed_dir: str, k: int = 10) -> DataFrame:
    """The k categories with the most eligible item revenue."""
    return R.top_categories(_report_gold(spark, feed_dir, {"fact_order_items", "dim_product"}), k)


def payment_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of each payment type by count and by value."""
    return R.payment_mix(_gold(spark, feed_dir, {"fact_payments"}))


def _silver_table(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    return data_only(Warehouse(spark, feed_dir).silver({table})[table])


def clean_customers(spark, feed_dir):
    """Silver customers."""
    return _silver_table(spark, feed_dir, "customers")


def clean_products(spark, feed_dir):
    """Silver products."""
    return _silver_table(spark, feed_dir, "products")


def clean_sellers(spark, feed_dir):
    """Silver sellers."""
    return _silver_table(spark, feed_dir, "sellers")


def clean_category_translation(spark, feed_dir):
    """Silver category translation."""
    return _silver_table(spark, feed_dir, "category_translation")


def clean_geolocation(spark, feed_dir):
    """Silver geolocation, one row per zip."""
    return _silver_table(spark, feed_dir, "geolocation")


def clean_leads(spark, feed_dir):
    """Silver leads."""
    return _silver_table(spark, feed_dir, "leads")


def clean_closed_deals(spark, feed_dir):
    """Silver closed deals."""
    return _silver_table(spark, feed_dir, "closed_deals")


def clean_orders(spark, feed_dir):
    """Silver orders."""
    return _silver_table(spark, feed_dir, "orders")


def clean_order_items(spark, feed_dir):
    """Silver order items."""
    return _silver_table(spark, feed_dir, "order_items")


def clean_payments(spark, feed_dir):
    """Silver payments."""
    return _silver_table(spark, feed_dir, "payments")


def clean_reviews(spark, feed_dir):
    """Silver reviews."""
    return _silver_table(spark, feed_dir, "reviews")


def _gold_table(spark, feed_dir, name, columns=None) -> DataFrame:
    df = _gold(spark, feed_dir, {name})[name]
    return df.select(*columns) if columns else df


def dim_product(spark, feed_dir):
    """Type 1 product dimension after a first load."""
    return _gold_table(spark, feed_dir, "dim_product")


def dim_seller(spark, feed_dir):
    """Type 2 seller dimension after a first load."""
    return _gold_table(spark, feed_dir, "dim_seller")


def dim_customer(spark, feed_dir):
    """Type 2 customer dimension after a first load."""
    return _gold_table(spark, feed_dir, "dim_customer")


def fact_orders(spark, feed_dir):
    """Order fact after a first load."""
    return _gold_table(spark, feed_dir, "fact_orders")


def fact_order_items(spark, feed_dir):
    """Order-line fact after a first load."""
    return _gold_table(spark, feed_dir, "fact_order_items")


def fact_payments(spark, feed_dir):
    """Payment fact after a first load."""
    return _gold_table(spark, feed_dir, "fact_payments")


def fact_reviews(spark, feed_dir):
    """Review fact after a first load."""
    return _gold_table(spark, feed_dir, "fact_reviews")


def fact_marketing_funnel(spark, feed_dir):
    """Lead fact after a first load."""
    return _gold_table(spark, feed_dir, "fact_marketing_funnel")


def _silver_all(spark, feed_dir, tables: set[str]):
    return Warehouse(spark, feed_dir).materialized_silver(tables)


def seller_scorecard(spark, feed_dir):
    """Per seller: delivered orders, items, revenue, freight, review score and late share."""
    return A.seller_scorecard(_report_gold(spark, feed_dir, {"fact_order_items", "fact_orders", "fact_reviews", "dim_seller"}))


def state_delivery_performance(spark, feed_dir):
    """Per customer state: delivered orders, mean delivery days and late share."""
    return A.state_delivery_performance(_report_gold(spark, feed_dir, {"fact_orders", "dim_customer", "dim_date"}))


def funnel_conversion_by_origin(spark, feed_dir):
    """Lead conversion per marketing origin."""
    return A.funnel_conversion_by_origin(_report_gold(spark, feed_dir, {"fact_marketing_funnel"}))


def landing_page_conversion(spark, feed_dir):
    """Lead conversion and days to win per landing page."""
    return A.landing_page_conversion(_report_gold(spark, feed_dir, {"fact_marketing_funnel", "dim_date"}))


def cohort_retention(spark, feed_dir):
    """Monthly buyer cohorts and their repeat purchases."""
    return A.cohort_retention(_silver_all(spark, feed_dir, {"orders", "customers"}))


def order_payment_mismatch(spark, feed_dir):
    """Orders whose payments differ from items' price plus freight."""
    return A.order_payment_mismatch(_silver_all(spark, feed_dir, {"order_items", "payments"}))


def late_arrivals(spark, feed_dir):
    """How late raw rows arrive after their business event, per feed."""
    return A.late_arrivals(Warehouse(spark, feed_dir).raw)


def freight_share_by_category(spark, feed_dir):
    """Freight share of eligible revenue per English category."""
    return A.freight_share_by_category(_report_gold(spark, feed_dir, {"fact_order_items", "dim_product"}))


def category_seller_concentration(spark, feed_dir):
    """Sellers, revenue and top-seller share per category."""
    return A.category_seller_concentration(_gold(spark, feed_dir, {"fact_order_items", "dim_product"}))


def customer_as_of_purchase(spark, feed_dir):
    """Customer dimension version valid at each order's purchase time."""
    w = Warehouse(spark, feed_dir)
    return A.customer_as_of_purchase(w.materialized_silver({"orders", "customers"}), w.gold({"dim_customer"})["dim_customer"])


def duplicate_keys_report(spark, feed_dir):
    """Silver key values held by several cleaned rows."""
    return DQ.duplicate_keys_report(Warehouse(spark, feed_dir).bronze)


def orphan_references(spark, feed_dir):
    """Foreign-key values with no parent row in Silver."""
    w = Warehouse(spark, feed_dir)
    return DQ.orphan_references(w.bronze, w.materialized_silver({"customers", "orders", "products", "sellers"}))


def missing_required(spark, feed_dir):
    """NULL keys and required values after cleaning, per table and column."""
    return DQ.missing_required(Warehouse(spark, feed_dir).bronze)


def domain_violations(spark, feed_dir):
    """Silver values outside their allowed set or shape."""
    return DQ.domain_violations(
        _silver_all(spark, feed_dir, {"orders", "payments", "reviews", "customers", "sellers"}))


def quarantine_by_reason(spark, feed_dir):
    """Rows set aside by the Silver rebuild, per table and reason."""
    return DQ.quarantine_by_reason(Warehouse(spark, feed_dir).silver())


def canonical_city(spark, feed_dir):
    """Each distinct raw customer or seller city with its canonical form."""
    return P.canonical_city(Warehouse(spark, feed_dir).raw)


def coerce_whole_numbers(spark, feed_dir):
    """Each distinct raw measure or declared size with its whole-number reading."""
    return P.coerce_whole_numbers(Warehouse(spark, feed_dir).raw)


def coerce_flags(spark, feed_dir):
    """Each distinct raw deal flag text with its boolean reading."""
    return P.coerce_flags(Warehouse(spark, feed_dir).raw)


def preview_geolocation_variants(spark, feed_dir):
    """Every distinct corrected city and state per zip with the zip's mean coordinates."""
    return geolocation_variants(Warehouse(spark, feed_dir).bronze["geo_points"])


def preview_display(spark, feed_dir):
    """Draft display view of orders: strict casts and day-first date strings."""
    return P.preview_display(Warehouse(spark, feed_dir).bronze)


def preview_city_rules(spark, feed_dir):
    """Draft per-feed city rules applied to geolocation, seller and customer cities."""
    return P.preview_city_rules(Warehouse(spark, feed_dir).bronze)


# Stored, incremental layer jobs. Each query builds a fresh warehouse under the
# session's checkpoint directory, runs the jobs and reads back what they wrote.

LOAD_BATCH = "load-1"


def _store(spark, name):
    return TableStore(spark, J.scratch_root(spark, name))


def _full_load(spark, feed_dir, name):
    w = Warehouse(spark, feed_dir)
    store = _store(spark, name)
    J.ingest(spark, w.raw, store)
    J.silver_rebuild(spark, store, "silver-1", w.clock)
    J.gold_load(spark, store, "gold-1", w.clock)
    return w, store


def bronze_restart_after_stop(spark, feed_dir):
    """Bronze row counts after an ingest stopped inside a run (a write left uncommitted) and resumed."""
    w = Warehouse(spark, feed_dir)
    store = _store(spark, "bronze-restart")
    days = J.run_dates(w.raw)
    state = {"stopped": False}

    def stop_once(feed, run_range, path):
        if feed == "order_lines" and not state["stopped"] and run_range[0] > days[0]:
            state["stopped"] = True
            raise J.IngestStopped(f"ingest stopped while committing {feed} {run_range}")

    try:
        J.ingest(spark, w.raw, store, days, job_id="backfill", chunks=3, interrupt=stop_once)
    except J.IngestStopped:
        pass
    J.ingest(spark, w.raw, store, days, job_id="backfill", chunks=3, resume=True)
    parts = [
        store.read_all("bronze", f).agg(F.count(F.lit(1)).alias("bronze_rows")).select(
            F.lit(f).alias("feed"), F.col("bronze_rows").cast("long")
        )
        for f in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def warehouse_daily_run(spark, feed_dir):
    """One daily run for the last arrival day: per table loaded, inserted rows and status."""
    w = Warehouse(spark, feed_dir)
    store = _store(spark, "daily-run")
    last = J.run_dates(w.raw)[-1]
    run = J.daily_run(spark, w.raw, store, last, "daily-1", w.clock)
    rows = [
        (e["layer_name"], e["table_name"], e.get("rows_inserted"), e["status"])
        for e in run.entries
        if e["layer_name"] != "Bronze" or e.get("run_date") == last
    ]
    return spark.createDataFrame(rows, "layer_name string, table_name string, rows_inserted bigint, status string")


def warehouse_restart_after_failure(spark, feed_dir):
    """Final Silver and Gold row counts after a failed Gold write and a rerun."""
    w = Warehouse(spark, feed_dir)
    store = _store(spark, "restart")
    J.ingest(spark, w.raw, store)
    J.silver_rebuild(spark, store, "silver-1", w.clock)
    try:
        J.gold_load(spark, store, "gold-1", w.clock, fail_table="fact_order_items")
    except RuntimeError:
        pass
    J.gold_load(spark, store, "gold-2", w.clock)
    parts = []
    for layer, tables in (("Silver", [s.table for s in SILVER_SPECS]), ("Gold", list(GOLD_ORDER))):
        for t in tables:
            df = store.read_latest(layer.lower(), t)
            parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("final_rows")).select(
                F.lit(layer).alias("layer_name"), F.lit(t).alias("table_name"), "final_rows"))
    return reduce(DataFrame.unionByName, parts)


def merge_action_counts(spark, feed_dir):
    """Inserted, updated and kept orders when the order fact absorbs a newer snapshot."""
    first = Warehouse(spark, feed_dir, received_before=dt.datetime(2018, 1, 1))
    full = Warehouse(spark, feed_dir)
    g1 = first.gold({"fact_orders"})
    silver = full.materialized_silver({"orders", "customers", "geolocation"})
    g2 = load_gold(silver.tables, full.clock, existing=g1.tables, only={"fact_orders"})
    tagged = g2.results["fact_orders"].tagged
    return tagged.agg(
        F.count(F.when(F.col("_action") == "insert", 1)).cast("long").alias("rows_inserted"),
        F.count(F.when(F.col("_action") == "update", 1)).cast("long").alias("rows_updated"),
        F.count(F.when(F.col("_action") == "keep", 1)).cast("long").alias("rows_kept"),
        F.count(F.lit(1)).cast("long").alias("target_row_count"),
    )


def partitioned_fact_items(spark, feed_dir):
    """Per large fact and purchase-year range: rows and date-key bounds, read back from range-partitioned storage."""
    w = Warehouse(spark, feed_dir)
    g = w.gold({"fact_orders", "fact_order_items"})
    store = _store(spark, "partitioned")
    parts = []
    for name in J.PARTITIONED_FACTS:
        table, how = J.by_range(g[name])
        store.write(table, "gold", name, **how)
        back = store.read_latest("gold", name)
        parts.append(back.groupBy("purchase_range").agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.min("purchase_date_key").alias("min_date_key"), F.max("purchase_date_key").alias("max_date_key"),
        ).select(F.lit(name).alias("fact"),
                 F.when(F.col("purchase_range") != 0, F.col("purchase_range")).cast("int").alias("range_start"),
                 "row_count", "min_date_key", "max_date_key"))
    return reduce(DataFrame.unionByName, parts)


def gold_quarantine(spark, feed_dir):
    """Every Silver row that the star schema leaves out, with the reason, as stored by the Gold load."""
    _, store = _full_load(spark, feed_dir, "gold-quarantine")
    return J.read_quarantine(store, "gold").select("fact", "row_key", "reason")


def daily_sales_in_period(spark, feed_dir, first_day=dt.date(2017, 11, 15), last_day=dt.date(2018, 1, 15)):
    """Orders, items and revenue of each day of a period, read from the stored ranges that hold it."""
    gold = Warehouse(spark, feed_dir).gold({"fact_order_items"})
    store = _store(spark, "daily-sales")
    table, how = J.by_range(gold["fact_order_items"])
    store.write(table, "gold", "fact_order_items", **how)
    items = J.read_fact_between(store, "fact_order_items", first_day - dt.timedelta(days=6), last_day)
    return A.daily_sales(items, first_day, last_day)


def delivery_sla_by_seller_state(spark, feed_dir):
    """Share of late deliveries from each seller state to each customer state."""
    return A.delivery_sla_by_seller_state(
        _report_gold(spark, feed_dir, {"fact_order_items", "fact_orders", "dim_seller", "dim_customer"}))


def categories_bought_together(spark, feed_dir):
    """Pairs of product categories in the same order, and how much more often than chance."""
    return A.categories_bought_together(_report_gold(spark, feed_dir, {"fact_order_items", "dim_product"}))


def customer_history_replay(spark, feed_dir):
    """Customer dimension history after one load per arrival month."""
    return H.customer_history_replay(spark, feed_dir)


def surrogate_key_stability(spark, feed_dir):
    """Product and seller surrogate keys across monthly reloads."""
    return H.surrogate_key_stability(spark, feed_dir)


def seller_sales_by_address(spark, feed_dir):
    """Sales of each seller address, credited by the time of purchase."""
    w = Warehouse(spark, feed_dir)
    return AR.seller_sales_by_address(w.raw["merchants"], w.materialized_silver({"orders", "order_items"}))


def early_order_lines(spark, feed_dir):
    """Order lines held back for want of a parent, and the monthly load that let them in, from the stored quarantine."""
    w = Warehouse(spark, feed_dir)
    store = _store(spark, "early-lines")
    store.write(AR.early_order_lines(w.bronze), "silver", "held_order_lines")
    return store.read_latest("silver", "held_order_lines")


def withdraw_delivery_day(spark, feed_dir, day=None):
    """What changes in each Silver table when one day's files (default: those with most order lines) are recalled."""
    w = Warehouse(spark, feed_dir)
    store = _store(spark, "withdraw")
    J.ingest(spark, w.raw, store)
    J.silver_rebuild(spark, store, "silver-1", w.clock)
    return AR.withdraw_delivery_day(spark, w.raw, store, day or AR.busiest_day(w.raw["order_lines"]), w.clock)


def approx_distinct_buyers_by_month(spark, feed_dir):
    """Estimated distinct buyers per month from mergeable sketches."""
    return SK.approx_distinct_buyers_by_month(_silver_all(spark, feed_dir, {"orders", "customers"}))


def buyers_between_months(spark, feed_dir):
    """Estimated distinct buyers of every range of months, from stored monthly sketches."""
    store = _store(spark, "buyer-sketches")
    store.write(SK.monthly_buyer_sketches(_silver_all(spark, feed_dir, {"orders", "customers"})), "gold", "buyer_sketches")
    return SK.buyers_of_all_ranges(store.read_latest("gold", "buyer_sketches"))


def freight_by_distance(spark, feed_dir):
    """Items, mean freight and mean delivery days by distance between seller and customer."""
    return A.freight_by_distance(
        _gold(spark, feed_dir, {"fact_order_items", "fact_orders", "dim_seller", "dim_customer"}))


def declared_width_check(spark, feed_dir):
    """Longest value and number of overlong values of each raw text column with a declared width."""
    return DQ.declared_width_check(Warehouse(spark, feed_dir).raw)


def approx_delivery_days_quantiles(spark, feed_dir):
    """Approximate median and 90th percentile of delivery days per state."""
    return SK.approx_delivery_days_quantiles(_report_gold(spark, feed_dir, {"fact_orders", "dim_customer", "dim_date"}))


def approx_top_sellers(spark, feed_dir):
    """Sellers holding at least 1% of delivered order items."""
    return SK.approx_top_sellers(_silver_all(spark, feed_dir, {"orders", "order_items"}))


def lead_conversion_model(spark, feed_dir):
    """Conversion probability of later leads from a model trained on earlier ones."""
    return M.lead_conversion_model(_gold(spark, feed_dir, {"fact_marketing_funnel", "dim_date"}))


def low_review_risk_model(spark, feed_dir):
    """Probability of a 1 or 2 review score for later delivered orders."""
    return M.low_review_risk_model(_report_gold(spark, feed_dir, {
        "fact_orders", "fact_order_items", "fact_reviews", "dim_product", "dim_customer", "dim_date"}))


def rfm_kmeans_segments(spark, feed_dir):
    """Five k-means clusters on standardized recency, frequency and monetary value."""
    g = _report_gold(spark, feed_dir, {"fact_order_items", "fact_orders", "dim_customer", "dim_date"})
    return M.rfm_kmeans(R.rfm_segments(g))


def gold_first_load_counts(spark, feed_dir):
    """Rows per Gold table after a first load from the feeds (unknown members included)."""
    g = Warehouse(spark, feed_dir).gold()
    parts = [
        g[t].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in GOLD_ORDER
    ]
    return reduce(DataFrame.unionByName, parts)
