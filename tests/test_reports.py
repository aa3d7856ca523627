import datetime as dt

from vitrine.plans import reports as R
from vitrine.plans.gold import calendar


def _gold_for_months(spark, amounts):
    dates = calendar(spark, dt.date(2018, 1, 1), dt.date(2018, 12, 31))
    orders = spark.createDataFrame(
        [(f"o{i}", 1, int(f"2018{m:02d}15"), None, None, "delivered") for i, (m, _) in enumerate(amounts)],
        "order_id string, customer_key long, purchase_date_key int, delivered_date_key int, "
        "estimated_delivery_date_key int, order_status string",
    )
    items = spark.createDataFrame(
        [(f"o{i}", 1, 1, 1, int(f"2018{m:02d}15"), float(a), 0.0, True) for i, (m, a) in enumerate(amounts)],
        "order_id string, order_item_number int, product_key long, seller_key long, purchase_date_key int, "
        "price double, freight_value double, is_revenue_eligible boolean",
    ).selectExpr("order_id", "order_item_number", "product_key", "seller_key", "purchase_date_key",
                 "CAST(price AS DECIMAL(12,2)) AS price", "CAST(freight_value AS DECIMAL(12,2)) AS freight_value",
                 "is_revenue_eligible")
    return {"dim_date": dates, "fact_orders": orders, "fact_order_items": items}


def test_monthly_trend_by_name_and_calendar(spark):
    g = _gold_for_months(spark, [(1, 100), (2, 200), (3, 300), (4, 400)])
    by_name = R.monthly_revenue_trend(g, "name").collect()
    assert [float(r["running_total"]) for r in by_name] == [700, 600, 1000, 400]
    assert [r["moving_avg_3mo"] for r in by_name] == [233.33, 300.0, 200.0, 400.0]
    cal = R.monthly_revenue_trend(g, "calendar").collect()
    assert [float(r["running_total"]) for r in cal] == [100, 300, 600, 1000]
    assert [r["moving_avg_3mo"] for r in cal] == [100.0, 150.0, 200.0, 300.0]
    assert [r["month_name"] for r in cal] == ["January", "February", "March", "April"]


def test_review_delay_buckets(spark):
    delays = [0, 1, 5, 6, 15, 16]
    base = dt.date(2018, 3, 1)
    orders = [
        (f"o{i}", int((base + dt.timedelta(days=d)).strftime("%Y%m%d")), int(base.strftime("%Y%m%d")), "delivered")
        for i, d in enumerate(delays)
    ] + [("onull", None, int(base.strftime("%Y%m%d")), "delivered")]
    fo = spark.createDataFrame(orders, "order_id string, delivered_date_key int, estimated_delivery_date_key int, "
                                       "order_status string")
    reviews = spark.createDataFrame([(f"r{i}", o[0], 5) for i, o in enumerate(orders)],
                                    "review_id string, order_id string, review_score int")
    out = {r["delay_bucket"]: r["order_count"] for r in R.review_score_by_delay(
        {"fact_orders": fo, "fact_reviews": reviews}).collect()}
    assert out == {"On time / early": 1, "1-5 days late": 2, "6-15 days late": 2, "15+ days late": 1}


def test_yoy_labels(spark):
    from pyspark.sql import functions as F
    dates = calendar(spark, dt.date(2016, 1, 1), dt.date(2019, 12, 31))
    amounts = [(2016, 100), (2018, 250), (2019, 200)]
    orders = spark.createDataFrame([(f"o{y}", int(f"{y}0601"), "Delivered ") for y, _ in amounts],
                                   "order_id string, purchase_date_key int, order_status string")
    items = spark.createDataFrame([(f"o{y}", 1, float(a), int(f"{y}0601")) for y, a in amounts],
                                  "order_id string, product_key long, price double, purchase_date_key int")
    items = items.withColumn("price", F.col("price").cast("decimal(12,2)")).withColumn(
        "freight_value", F.lit(0).cast("decimal(12,2)"))
    prod = spark.createDataFrame([(1, "toys")], "product_key long, category_name_en string")
    out = R.yoy_category_growth({"dim_date": dates, "fact_orders": orders, "fact_order_items": items,
                                 "dim_product": prod}).collect()
    assert [r["yoy_growth_pct"] for r in out] == ["0%", "150%", "-20%"]
    assert [r["prev_year_revenue"] for r in out] == [0.0, 100.0, 250.0]
