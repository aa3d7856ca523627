"""Widths, distances, ranges of months, exact rounding and lineage, with answers worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from vitrine.functions.coerce import mean_to_cents_sql
from vitrine.plans import analytics as A
from vitrine.plans.quality import declared_width_check
from vitrine.plans.reports import sales_kpis
from vitrine.plans.sketches import HLL_LG_K, buyers_of_all_ranges


def test_widths_count_utf16_units(spark):
    rows = [("s1", "123", "é" * 100, "SP"), (None, "1" * 21, "🦄" * 51, " " * 11), ("x" * 50, None, None, None)]
    merchants = spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    got = {r["column_name"]: tuple(r)[2:] for r in declared_width_check({"merchants": merchants}).collect()}
    assert got == {"seller_id": (50, 50, 0), "seller_zip_code_prefix": (20, 21, 1), "seller_city": (100, 102, 1), "seller_state": (10, 11, 1)}
    none = declared_width_check({"merchants": merchants.where("seller_state = 'x'")}).collect()
    assert {(r["longest"], r["too_long_rows"]) for r in none} == {(None, 0)}


def test_freight_by_distance(spark):
    sellers = [(1, 0, 0), (2, -23.5, -46.6), (3, 91, 0), (-1, None, None)]
    buyers = [(10, 0, 180), (11, 0, 1), (12, -23.5, -46.6)]
    place = "geolocation_lat double, geolocation_lng double"
    gold = {
        "dim_seller": spark.createDataFrame([(k, float(a) if a is not None else None, float(b) if b is not None else None) for k, a, b in sellers], f"seller_key long, {place}"),
        "dim_customer": spark.createDataFrame([(k, float(a), float(b)) for k, a, b in buyers], f"customer_key long, {place}"),
        "fact_orders": spark.createDataFrame(
            [("o1", 10, 20200228, 20200302), ("o2", 11, 20200101, None), ("o3", 12, 20200101, 20200102)],
            "order_id string, customer_key long, purchase_date_key int, delivered_date_key int"),
        "fact_order_items": spark.createDataFrame(
            [("o1", 1, "1.00"), ("o2", 1, "2.00"), ("o2", 1, None), ("o3", 2, "5.00"), ("o3", 3, "1.00"), ("o3", -1, "2.01")],
            "order_id string, seller_key long, freight_value string").withColumn("freight_value", F.col("freight_value").cast("decimal(12,2)")),
    }
    got = {r[0]: tuple(r)[1:] for r in A.freight_by_distance(gold).collect()}
    assert got == {
        math.floor(math.pi * 63.71) * 100: (1, 1.0, 3.0), 100: (2, 2.0, None), 0: (1, 5.0, 1.0), None: (2, pytest.approx(1.505), 1.0)}


def test_every_range_of_months_counts_a_buyer_once(spark):
    month = lambda m: dt.date(2020, m, 1)
    bought = {1: range(0, 300), 2: range(200, 500), 5: range(0, 100)}
    rows = [(month(m), f"buyer {i}") for m, people in bought.items() for i in people]
    sketches = spark.createDataFrame(rows, "purchase_month date, person string").groupBy("purchase_month").agg(
        F.hll_sketch_agg("person", HLL_LG_K).alias("sketch"))
    got = {(r["from_month"].month, r["to_month"].month): r["buyers"] for r in buyers_of_all_ranges(sketches).collect()}
    want = {(a, b): len({i for m in bought if a <= m <= b for i in bought[m]}) for a in bought for b in bought if a <= b}
    assert set(got) == set(want)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


@pytest.mark.parametrize(("total", "count", "mean"), [
    ("2494999.99", 1000000, "2.49"), ("4.99", 2, "2.50"), ("-4.99", 2, "-2.50"), ("0.00", 3, "0.00"), ("1.00", 0, "None"), ("123456789012345.67", 1, "123456789012345.67")])
def test_means_are_rounded_once(spark, total, count, mean):
    row = spark.range(1).select(F.lit(total).cast("decimal(38,2)").alias("t"), F.lit(count).cast("long").alias("n"))
    assert str(row.select(F.expr(mean_to_cents_sql("t", "n"))).first()[0]) == mean


def test_sales_kpis(spark):
    items = spark.createDataFrame(
        [("o1", "1.00", True), ("o1", "3.99", True), ("o2", None, True), ("o3", "50.00", False)], "order_id string, price string, is_revenue_eligible boolean"
    ).withColumn("price", F.col("price").cast("decimal(12,2)"))
    row = sales_kpis({"fact_orders": spark.range(5), "fact_order_items": items}).first()
    assert [str(x) for x in row] == ["5", "4.99", "2", "2.50"]
