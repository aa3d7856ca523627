"""Analytics on a few hand-made rows with worked answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.plans import analytics as A
from vitrine.plans import reports as R


@pytest.fixture(scope="module")
def gold(spark):
    orders = [("a", 1, 20180105, 20180103, "Delivered "), ("b", 1, 20180103, 20180103, "delivered"), ("c", 2, None, 20180103, "delivered"),
              ("d", 2, 20180109, 20180103, "canceled")]
    items = [("a", 1, 1, 20180101, True, 10.0), ("a", 1, 2, 20180101, True, None), ("a", 2, 1, 20180101, True, 5.0), ("b", 1, 1, 20180103, True, 7.0),
             ("b", 3, 1, 20180103, True, 1.0), ("c", 2, 2, 20171229, True, 7.0), ("d", 2, 1, 20180103, False, 100.0), ("c", 1, -1, 20171229, True, 0.0)]
    return {
        "fact_orders": spark.createDataFrame(orders, "order_id string, customer_key long, delivered_date_key int, estimated_delivery_date_key int, order_status string"),
        "fact_order_items": spark.createDataFrame(items, "order_id string, product_key long, seller_key long, purchase_date_key int, is_revenue_eligible boolean, price double")
        .withColumn("price", F.col("price").cast("decimal(12,2)")),
        "dim_seller": spark.createDataFrame([(1, "SP"), (2, None), (-1, "NA")], "seller_key long, seller_state string"),
        "dim_customer": spark.createDataFrame([(1, "RJ"), (2, "SP")], "customer_key long, customer_state string"),
        "dim_product": spark.createDataFrame([(1, "toys"), (2, "books"), (3, None), (-1, "Unknown")], "product_key long, category_name_en string"),
    }


def test_lanes_count_an_order_once(gold):
    got = {(r[0], r[1]): tuple(r)[2:] for r in A.delivery_sla_by_seller_state(gold).collect()}
    assert got == {("SP", "RJ"): (2, 2, 1, 0.5), (None, "RJ"): (1, 1, 1, 1.0), (None, "SP"): (1, 0, 0, None), ("NA", "SP"): (1, 0, 0, None)}


def test_categories_of_the_same_order(gold):
    rows = [tuple(r) for r in A.categories_bought_together(gold).collect()]
    # Baskets: a {toys, books}, b {toys}, c {toys, books}, d {books}.
    assert rows == [("books", "toys", 2, pytest.approx(2 / 3), pytest.approx(2 / 3), pytest.approx(2 * 4 / 9))]


def test_daily_sales_fill_empty_days(gold):
    rows = A.daily_sales(gold["fact_order_items"], dt.date(2018, 1, 1), dt.date(2018, 1, 4)).orderBy("sale_date").collect()
    assert [(r["sale_date"].day, r["orders"], r["items"], float(r["revenue"])) for r in rows] == [(1, 1, 3, 15), (2, 0, 0, 0), (3, 1, 2, 8), (4, 0, 0, 0)]
    assert [r["revenue_7_days"] for r in rows] == [pytest.approx(x / 7) for x in (22, 22, 30, 30)]


def test_seller_scorecard_weighs_each_order_once(spark, gold):
    reviews = spark.createDataFrame([("a", 5), ("a", 2), ("b", 4), ("c", None)], "order_id string, review_score int")
    items = gold["fact_order_items"].withColumn("freight_value", F.lit(1).cast("decimal(12,2)"))
    rows = A.seller_scorecard(gold | {"fact_order_items": items, "fact_reviews": reviews}).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {
        1: (2, 4, 23, 4, pytest.approx(11 / 3), 0.5), 2: (2, 2, 7, 2, 3.5, 1.0), -1: (1, 1, 0, 1, None, None)}


def test_recency_frequency_and_spend(gold):
    orders = gold["fact_orders"].withColumn("purchase_date_key", F.lit(20180103))
    rows = R.rfm_base(gold | {"fact_orders": orders}, dt.date(2018, 1, 10)).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {1: (7, 2, 23), 2: (7, 1, 7)}
