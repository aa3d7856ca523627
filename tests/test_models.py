"""Models on a few made-up rows, in a session that has observed a query before."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from vitrine.plans import models as M


@pytest.fixture
def observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    return spark


def test_leads_are_scored_after_an_observed_query(observed):
    rows = [(f"l{i}", ("social", "email")[i % 2], (20180110, 20180410)[i // 20], i % 2 == 0 or i % 5 == 0) for i in range(40)]
    funnel = observed.createDataFrame(rows, "mql_id string, origin string, first_contact_date_key int, is_converted boolean")
    got = {r[0]: r[1] for r in M.lead_conversion_model({"fact_marketing_funnel": funnel}).collect()}
    assert set(got) == {f"l{i}" for i in range(20, 40)}
    assert got["l20"] > 0.5 > got["l21"]


def test_reviews_are_scored_after_an_observed_query(observed):
    day = lambda i, n: int((dt.date(2017 + i // 20, 3, 1) + dt.timedelta(days=n)).strftime("%Y%m%d"))
    orders = observed.createDataFrame(
        [(f"o{i}", 1, "delivered", day(i, 0), day(i, 30 if i % 2 else 5), day(i, 10)) for i in range(40)],
        "order_id string, customer_key long, order_status string, purchase_date_key int, delivered_date_key int, "
        "estimated_delivery_date_key int")
    items = observed.createDataFrame([(f"o{i}", 1, 10.0, 2.0) for i in range(40)],
                                     "order_id string, product_key long, price double, freight_value double")
    gold = {
        "fact_orders": orders, "fact_order_items": items,
        "dim_product": observed.createDataFrame([(1, "toys")], "product_key long, category_name_en string"),
        "dim_customer": observed.createDataFrame([(1, "SP")], "customer_key long, customer_state string"),
        "fact_reviews": observed.createDataFrame([(f"r{i}", f"o{i}", 1 if i % 2 else 5) for i in range(40)],
                                                 "review_id string, order_id string, review_score int"),
    }
    got = {r["review_id"]: r["low_score_probability"] for r in M.low_review_risk_model(gold).collect()}
    assert set(got) == {f"r{i}" for i in range(20, 40)}
    assert got["r21"] > 0.5 > got["r20"]
