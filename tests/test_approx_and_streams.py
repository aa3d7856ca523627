import datetime as dt
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from vitrine.plans import models as M
from vitrine.plans import reports as R
from vitrine.plans import sketches as SK
from vitrine.plans.analytics import purchases_by_person
from vitrine.warehouse import Warehouse


def test_buyer_sketches_are_close_and_mergeable(spark, small):
    silver = Warehouse(spark, small).materialized_silver({"orders", "customers"})
    est = {r[0]: r[1] for r in SK.approx_distinct_buyers_by_month(silver).collect()}
    p = purchases_by_person(silver["orders"], silver["customers"])
    exact = {
        r[0]: r[1]
        for r in p.groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month")).agg(
            F.count_distinct("person")).collect()
    }
    assert est.keys() == exact.keys()
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    sketches = SK.monthly_buyer_sketches(silver)
    merged = SK.buyers_between(sketches, dt.date(2017, 1, 1), dt.date(2017, 12, 1)).collect()[0][0]
    year = p.where(F.year("order_purchase_timestamp") == 2017).select("person").distinct().count()
    assert abs(merged - year) <= 0.05 * year


def test_delivery_quantiles_within_rank_bound(spark, small):
    gold = Warehouse(spark, small).gold({"fact_orders", "dim_customer", "dim_date"})
    approx = {r[0]: r for r in SK.approx_delivery_days_quantiles(gold).collect()}
    o = gold["fact_orders"].where("lower(trim(order_status)) = 'delivered' AND delivered_date_key IS NOT NULL")
    d = gold["dim_customer"].select(F.col("customer_key").alias("ck"), "customer_state")
    rows = o.join(d, o["customer_key"] == d["ck"], "left").select(
        "customer_state",
        F.datediff(F.to_date(F.col("delivered_date_key").cast("string"), "yyyyMMdd"),
                   F.to_date(F.col("purchase_date_key").cast("string"), "yyyyMMdd")).alias("days"),
    ).collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r[0], []).append(r[1])
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert approx[state]["orders"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == approx[state][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_top_sellers_match_brute_force(spark, small):
    silver = Warehouse(spark, small).materialized_silver({"orders", "order_items"})
    got = {r[0]: r[1] for r in SK.approx_top_sellers(silver).collect()}
    items = silver["order_items"].join(
        silver["orders"].where("lower(trim(order_status)) = 'delivered'").select("order_id"), "order_id", "left_semi")
    counts = {r[0]: r[1] for r in items.groupBy("seller_id").count().collect()}
    n = sum(counts.values())
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.009 * n and abs(got[s] - counts[s]) <= 0.001 * n for s in got)


def _auc(df, score, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(df.withColumn(label, F.col(label).cast("double")))


def test_models_beat_their_quality_bars(spark, small, data_root):
    funnel = Warehouse(spark, f"{data_root}/sf0.1").gold({"fact_marketing_funnel"})
    leads = M.lead_conversion_model(funnel)
    truth = funnel["fact_marketing_funnel"].select("mql_id", "is_converted")
    assert _auc(leads.join(truth, "mql_id"), "conversion_probability", "is_converted") >= 0.55
    gold = Warehouse(spark, small).gold()
    risk = M.low_review_risk_model(gold)
    reviews = gold["fact_reviews"].select("review_id", "order_id", (F.col("review_score") <= 2).alias("low"))
    assert _auc(risk.join(reviews, ["review_id", "order_id"]), "low_score_probability", "low") >= 0.60


def _lloyd(points, centers, rounds=100):
    def nearest(p, cs):
        d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in cs]
        return d.index(min(d))
    assign = [nearest(p, centers) for p in points]
    for _ in range(rounds):
        new = []
        for i in range(len(centers)):
            members = [p for p, a in zip(points, assign) if a == i]
            new.append([sum(x) / len(members) for x in zip(*members)] if members else centers[i])
        nxt = [nearest(p, new) for p in points]
        centers = new
        if nxt == assign:
            break
        assign = nxt
    return assign


def test_kmeans_matches_plain_lloyd(spark, tiny):
    gold = Warehouse(spark, tiny).gold({"fact_order_items", "fact_orders", "dim_customer", "dim_date"})
    got = M.rfm_kmeans(R.rfm_segments(gold)).orderBy("customer_key").collect()
    pts = [[r["z_recency"], r["z_frequency"], r["z_monetary"]] for r in got]
    n = len(pts)
    init = [pts[(2 * i + 1) * n // 10] for i in range(5)]
    assert [r["cluster"] for r in got] == _lloyd(pts, init)
