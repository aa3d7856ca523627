import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.dimensional import scd2_apply
from vitrine.operators.ranking import global_positions, ntile_of
from vitrine.operators.relational import first_arrivals, upsert
from vitrine.plans.quality import orphan_references
from vitrine.plans.silver import ORDER_TIMES, SPECS_BY_TABLE, clean_geolocation, cleaned_rows, validate


def test_upsert_overwrites_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    source = spark.createDataFrame([("a", 1), ("b", None), ("d", 4)], "k string, v int")
    up = upsert(target, source, ["k"])
    assert sorted(up.table.collect()) == sorted([("a", 1), ("b", None), ("c", 3), ("d", 4)])
    assert up.counts() == {"insert": 1, "update": 2, "keep": 1}


def test_global_positions_match_ntile_with_ties(spark):
    for n in (3, 7, 23):
        rows = [(i, i % 3) for i in range(n)]
        df = spark.createDataFrame(rows, "key long, m long")
        ranked, total = global_positions(df, [F.col("m").asc(), F.col("key").asc()], "pos")
        got = {r["key"]: r["t"] for r in ranked.select("key", ntile_of(F.col("pos"), total, 5).alias("t")).collect()}
        ref = df.select("key", F.ntile(5).over(Window.orderBy("m", "key")).alias("t")).collect()
        assert got == {r["key"]: r["t"] for r in ref}


def test_seven_equal_customers_get_scores_in_key_order(spark):
    df = spark.createDataFrame([(k, 1) for k in range(1, 8)], "key long, f long")
    ranked, total = global_positions(df, [F.col("f").asc(), F.col("key").asc()], "pos")
    scores = [r[1] for r in ranked.select("key", ntile_of(F.col("pos"), total, 5)).orderBy("key").collect()]
    assert scores == [1, 1, 2, 2, 3, 4, 5]


def test_first_arrivals_keeps_first_run_and_null_keys(spark):
    rows = [
        ("a", "x", dt.date(2020, 1, 1)),
        ("a", "changed", dt.date(2020, 1, 2)),
        ("b", "1", dt.date(2020, 1, 2)),
        ("b", "1", dt.date(2020, 1, 2)),
        (None, "n", dt.date(2020, 1, 1)),
        (None, "n", dt.date(2020, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "k string, v string, run_date date")
    out = first_arrivals(df, [F.col("k").alias("_k0")], ["_k0"], F.col("k").isNull())
    assert sorted(out.collect(), key=str) == sorted(
        [("a", "x", dt.date(2020, 1, 1)), ("b", "1", dt.date(2020, 1, 2)), ("b", "1", dt.date(2020, 1, 2)),
         (None, "n", dt.date(2020, 1, 1)), (None, "n", dt.date(2020, 1, 2))], key=str)


def test_scd2_expires_changed_and_adds_new(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    schema = ("seller_key long, seller_id string, seller_zip_code_prefix string, seller_city string, "
              "seller_state string, effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, "
              "is_current boolean")
    dim = spark.createDataFrame(
        [(1, "s1", "1", "a", "SP", t0, None, True), (2, "s2", "2", "b", "SP", t0, None, True),
         (3, "s3", "3", "c", "SP", t0, None, True)], schema)
    src = spark.createDataFrame(
        [("s1", "1", "z", "SP"), ("s2", "9", "b", "SP"), ("s4", "4", "d", "RJ")],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    res = scd2_apply(dim, src, "seller_id", "seller_key", ("seller_city", "seller_state"), t1)
    rows = {(r["seller_key"]): r for r in res.table.collect()}
    assert res.expired.count() == 1 and res.inserted.count() == 2
    assert rows[1]["is_current"] is False and rows[1]["effective_end_date"] == t1
    assert rows[2]["is_current"] and rows[3]["is_current"]
    new = sorted((r["seller_key"], r["seller_id"]) for r in res.inserted.collect())
    assert new == [(4, "s1"), (5, "s4")]


def test_geolocation_mean_counts_repeats_and_picks_smallest_city(spark):
    rows = [("01001", "1", "1", "b", "sp"), ("01001", "1", "1", "b", "sp"), ("01001", "4", "4", "a", " rj ")]
    df = spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat string, "
                                     "geolocation_lng string, geolocation_city string, geolocation_state string")
    r = clean_geolocation(df).collect()[0]
    assert float(r["geolocation_lat"]) == 2.0 and r["geolocation_city"] == "a" and r["geolocation_state"] == "RJ"


def shuffles(df) -> int:
    """Exchanges in the plan of ``df`` before it runs, a reused one counted each time."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_first_runs_are_not_shuffled_again_for_the_join(spark):
    rows = spark.range(100).selectExpr("cast(id % 70 as string) k", "id v", "date_add(date'2020-01-01', cast(id / 50 as int)) run_date")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = first_arrivals(rows, [F.col("k").alias("_k0")], ["_k0"], F.col("k").isNull())
        assert shuffles(kept) == 2  # the rows and the first runs, each once by key
        assert kept.count() == 70
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_silver_rows_are_shuffled_once_for_repeats_and_conflicts(spark):
    at = dt.datetime(2020, 1, 1)
    leads = [("a", "2020-01-01", "p", "x", "f", at), ("a", "2020-01-01", "p", "x", "g", at), ("b", "2020-01-01", "p", "x", "f", at),
             ("b", "2020-01-02", "p", "x", "f", at), (None, "2020-01-01", "p", "x", "f", at)]
    bronze = spark.createDataFrame(
        leads, "mql_id string, first_contact_date string, landing_page_id string, origin string, source_file string, received_at timestamp_ntz")
    spec = SPECS_BY_TABLE["leads"]
    found = validate(cleaned_rows(bronze, spec), spec, {})
    assert shuffles(found.kept) == 1
    assert [(r["mql_id"], r["_source_file"]) for r in found.kept.collect()] == [("a", "f")]
    reasons = sorted((r["mql_id"] or "", r["_reason"]) for r in found.quarantined.collect())
    assert reasons == [("", "null_key"), ("b", "conflicting_key"), ("b", "conflicting_key")]


def test_references_are_counted_before_they_meet_their_parents(spark):
    at = dt.datetime(2020, 1, 1)
    lines = spark.createDataFrame(
        [(f"o{i}", "1", "p" if i % 2 else "lost", "s", "2020-01-01", "1.00", "1.00", "f", at) for i in range(6)],
        "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, "
        "freight_value string, source_file string, received_at timestamp_ntz")
    empty = lambda c: spark.createDataFrame([], f"{c} string")
    ids = {"orders": [(f"o{i}",) for i in range(6)], "products": [("p",)], "sellers": [("s",)], "customers": [("c",)]}
    silver = {t: spark.createDataFrame(rows, f"{t[:-1]}_id string") for t, rows in ids.items()}
    orders = empty("order_id").selectExpr(
        "order_id", "order_id customer_id", "order_id order_status", *[f"order_id {t}" for t in ORDER_TIMES],
        "order_id source_file", "cast(null as timestamp_ntz) received_at")
    payments = empty("order_id").selectExpr(
        "order_id", *[f"order_id {c}" for c in ("payment_sequential", "payment_type", "payment_installments", "payment_value")],
        "order_id source_file", "cast(null as timestamp_ntz) received_at")
    found = orphan_references({"shop_orders": orders, "order_lines": lines, "order_payments": payments}, silver)
    assert [tuple(r) for r in found.collect()] == [("order_items.product_id", "lost", 3)]
    tree = found._jdf.queryExecution().optimizedPlan().toString()
    assert tree.index("LeftAnti") < tree.index("count(1)")  # the join is above the count
