"""Late, repeated, malformed and recalled deliveries, on small feeds made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vitrine.operators.relational import compare_states
from vitrine.plans import arrivals as A
from vitrine.plans import jobs as J
from vitrine.plans.bronze import bronze_history
from vitrine.plans.silver import build_silver
from vitrine.sources.feeds import FEEDS
from vitrine.sources.store import TableStore
from vitrine.streaming.replay import KeyedSink


def feed(spark, name, rows):
    """Rows are (day of 2020, file name, values...); a short row ends in NULLs."""
    width = len(FEEDS[name].columns)
    full = [
        (*values, *[None] * (width - len(values)), f"{name}/{file}", dt.datetime(2020, 1, 1, 9) + dt.timedelta(days=day - 1))
        for day, file, *values in rows
    ]
    schema = ", ".join(f"{c} string" for c in (*FEEDS[name].columns, "source_file")) + ", received_at timestamp_ntz"
    return spark.createDataFrame(full, schema)


def store_at(spark, name):
    return TableStore(spark, J.scratch_root(spark, name))


def stored(store, name):
    return sorted(((r[0] or "", r[1] or "", r["run_date"].day) for r in J.read_feed_bronze(store, name).collect()))


def test_states_are_compared_by_key(spark):
    schema = "k string, x int, y string"
    before = spark.createDataFrame([("a", 1, None), ("b", 2, "t"), (None, 3, None), ("d", None, None)], schema)
    after = spark.createDataFrame([("a", 1, None), ("b", 2, None), (None, 4, None), ("e", None, None)], schema)
    got = {r["k"]: r["change"] for r in compare_states(before, after, ["k"]).collect()}
    assert got == {"a": "same", "b": "changed", None: "changed", "d": "removed", "e": "added"}


def test_a_withdrawn_day_counts_as_never_arrived(spark):
    rows = [
        (1, "a", "s1", "1"), (2, "b", "s1", "2"), (2, "b", "s2", "3"), (2, "b", None, "4"), (3, "c", "s2", "5"), (3, "c", "s2", "6"),
        (4, "d", "s2", "7"), (4, "d", "s3", "8"), (5, "e", "s3", "9"), (5, "e", "s2", "10"),
    ]
    raw = {"merchants": feed(spark, "merchants", rows)}
    store = store_at(spark, "withdraw")
    J.ingest(spark, raw, store)
    for recalled in ([2], [2, 3], [2, 3, 4]):
        for _ in range(2):
            J.withdraw_day(spark, raw, store, dt.date(2020, 1, recalled[-1]))
        rest = feed(spark, "merchants", [r for r in rows if r[0] not in recalled])
        want = bronze_history({"merchants": rest})["merchants"].collect()
        assert stored(store, "merchants") == sorted((r[0] or "", r[1], r["run_date"].day) for r in want)
    J.ingest(spark, raw, store, resume=True)
    assert len(stored(store, "merchants")) == 3
    history = J.read_history(store, "merchants")
    assert history.where("withdrawn AND seller_zip_code_prefix = '4'").count() == 1


def test_sales_go_to_the_address_at_the_time_of_purchase(spark):
    merchants = feed(spark, "merchants", [
        (10, "a", "s1 ", "1", "Rio", "rj"), (20, "b", "s1", "2", "rio", "RJ"), (30, "c", "s1", "3", "Niteroi", "RJ"),
        (30, "d", "s1", "9", "Santos", "SP"), (40, "e", "s1", "3", "rio", "RJ"), (5, "f", "s2", "1", None, ""), (6, "g", "s2", "1", "", None),
        (7, "h", None, "1", "x", "SP"),
    ])
    at = lambda day: dt.datetime(2020, 1, 1, 9) + dt.timedelta(days=day - 1)
    orders = [("o1", at(1), "delivered"), ("o2", at(29), None), ("o3", at(30), "shipped"), ("o4", at(40), " Canceled"), ("o5", None, "x"), ("o6", at(90), "x")]
    items = [("o1", "s1", "10.00", "1.00"), ("o1", "s1", None, "1.00"), ("o2", "s1", "5.00", None), ("o3", "s1", "7.00", "2.00"),
             ("o4", "s1", "99.00", "9.00"), ("o5", "s1", "99.00", "9.00"), ("o6", "s1", "1.00", "1.00")]
    silver = {
        "orders": spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz, order_status string"),
        "order_items": spark.createDataFrame(items, "order_id string, seller_id string, price string, freight_value string")
        .withColumns({c: F.col(c).cast("decimal(12,2)") for c in ("price", "freight_value")}),
    }
    got = {(r["seller_id"], r["version"]): tuple(r)[2:] for r in A.seller_sales_by_address(merchants, silver).collect()}
    assert {k: (v[0], v[1], v[2], v[3], v[4], str(v[5]), str(v[6])) for k, v in got.items()} == {
        ("s1", 1): ("rio", "RJ", at(10), at(30), 3, "15.00", "2.00"),
        ("s1", 2): ("niteroi", "RJ", at(30), at(40), 1, "7.00", "2.00"),
        ("s1", 3): ("rio", "RJ", at(40), None, 1, "1.00", "1.00"),
        ("s2", 1): (got["s2", 1][0], got["s2", 1][1], at(5), None, 0, "0.00", "0.00"),
    }


def test_held_lines_are_those_of_a_monthly_rebuild(spark):
    rnd = random.Random(5)
    day = lambda: rnd.choice([3, 33, 63, 93])
    lines = [(day(), "l", f"o{rnd.randrange(14)}", str(i % 3), rnd.choice(["p1", "p2", "p3", None]), rnd.choice(["s1", "s2", "s3 ", "s4"]), None, str(i)) for i in range(70)]
    lines += [(33, "m", " o1", "0", "p1", "s1"), (63, "m", "o2", "+1", "p1", "s1")]
    raw = {name: feed(spark, name, rows) for name, rows in {
        "order_lines": lines,
        "shop_orders": [(day(), "o", f"o{i}", f"c{i % 9}", "delivered") for i in range(12)] + [(3, "o", "o3", "c1"), (3, "o", "o3", "c2")],
        "shoppers": [(day(), "c", f"c{i}", f"u{i}") for i in range(8)] + [(3, "c", "c8", None)],
        "catalog_products": [(3, "p", "p1"), (63, "p", "p2")],
        # A second row whose id differs by a space takes away a seller that was there before.
        "merchants": [(3, "s", "s1", "1"), (33, "s", "s2", "1"), (63, "s", "s3", "1"), (93, "s", "s2 ", "2"), (3, "s", "s4", "1"), (33, "s", "s4 ", "1")],
    }.items()}
    bronze = bronze_history(raw)
    held, months = {}, [dt.date(2020, m, 1) for m in range(1, 5)]
    for month, end in zip(months, [*months[1:], dt.date(2020, 5, 1)], strict=True):
        silver = build_silver({n: df.where(F.col("run_date") < F.lit(end)) for n, df in bronze.items()}, {"order_items"}, on_table=lambda _, df: df.checkpoint())
        ids = {t: {r[0] for r in silver[t].select(c).collect()} for t, c in (("orders", "order_id"), ("products", "product_id"), ("sellers", "seller_id"))}
        for r in silver["order_items"].collect():
            entry = held.get((r["order_id"], r["order_item_number"]))
            if entry and entry[2] is None:
                entry[2], entry[3] = month, month.month - entry[0].month
        for r in silver.quarantine["order_items"].where("_reason = 'missing_reference'").collect():
            lacks = [n for n, t in (("order", "orders"), ("product", "products"), ("seller", "sellers")) if r[f"{n}_id"] not in ids[t]]
            held.setdefault((r["order_id"], r["order_item_number"]), [month, "+".join(lacks), None, None])
    got = {(r[0], r[1]): list(r)[2:] for r in A.early_order_lines(bronze).collect()}
    assert got == held
    assert {v[2] is None for v in held.values()} == {True, False}
    assert len({v[1] for v in held.values()}) > 3


class StoppingSink(KeyedSink):
    """Stops the stream once, after the second micro-batch was stored but before the stream knows."""

    stopped = False

    def __call__(self, df, batch_id):
        super().__call__(df, batch_id)
        if batch_id == 1 and not StoppingSink.stopped:
            StoppingSink.stopped = True
            raise RuntimeError("stopped for the test")
