import datetime as dt

import pytest

from vitrine.plans import jobs as J
from vitrine.plans.bronze import bronze_history
from vitrine.plans.silver import SILVER_SPECS, build_silver, data_only
from vitrine.sources.feeds import read_raw_feeds
from vitrine.sources.store import TableStore
from vitrine.warehouse import Warehouse


def _store(spark, name):
    return TableStore(spark, J.scratch_root(spark, name))


def test_silver_on_odd_rows_keeps_keys_unique(spark, odd):
    silver = build_silver(bronze_history(read_raw_feeds(spark, odd)))
    for spec in SILVER_SPECS:
        if spec.table == "geolocation":
            continue
        kept = data_only(silver[spec.table])
        nulls = kept.where(" OR ".join(f"`{k}` IS NULL" for k in spec.keys + spec.required)).count()
        dups = kept.groupBy(*spec.keys).count().where("count > 1").count()
        assert nulls == 0 and dups == 0, spec.table
        reasons = {r[0] for r in silver.quarantine[spec.table].select("_reason").distinct().collect()}
        assert reasons <= {"null_key", "null_required", "conflicting_key", "missing_reference"}


def test_facts_and_quarantine_hold_every_silver_row(spark, small):
    w = Warehouse(spark, small)
    store = _store(spark, "whole")
    J.ingest(spark, w.raw, store)
    J.silver_rebuild(spark, store, "b", w.clock)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else one task suffices for so few rows
    try:
        for _ in range(2):
            J.gold_load(spark, store, "b", w.clock)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    left = {r["fact"]: r["count"] for r in J.read_quarantine(store, "gold").groupBy("fact").count().collect()}
    assert left["fact_orders"] > 0
    for fact, table in (("fact_orders", "orders"), ("fact_order_items", "order_items"), ("fact_reviews", "reviews"),
                        ("fact_marketing_funnel", "leads")):
        assert store.read_latest("gold", fact).count() + left.get(fact, 0) == store.read_latest("silver", table).count(), fact

    part = J.read_fact_between(store, "fact_order_items", dt.date(2017, 11, 1), dt.date(2017, 12, 31))
    whole = store.read_latest("gold", "fact_order_items")
    assert part.count() == whole.where("purchase_date_key BETWEEN 20171101 AND 20171231").count() > 0
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "(purchase_range" in plan[plan.index("PartitionFilters"):].split("]")[0]
    ranges = [f for f in whole.inputFiles() if "purchase_range=20170101" in f]
    assert len(ranges) > 1
    for f in ranges:
        keys = [r[0] for r in spark.read.parquet(f).select("purchase_date_key").toLocalIterator()]
        assert keys == sorted(keys)
