"""Where streams keep their state."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.sources.store import TableStore
from vitrine.streaming import replay as R


def test_state_is_kept_on_disk_and_settings_stay(spark, tmp_path):
    rows = [(f"o{i % 3}", dt.datetime(2020, 1, 1 + i)) for i in range(6)]
    orders = spark.createDataFrame(rows, "order_id string, received_at timestamp_ntz")
    schema = R.stage_arrivals(orders, f"{tmp_path}/landing")
    counts = R.read_arrivals(spark, f"{tmp_path}/landing", schema, 2).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    sink = R.KeyedSink(TableStore(spark, f"{tmp_path}/store"), "counts", ["order_id"])
    before = spark.conf.getAll
    R.run_available(counts, sink, f"{tmp_path}/checkpoint")
    assert {(r["order_id"], r["n"]) for r in sink.read().collect()} == {("o0", 2), ("o1", 2), ("o2", 2)}
    assert spark.conf.getAll == before
    kept = {f.suffix for f in (tmp_path / "checkpoint/state/0").rglob("*") if f.is_file()}
    assert ".zip" in kept and ".delta" not in kept
