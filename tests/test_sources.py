import datetime as dt

from pyspark.sql import functions as F

from vitrine.sources.feeds import FEEDS, read_feed_csv
from vitrine.sources.store import TableStore
from vitrine.plans.jobs import scratch_root


def test_quoted_and_plain_csv(spark, tmp_path):
    # Made-up seller rows for the test: one city holds a comma, one a line break.
    text = 'seller_id,seller_zip_code_prefix,seller_city,seller_state\n' \
           's1,01001,"sao paulo, centro",SP\n' \
           's2,02002,"rio\nde janeiro",RJ\n'
    (tmp_path / "sellers.csv").write_text(text, encoding="utf-8")
    quoted = read_feed_csv(spark, str(tmp_path), FEEDS["merchants"], quoted=True, received_at=dt.datetime(2020, 1, 1))
    rows = quoted.orderBy("seller_id").collect()
    assert [r["seller_city"] for r in rows] == ["sao paulo, centro", "rio\nde janeiro"]
    assert all(r["source_file"].endswith("sellers.csv") for r in rows)
    plain = read_feed_csv(spark, str(tmp_path), FEEDS["merchants"], quoted=False)
    first = plain.where(F.col("seller_id") == "s1").select("seller_city", "seller_state").collect()[0]
    # Without quote handling the comma splits the city and shifts the state.
    assert first["seller_city"] == '"sao paulo' and first["seller_state"] == ' centro"'


def test_store_hides_uncommitted_writes(spark):
    store = TableStore(spark, scratch_root(spark, "store"))
    store.write(spark.range(3), "silver", "t")

    def abort(path):
        raise RuntimeError("abort before commit")

    try:
        store.write(spark.range(10), "silver", "t", before_commit=abort)
    except RuntimeError:
        pass
    assert store.read_latest("silver", "t").count() == 3
    store.write(spark.range(5), "silver", "t")
    assert store.read_latest("silver", "t").count() == 5
    assert len(store.commits("silver", "t")) == 2
