"""The draft city rules of each feed, and reports that build only the keys they read."""

import pytest
from pyspark.errors import NumberFormatException

from vitrine import queries as Q
from vitrine.plans import previews as P
from vitrine.plans import reports as R
from vitrine.warehouse import Warehouse


def test_each_feed_has_its_own_city_rules(spark):
    values = ["BH", "* cidade", "04482255", "bahia", "santa barbara d oeste", "lages - sc", "sp", "embu  das", None]
    table = lambda column: spark.createDataFrame([(v,) for v in values], f"{column} string")
    bronze = {"geo_points": table("geolocation_city"), "merchants": table("seller_city"), "shoppers": table("customer_city")}
    got = {(r["feed"], r["raw_city"]): r["draft_city"] for r in P.preview_city_rules(bronze).collect()}
    drafts = {feed: [got[feed, v] for v in values] for feed in bronze}
    assert drafts == {
        "geo_points": ["belo horizonte", "cidade", "04482255", "bahia", "santa barbara d'oeste", "lages   sc", "sao paulo", "embu  das", None],
        "merchants": ["bh", "* cidade", "sao paulo", "unknown", "santa barbara d'oeste", "lages", "sao paulo", "embu das", None],
        "shoppers": ["bh", "* cidade", "04482255", "unknown", "santa barbara d'oeste", "lages", "sao paulo", "embu das", None],
    }


def test_reports_are_the_same_without_unread_keys(spark, tiny):
    every_key = Warehouse(spark, tiny).gold({"fact_order_items", "fact_orders", "dim_product", "dim_date"})
    assert Q.sales_kpis(spark, tiny).collect() == R.sales_kpis(every_key).collect()
    assert Q.yoy_category_growth(spark, tiny).collect() == R.yoy_category_growth(every_key).collect()
    light = Warehouse(spark, tiny).gold({"fact_order_items"}, all_keys=False)
    assert set(light.tables) == {"dim_date", "fact_orders", "fact_order_items"}


def test_strict_drafts_fail_on_numbers_that_lenient_ones_leave_null(spark, tiny):
    columns = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
    rows = [("a", "1", "p", "s", "2018-01-02 03:04:05", " 2.50", "1"), ("b", "1", "p", "s", None, "27,94", "1")]
    sound, lines = (spark.createDataFrame(r, ", ".join(f"{c} string" for c in columns)) for r in (rows[:1], rows))
    feeds = lambda df: Warehouse(spark, tiny).raw | {"order_lines": df}
    good = P.display_views(feeds(sound), strict=True)["order_lines"].first()
    assert (good["order_item_id"], good["shipping_limit_date"], good["price"]) == (1, "02/01/2018 03:04:05", 2.5)
    assert [r["price"] for r in P.display_views(feeds(lines))["order_lines"].collect()] == [2.5, None]
    with pytest.raises(NumberFormatException):
        P.display_views(feeds(lines), strict=True)["order_lines"].collect()
