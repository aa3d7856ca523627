from decimal import Decimal

import duckdb
import pytest

from vitrine import queries as Q
from vitrine.plans.analytics import LATE_ARRIVALS_SQL
from vitrine.plans.previews import CANONICAL_CITY_SQL, COERCE_FLAGS_SQL, COERCE_WHOLE_NUMBERS_SQL
from vitrine.plans.silver import (
    CLEAN_CATEGORY_TRANSLATION_SQL,
    CLEAN_CLOSED_DEALS_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_LEADS_SQL,
    CLEAN_ORDER_ITEMS_SQL,
    CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL,
    CLEAN_PRODUCTS_SQL,
    CLEAN_REVIEWS_SQL,
    CLEAN_SELLERS_SQL,
)
from vitrine.sources.feeds import FEEDS

CASES = [
    (Q.coerce_flags, COERCE_FLAGS_SQL),
    (Q.coerce_whole_numbers, COERCE_WHOLE_NUMBERS_SQL),
    (Q.late_arrivals, LATE_ARRIVALS_SQL),
    (Q.canonical_city, CANONICAL_CITY_SQL),
    (Q.clean_category_translation, CLEAN_CATEGORY_TRANSLATION_SQL),
    (Q.clean_products, CLEAN_PRODUCTS_SQL),
    (Q.clean_leads, CLEAN_LEADS_SQL),
    (Q.clean_reviews, CLEAN_REVIEWS_SQL),
    (Q.clean_sellers, CLEAN_SELLERS_SQL),
    (Q.clean_customers, CLEAN_CUSTOMERS_SQL),
    (Q.clean_orders, CLEAN_ORDERS_SQL),
    (Q.clean_payments, CLEAN_PAYMENTS_SQL),
    (Q.clean_order_items, CLEAN_ORDER_ITEMS_SQL),
    (Q.clean_closed_deals, CLEAN_CLOSED_DEALS_SQL),
]


def _value(v):
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (int, float)) or hasattr(v, "as_integer_ratio"):
        return int(v)
    return str(v)


def _norm(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("query,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/{folder}/{name}.parquet'")
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, f"{data_root}/{folder}").collect()]
    assert _norm(got) == _norm(expected)
