"""Gold: the star schema, loaded from Silver by upsert and type 2 history.

Dimensions are built first; facts resolve business keys to surrogate keys
(-1 when unknown). The same functions serve a first load (empty target) and
later loads (stored target), so surrogate keys stay stable across reloads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions import coerce as C
from vitrine.operators.dimensional import (
    assign_surrogate_keys,
    max_key,
    scd2_apply,
    seed_unknown_member,
)
from vitrine.operators.relational import resolve_key, upsert
from vitrine.plans.silver import data_only

CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2019, 12, 31)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year_number", T.IntegerType()),
        T.StructField("quarter_number", T.IntegerType()),
        T.StructField("month_number", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

MEASURES = (
    "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)
DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category_name_pt", T.StringType()),
        T.StructField("category_name_en", T.StringType()),
        *[T.StructField(m, T.IntegerType()) for m in MEASURES],
    ]
)


def _scd2_schema(entity: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField(f"{entity}_key", T.LongType()),
            T.StructField("customer_unique_id" if entity == "customer" else "seller_id", T.StringType()),
            T.StructField(f"{entity}_zip_code_prefix", T.StringType()),
            T.StructField(f"{entity}_city", T.StringType()),
            T.StructField(f"{entity}_state", T.StringType()),
            T.StructField("geolocation_lat", T.DecimalType(18, 10)),
            T.StructField("geolocation_lng", T.DecimalType(18, 10)),
            T.StructField("effective_start_date", T.TimestampNTZType()),
            T.StructField("effective_end_date", T.TimestampNTZType()),
            T.StructField("is_current", T.BooleanType()),
        ]
    )


DIM_SELLER_SCHEMA = _scd2_schema("seller")
DIM_CUSTOMER_SCHEMA = _scd2_schema("customer")

FACT_ORDERS_COLUMNS = (
    "order_id", "customer_key", "purchase_date_key", "delivered_date_key", "estimated_delivery_date_key",
    "order_status", "is_revenue_eligible", "order_approved_at", "order_delivered_carrier_date",
)
FACT_ITEMS_COLUMNS = (
    "order_id", "order_item_number", "product_key", "seller_key", "purchase_date_key", "price", "freight_value",
    "is_revenue_eligible",
)
FACT_PAYMENTS_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
FACT_REVIEWS_COLUMNS = (
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date_key", "review_answer_timestamp",
)
FACT_FUNNEL_COLUMNS = (
    "mql_id", "seller_key", "first_contact_date_key", "won_date_key", "landing_page_id", "origin", "sdr_id",
    "sr_id", "business_segment", "lead_type", "lead_behaviour_profile", "has_company", "has_gtin",
    "average_stock", "business_type", "declared_product_catalog_size", "declared_monthly_revenue", "is_converted",
)
FACT_KEYS = {
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_number"],
    "fact_payments": ["order_id", "payment_sequential"],
    "fact_reviews": ["review_id", "order_id"],
    "fact_marketing_funnel": ["mql_id"],
}


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table of ``schema``, planned on the JVM side."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` (just ``start`` when end precedes it)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.greatest(F.lit(start), F.lit(end)))).alias("full_date")
    )
    return days.select(
        C.date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year_number"),
        F.quarter("full_date").alias("quarter_number"),
        F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
    )


@dataclass
class LoadResult:
    """A table after a load, with the row counts an audit row records."""

    table: DataFrame
    inserted: DataFrame | None = None
    updated: DataFrame | None = None
    quarantined: DataFrame | None = None
    tagged: DataFrame | None = None

    def counts(self) -> tuple[int, int]:
        if self.tagged is not None:
            rows = {r["_action"]: r["n"] for r in self.tagged.groupBy("_action").agg(F.count(F.lit(1)).alias("n")).collect()}
            return int(rows.get("insert", 0)), int(rows.get("update", 0))
        ins = self.inserted.count() if self.inserted is not None else 0
        upd = self.updated.count() if self.updated is not None else 0
        return ins, upd


def load_dim_date(existing: DataFrame | None, spark: SparkSession, start: dt.date, end: dt.date) -> LoadResult:
    """Add the calendar days of [start, end] that are not yet stored."""
    days = calendar(spark, start, end)
    if existing is None:
        return LoadResult(days, inserted=days)
    new = days.join(existing.select("date_key"), "date_key", "left_anti")
    return LoadResult(existing.unionByName(new), inserted=new)


def product_source(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with both category names; the English name falls back to the Portuguese one."""
    names = translation.where(F.col("product_category_name_english").isNotNull()).select(
        F.col("product_category_name").alias("_pt"), F.col("product_category_name_english").alias("_en")
    )
    p = data_only(products)
    j = p.join(names, p["product_category_name"] == names["_pt"], "left")
    return j.select(
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        F.coalesce(F.col("_en"), F.col("product_category_name")).alias("category_name_en"),
        *MEASURES,
    )


def load_dim_product(existing: DataFrame | None, products: DataFrame, translation: DataFrame) -> LoadResult:
    """Type 1 product dimension: matched products are overwritten in place and keep their key."""
    spark = products.sparkSession
    target = existing if existing is not None else empty(spark, DIM_PRODUCT_SCHEMA)
    target = seed_unknown_member(
        target, {"product_key": -1, "product_id": "UNKNOWN", "category_name_pt": "Unknown", "category_name_en": "Unknown"}
    )
    up = upsert(target, product_source(products, translation), ["product_id"], preserve=("product_key",))
    merged = up.tagged
    base = max_key(target, "product_key") if existing is not None else 0
    new = merged.where(F.col("_action") == "insert").drop("_action")
    old = merged.where(F.col("_action") != "insert").drop("_action")
    keyed = assign_surrogate_keys(new, "product_id", "product_key", base).select(*target.columns)
    return LoadResult(old.unionByName(keyed), tagged=up.tagged)


def seller_source(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Silver sellers with the coordinates of the same zip text."""
    g = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"), "geolocation_lat", "geolocation_lng"
    )
    s = data_only(sellers)
    return s.join(g, s["seller_zip_code_prefix"] == g["_zip"], "left").drop("_zip")


def customer_source(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per person: greatest zip, city and state taken separately, with coordinates by zip."""
    c = data_only(customers).groupBy("customer_unique_id").agg(
        F.max("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.max("customer_city").alias("customer_city"),
        F.max("customer_state").alias("customer_state"),
    )
    g = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("_zip"), "geolocation_lat", "geolocation_lng"
    )
    return c.join(g, c["customer_zip_code_prefix"] == g["_zip"], "left").drop("_zip")


def _load_scd2(existing, source, schema, entity, business_key, clock) -> LoadResult:
    spark = source.sparkSession
    target = existing if existing is not None else empty(spark, schema)
    target = seed_unknown_member(
        target,
        {
            f"{entity}_key": -1, business_key: "UNKNOWN", f"{entity}_city": "Unknown", f"{entity}_state": "NA",
            "effective_start_date": clock, "is_current": True,
        },
    )
    res = scd2_apply(
        target, source, business_key, f"{entity}_key", (f"{entity}_city", f"{entity}_state"), clock,
        base=None if existing is not None else 0,
    )
    return LoadResult(res.table, inserted=res.inserted, updated=res.expired)


def load_dim_seller(existing, sellers, geolocation, clock) -> LoadResult:
    """Type 2 seller dimension versioned on city and state."""
    return _load_scd2(existing, seller_source(sellers, geolocation), DIM_SELLER_SCHEMA, "seller", "seller_id", clock)


def load_dim_customer(existing, customers, geolocation, clock) -> LoadResult:
    """Type 2 customer dimension at the grain of the person."""
    return _load_scd2(
        existing, customer_source(customers, geolocation), DIM_CUSTOMER_SCHEMA, "customer", "customer_unique_id", clock
    )


def _in_calendar(df: DataFrame, dim_date: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``_missing_date``: a non-NULL key in ``cols`` is absent from the calendar."""
    keys = F.broadcast(dim_date.select(F.col("date_key").alias("_dk")).distinct())
    missing = F.lit(False)
    out = df
    for i, c in enumerate(cols):
        k = keys.withColumnRenamed("_dk", f"_dk{i}")
        out = out.join(k, out[c] == k[f"_dk{i}"], "left")
        missing = missing | (F.col(c).isNotNull() & F.col(f"_dk{i}").isNull())
    return out.withColumn("_missing_date", missing).drop(*[f"_dk{i}" for i in range(len(cols))])


def orders_source(orders: DataFrame, customers: DataFrame, dim_customer: DataFrame, dim_date: DataFrame):
    """Order fact rows and the orders set aside (NULL purchase time or a date outside the calendar)."""
    o = data_only(orders)
    c = data_only(customers).select(F.col("customer_id").alias("_cid"), "customer_unique_id")
    j = o.join(c, o["customer_id"] == c["_cid"], "left") if dim_customer is not None else o
    j = resolve_key(j, dim_customer, "customer_unique_id", "customer_unique_id", "customer_key", "customer_key")
    j = j.select(
        "order_id",
        "customer_key",
        C.date_key(F.col("order_purchase_timestamp")).alias("purchase_date_key"),
        C.date_key(F.col("order_delivered_customer_date")).alias("delivered_date_key"),
        C.date_key(F.col("order_estimated_delivery_date")).alias("estimated_delivery_date_key"),
        "order_status",
        C.revenue_eligible(F.col("order_status")).alias("is_revenue_eligible"),
        "order_approved_at",
        "order_delivered_carrier_date",
    )
    j = _in_calendar(j, dim_date, ["purchase_date_key", "delivered_date_key", "estimated_delivery_date_key"])
    bad = F.col("purchase_date_key").isNull() | F.col("_missing_date")
    return j.where(~bad).drop("_missing_date"), j.where(bad).drop("_missing_date")


def _upsert_fact(existing: DataFrame | None, source: DataFrame, name: str, quarantined=None, stamp=None) -> LoadResult:
    if stamp:
        source = source.select("*", *[F.lit(v).cast(t).alias(c) for c, (v, t) in stamp.items()])
    if existing is None:
        tagged = source.withColumn("_action", F.lit("insert"))
        return LoadResult(source, tagged=tagged, quarantined=quarantined)
    up = upsert(existing, source, FACT_KEYS[name])
    return LoadResult(up.table, tagged=up.tagged, quarantined=quarantined)


def load_fact_orders(existing, orders, customers, dim_customer, dim_date, stamp=None) -> LoadResult:
    src, bad = orders_source(orders, customers, dim_customer, dim_date)
    return _upsert_fact(existing, src, "fact_orders", bad, stamp)


def items_source(items: DataFrame, fact_orders: DataFrame, dim_product: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Order-line fact rows: items of orders in the order fact, with product and current seller keys."""
    i = data_only(items)
    o = fact_orders.select(F.col("order_id").alias("_oid"), "purchase_date_key", "is_revenue_eligible")
    j = i.join(o, i["order_id"] == o["_oid"], "inner")
    j = resolve_key(j, dim_product, "product_id", "product_id", "product_key", "product_key", current_only=False)
    j = resolve_key(j, dim_seller, "seller_id", "seller_id", "seller_key", "seller_key")
    return j.select(*FACT_ITEMS_COLUMNS)


def load_fact_order_items(existing, items, fact_orders, dim_product, dim_seller, stamp=None) -> LoadResult:
    return _upsert_fact(existing, items_source(items, fact_orders, dim_product, dim_seller), "fact_order_items", None, stamp)


def load_fact_payments(existing, payments, stamp=None) -> LoadResult:
    return _upsert_fact(existing, data_only(payments).select(*FACT_PAYMENTS_COLUMNS), "fact_payments", None, stamp)


def reviews_source(reviews: DataFrame, dim_date: DataFrame):
    r = data_only(reviews).where(F.col("review_creation_date").isNotNull())
    r = r.withColumn("review_creation_date_key", C.date_key(F.col("review_creation_date")))
    r = _in_calendar(r, dim_date, ["review_creation_date_key"])
    return (
        r.where(~F.col("_missing_date")).select(*FACT_REVIEWS_COLUMNS),
        r.where(F.col("_missing_date")).select(*FACT_REVIEWS_COLUMNS),
    )


def load_fact_reviews(existing, reviews, dim_date, stamp=None) -> LoadResult:
    src, bad = reviews_source(reviews, dim_date)
    return _upsert_fact(existing, src, "fact_reviews", bad, stamp)


def funnel_source(leads: DataFrame, deals: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Dated leads with their optional deal, current seller key (or -1) and converted flag."""
    l = data_only(leads).where(F.col("first_contact_date").isNotNull())
    d = data_only(deals)
    d = d.select(*[F.col(c).alias(f"d_{c}") for c in d.columns], F.lit(True).alias("_deal"))
    j = l.join(d, l["mql_id"] == d["d_mql_id"], "left")
    j = resolve_key(j, dim_seller, "d_seller_id", "seller_id", "seller_key", "seller_key")
    deal_cols = (
        "sdr_id", "sr_id", "business_segment", "lead_type", "lead_behaviour_profile", "has_company", "has_gtin",
        "average_stock", "business_type", "declared_product_catalog_size", "declared_monthly_revenue",
    )
    return j.select(
        "mql_id",
        "seller_key",
        C.date_key(F.col("first_contact_date")).alias("first_contact_date_key"),
        C.date_key(F.col("d_won_date")).alias("won_date_key"),
        "landing_page_id",
        "origin",
        *[F.col(f"d_{c}").alias(c) for c in deal_cols],
        F.coalesce(F.col("_deal"), F.lit(False)).alias("is_converted"),
    )


def load_fact_marketing_funnel(existing, leads, deals, dim_seller, stamp=None) -> LoadResult:
    return _upsert_fact(existing, funnel_source(leads, deals, dim_seller), "fact_marketing_funnel", None, stamp)


def left_out(silver: dict[str, DataFrame], fact_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``fact``, ``row_key`` and ``reason`` of each Silver row that no fact takes; payments are always taken."""
    outside = lambda c: F.coalesce(~F.to_date(c).between(F.lit(start), F.lit(end)), F.lit(False))
    dates = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    parts = [
        ("fact_orders", silver["orders"], F.when(F.col(dates[0]).isNull(), "null_purchase_time")
         .when(outside(dates[0]) | outside(dates[1]) | outside(dates[2]), "date_outside_calendar")),
        ("fact_order_items", silver["order_items"].join(fact_orders.select("order_id"), "order_id", "left_anti"),
         F.lit("order_not_loaded")),
        ("fact_reviews", silver["reviews"], F.when(F.col("review_creation_date").isNull(), "null_creation_date")
         .when(outside("review_creation_date"), "date_outside_calendar")),
        ("fact_marketing_funnel", silver["leads"], F.when(F.col("first_contact_date").isNull(), "null_first_contact")),
    ]
    rows = [
        df.select(F.lit(fact).alias("fact"), F.concat_ws("|", *FACT_KEYS[fact]).alias("row_key"), reason.alias("reason"))
        .where("reason IS NOT NULL") for fact, df, reason in parts
    ]
    return reduce(DataFrame.unionByName, rows)


GOLD_ORDER = (
    "dim_date", "dim_product", "dim_seller", "dim_customer",
    "fact_orders", "fact_order_items", "fact_payments", "fact_reviews", "fact_marketing_funnel",
)


# Gold tables each Gold table reads, and the Silver tables it reads directly.
GOLD_NEEDS = {
    "dim_date": set(), "dim_product": set(), "dim_seller": set(), "dim_customer": set(),
    "fact_orders": {"dim_customer", "dim_date"},
    "fact_order_items": {"fact_orders", "dim_product", "dim_seller"},
    "fact_payments": set(), "fact_reviews": {"dim_date"},
    "fact_marketing_funnel": {"dim_seller"},
}
GOLD_SILVER_INPUTS = {
    "dim_date": set(), "dim_product": {"products", "category_translation"},
    "dim_seller": {"sellers", "geolocation"}, "dim_customer": {"customers", "geolocation"},
    "fact_orders": {"orders", "customers"}, "fact_order_items": {"order_items"},
    "fact_payments": {"payments"}, "fact_reviews": {"reviews"},
    "fact_marketing_funnel": {"leads", "closed_deals"},
}


KEYED_DIMENSIONS = {"dim_product", "dim_seller", "dim_customer"}


def gold_closure(only: set[str] | None, all_keys: bool = True) -> set[str]:
    """``only`` (default: every table) plus the Gold tables they depend on.

    Without ``all_keys`` a fact doesn't ask for dimensions that only give it surrogate keys.
    """
    wanted = set(only) if only else set(GOLD_ORDER)
    grow = True
    while grow:
        grow = False
        for t in list(wanted):
            for d in GOLD_NEEDS[t] - (set() if all_keys else KEYED_DIMENSIONS):
                if d not in wanted:
                    wanted.add(d)
                    grow = True
    return wanted


@dataclass
class Gold:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    results: dict[str, LoadResult] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def load_gold(
    silver: dict[str, DataFrame],
    clock,
    existing: dict[str, DataFrame] | None = None,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    only: set[str] | None = None,
    on_table=None,
    batch_id: str | None = None,
    all_keys: bool = True,
) -> Gold:
    """Load the star schema in dependency order.

    Without ``all_keys``, facts have NULL for the keys of dimensions that ``only`` doesn't name; for reports, not for storage.

    ``existing`` holds the stored tables (absent for a first load).
    ``on_table(name, result)`` may persist a table and return the DataFrame
    later tables should read; by default the lazily computed table is used.
    """
    existing = existing or {}
    spark = next(iter(silver.values())).sparkSession
    stamp = (
        {"batch_id": (batch_id, "string"), "load_date_timestamp": (clock, "timestamp_ntz")} if batch_id else None
    )
    wanted = gold_closure(only, all_keys)
    g = Gold()
    builders = {
        "dim_date": lambda: load_dim_date(existing.get("dim_date"), spark, start, end),
        "dim_product": lambda: load_dim_product(
            existing.get("dim_product"), silver["products"], silver["category_translation"]
        ),
        "dim_seller": lambda: load_dim_seller(existing.get("dim_seller"), silver["sellers"], silver["geolocation"], clock),
        "dim_customer": lambda: load_dim_customer(
            existing.get("dim_customer"), silver["customers"], silver["geolocation"], clock
        ),
        "fact_orders": lambda: load_fact_orders(
            existing.get("fact_orders"), silver["orders"], silver["customers"], g.tables.get("dim_customer"), g["dim_date"], stamp
        ),
        "fact_order_items": lambda: load_fact_order_items(
            existing.get("fact_order_items"), silver["order_items"], g["fact_orders"], g.tables.get("dim_product"), g.tables.get("dim_seller"),
            stamp,
        ),
        "fact_payments": lambda: load_fact_payments(existing.get("fact_payments"), silver["payments"], stamp),
        "fact_reviews": lambda: load_fact_reviews(existing.get("fact_reviews"), silver["reviews"], g["dim_date"], stamp),
        "fact_marketing_funnel": lambda: load_fact_marketing_funnel(
            existing.get("fact_marketing_funnel"), silver["leads"], silver["closed_deals"], g.tables.get("dim_seller"), stamp
        ),
    }
    for name in GOLD_ORDER:
        if name not in wanted:
            continue
        res = builders[name]()
        table = on_table(name, res) if on_table else res.table
        g.results[name] = res
        g.tables[name] = table
    return g
