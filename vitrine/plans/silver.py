"""Silver: typed, cleansed and validated tables rebuilt from the whole Bronze history.

Each table is one projection of cleansing expressions over its feed, then one
validation pass: exact repeats collapse (keeping the earliest lineage of the
row), and a row is set aside with the first reason that applies, in order:
``null_key``, ``null_required``, ``conflicting_key`` (its key still has two
differing rows, then all of them) and ``missing_reference``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.functions import text as X

LINEAGE = ("_received_at", "_source_file", "_bronze_batch")


def _c(name: str) -> str:
    return f"`{name}`"


def _clean_customers() -> list[str]:
    return [
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        f"{X.correct_city('_city')} AS customer_city",
        "upper(trim(customer_state)) AS customer_state",
    ]


MEASURES = (
    "product_name_length", "product_description_length", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
)


def _clean_products() -> list[str]:
    return [
        "product_id",
        f"{X.humanize_label('product_category_name')} AS product_category_name",
        *[f"{C.read_whole_number_sql(_c(m))} AS {m}" for m in MEASURES],
    ]


def _clean_sellers() -> list[str]:
    return [
        "trim(seller_id) AS seller_id",
        "seller_zip_code_prefix",
        f"{X.correct_city('_city')} AS seller_city",
        "upper(trim(seller_state)) AS seller_state",
    ]


def _clean_category_translation() -> list[str]:
    return [
        f"{X.humanize_label('product_category_name')} AS product_category_name",
        f"{X.humanize_label('product_category_name_english')} AS product_category_name_english",
    ]


def _clean_leads() -> list[str]:
    return [
        "mql_id",
        f"{C.midnight_sql(C.read_time_sql('first_contact_date'))} AS first_contact_date",
        "landing_page_id",
        f"{X.humanize_label('origin')} AS origin",
    ]


def _clean_closed_deals() -> list[str]:
    return [
        "mql_id",
        "seller_id",
        "sdr_id",
        "sr_id",
        f"{C.read_time_sql('won_date')} AS won_date",
        f"{X.humanize_label('business_segment')} AS business_segment",
        f"{X.humanize_label('lead_type')} AS lead_type",
        "CASE WHEN trim(lead_behaviour_profile) = '' OR lower(trim(lead_behaviour_profile)) = 'invalid' "
        "THEN NULL ELSE trim(lead_behaviour_profile) END AS lead_behaviour_profile",
        f"{C.read_flag_sql('has_company')} AS has_company",
        f"{C.read_flag_sql('has_gtin')} AS has_gtin",
        "CASE WHEN lower(trim(average_stock)) = 'unknown' THEN NULL ELSE trim(average_stock) END AS average_stock",
        "trim(business_type) AS business_type",
        f"{C.read_whole_number_sql('declared_product_catalog_size')} AS declared_product_catalog_size",
        f"{C.read_whole_number_sql('declared_monthly_revenue')} AS declared_monthly_revenue",
    ]


ORDER_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)


def _clean_orders() -> list[str]:
    return [
        "order_id",
        "customer_id",
        "trim(order_status) AS order_status",
        *[f"{C.read_time_sql(t)} AS {t}" for t in ORDER_TIMES],
    ]


def _clean_order_items() -> list[str]:
    return [
        "trim(order_id) AS order_id",
        f"{C.read_int_sql('order_item_id')} AS order_item_number",
        "trim(product_id) AS product_id",
        "trim(seller_id) AS seller_id",
        f"{C.read_time_sql('shipping_limit_date')} AS shipping_limit_date",
        f"{C.read_money_sql('price')} AS price",
        f"{C.read_money_sql('freight_value')} AS freight_value",
    ]


def _clean_payments() -> list[str]:
    return [
        "order_id",
        f"{C.read_int_sql('payment_sequential')} AS payment_sequential",
        f"{X.humanize_label('payment_type')} AS payment_type",
        f"{C.read_int_sql('payment_installments')} AS payment_installments",
        f"{C.read_money_sql('payment_value')} AS payment_value",
    ]


def _clean_reviews() -> list[str]:
    return [
        "review_id",
        "order_id",
        f"{C.read_int_sql('review_score')} AS review_score",
        "review_comment_title",
        "review_comment_message",
        f"{C.midnight_sql(C.read_time_sql('review_creation_date'))} AS review_creation_date",
        f"{C.read_time_sql('review_answer_timestamp')} AS review_answer_timestamp",
    ]


# Raw city column normalized before the correction rules, per feed.
CITY_INPUT = {"shoppers": "customer_city", "merchants": "seller_city"}


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class SilverSpec:
    table: str
    feed: str
    keys: tuple[str, ...]
    clean: object
    required: tuple[str, ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)


# Build order: parents before the children that reference them.
SILVER_SPECS: tuple[SilverSpec, ...] = (
    SilverSpec("customers", "shoppers", ("customer_id",), _clean_customers, ("customer_unique_id",)),
    SilverSpec("products", "catalog_products", ("product_id",), _clean_products),
    SilverSpec("sellers", "merchants", ("seller_id",), _clean_sellers),
    SilverSpec("category_translation", "category_names", ("product_category_name",), _clean_category_translation),
    SilverSpec("geolocation", "geo_points", ("geolocation_zip_code_prefix",), None),
    SilverSpec("leads", "mql_leads", ("mql_id",), _clean_leads),
    SilverSpec("closed_deals", "won_deals", ("mql_id",), _clean_closed_deals, ("seller_id",)),
    SilverSpec(
        "orders", "shop_orders", ("order_id",), _clean_orders, ("customer_id",),
        (Reference("customer_id", "customers", "customer_id"),),
    ),
    SilverSpec(
        "order_items", "order_lines", ("order_id", "order_item_number"), _clean_order_items,
        ("product_id", "seller_id"),
        (
            Reference("order_id", "orders", "order_id"),
            Reference("product_id", "products", "product_id"),
            Reference("seller_id", "sellers", "seller_id"),
        ),
    ),
    SilverSpec(
        "payments", "order_payments", ("order_id", "payment_sequential"), _clean_payments, (),
        (Reference("order_id", "orders", "order_id"),),
    ),
    SilverSpec("reviews", "order_reviews", ("review_id", "order_id"), _clean_reviews),
)
SPECS_BY_TABLE = {s.table: s for s in SILVER_SPECS}


def cleaned_rows(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Every Bronze row of a feed cleaned, before repeats collapse or rows are set aside.

    Lineage of the raw row rides along as underscore columns. A city is
    normalized into its own column first, so the correction rules that test
    it repeatedly read one value.
    """
    batch = "batch_id" if "batch_id" in bronze.columns else "CAST(NULL AS STRING)"
    lineage = ["received_at AS _received_at", "source_file AS _source_file", f"{batch} AS _bronze_batch"]
    src = bronze
    if spec.feed in CITY_INPUT:
        src = bronze.selectExpr("*", f"{X.normalize_city(CITY_INPUT[spec.feed])} AS _city")
    return src.selectExpr(*spec.clean(), *lineage)


def collapse_repeats(cleaned: DataFrame) -> DataFrame:
    """One row per distinct cleaned content, keeping the earliest raw lineage (time, then file)."""
    data = [c for c in cleaned.columns if c not in LINEAGE]
    first = F.min(F.struct("_received_at", "_source_file", "_bronze_batch")).alias("_first")
    return cleaned.groupBy(*data).agg(first).selectExpr(*[f"`{c}`" for c in data], "_first.*")


def _any_null_sql(cols: tuple[str, ...]) -> str:
    return " OR ".join(f"`{c}` IS NULL" for c in cols) if cols else "false"


@dataclass
class SilverTable:
    table: str
    checked: DataFrame  # data columns + lineage + reason, which is NULL in kept rows

    @property
    def kept(self) -> DataFrame:
        return self.checked.where("_reason IS NULL").drop("_reason")

    @property
    def quarantined(self) -> DataFrame:
        return self.checked.where("_reason IS NOT NULL")

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.checked.columns if c not in LINEAGE and c != "_reason"]


def validate(cleaned: DataFrame, spec: SilverSpec, parents: dict[str, DataFrame]) -> SilverTable:
    """Collapse exact repeats and give each row that must be set aside the first reason that applies.

    Rows are shuffled once, by the first key column: repeats, conflicts (a window on the key) and a reference by that
    column all find their rows together. NULL-key rows are split off before, so a flood of them never lands in one
    task. References are left joins against the parents' distinct keys.
    """
    null_key = _any_null_sql(spec.keys)
    keys = ", ".join(f"`{k}`" for k in spec.keys)
    together = cleaned.where(f"NOT ({null_key})").repartition(spec.keys[0])
    keyed = collapse_repeats(together).selectExpr("*", f"count(1) OVER (PARTITION BY {keys}) > 1 AS _conflict")
    missing = []
    for i, ref in enumerate(spec.references):
        # Parent keys are unique Silver keys, so the lookup needs no de-duplication.
        parent = parents[ref.parent].selectExpr(f"`{ref.parent_column}` AS _p{i}", f"true AS _h{i}")
        keyed = keyed.join(parent, keyed[ref.column] == parent[f"_p{i}"], "left")
        missing.append(f"(`{ref.column}` IS NOT NULL AND _h{i} IS NULL)")
    reason = (
        f"CASE WHEN {_any_null_sql(spec.required)} THEN 'null_required' "
        "WHEN _conflict THEN 'conflicting_key' "
        f"WHEN {' OR '.join(missing) if missing else 'false'} THEN 'missing_reference' END AS _reason"
    )
    data = [f"`{c}`" for c in cleaned.columns]
    nulls = collapse_repeats(cleaned.where(null_key)).selectExpr(*data, "'null_key' AS _reason")
    return SilverTable(spec.table, keyed.selectExpr(*data, reason).unionByName(nulls))


def _geo_rows(bronze: DataFrame) -> DataFrame:
    return bronze.selectExpr(
        "geolocation_zip_code_prefix",
        "try_cast(trim(geolocation_lat) AS DECIMAL(24,14)) AS lat",
        "try_cast(trim(geolocation_lng) AS DECIMAL(24,14)) AS lng",
        f"{X.normalize_geo_city('geolocation_city')} AS _city",
        "upper(trim(geolocation_state)) AS state",
    ).selectExpr("geolocation_zip_code_prefix", "lat", "lng", f"{X.correct_city('_city')} AS city", "state")


def _mean5(c: str) -> str:
    return f"CAST(round(sum({c}) / CAST(count({c}) AS DECIMAL(20,0)), 5) AS DECIMAL(18,10))"


def clean_geolocation(bronze: DataFrame) -> DataFrame:
    """One row per zip text (NULL zip is one group): mean coordinates and one corrected city and state.

    Means include repeated points and ignore unreadable coordinates; they are
    exact decimal means rounded to 5 places. The chosen city is the smallest
    corrected city (NULL first), ties broken by the smallest state. One
    aggregation with map-side partial aggregates, so a zip holding a large
    share of the points costs one pre-aggregated row per task.
    """
    agg = _geo_rows(bronze).groupBy("geolocation_zip_code_prefix").agg(
        F.expr(_mean5("lat")).alias("geolocation_lat"),
        F.expr(_mean5("lng")).alias("geolocation_lng"),
        F.expr("min(struct(city, state))").alias("_pick"),
    )
    return agg.selectExpr(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "_pick.city AS geolocation_city", "_pick.state AS geolocation_state",
    )


def geolocation_variants(bronze: DataFrame) -> DataFrame:
    """Every distinct (zip, corrected city, state) with the zip's mean coordinates."""
    rows = _geo_rows(bronze).selectExpr(
        "geolocation_zip_code_prefix", "city AS geolocation_city", "state AS geolocation_state"
    ).distinct()
    means = clean_geolocation(bronze).selectExpr(
        "geolocation_zip_code_prefix AS _zip", "geolocation_lat", "geolocation_lng"
    )
    return rows.join(means, rows["geolocation_zip_code_prefix"].eqNullSafe(means["_zip"]), "left").select(
        "geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "geolocation_lat", "geolocation_lng"
    )


@dataclass
class Silver:
    tables: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_silver(bronze: dict[str, DataFrame], only: set[str] | None = None, on_table=None) -> Silver:
    """All Silver tables (or those in ``only`` and their parents) from Bronze DataFrames.

    ``on_table(name, df)`` may materialize a table and return the DataFrame
    that children should read (a checkpoint or a stored table).
    """
    needed = set(only) if only else {s.table for s in SILVER_SPECS}
    changed = True
    while changed:
        changed = False
        for s in SILVER_SPECS:
            if s.table in needed:
                for r in s.references:
                    if r.parent not in needed:
                        needed.add(r.parent)
                        changed = True
    tables: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}
    for spec in SILVER_SPECS:
        if spec.table not in needed:
            continue
        b = bronze[spec.feed]
        if spec.table == "geolocation":
            geo = clean_geolocation(b)
            tables["geolocation"] = on_table("geolocation", geo) if on_table else geo
            continue
        st = validate(cleaned_rows(b, spec), spec, tables)
        tables[spec.table] = on_table(spec.table, st.kept) if on_table else st.kept
        quarantine[spec.table] = st.quarantined
    return Silver(tables, quarantine)


def data_only(df: DataFrame) -> DataFrame:
    """Drop lineage and bookkeeping columns."""
    return df.drop(*[c for c in df.columns if c in LINEAGE or c == "_reason"])


def _duck_whole(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({x}) AS DECIMAL(38,2))) AS INTEGER) END")


def _duck_time(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN TRY_CAST(trim({x}) AS TIMESTAMP) END")


def _duck_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END"


def _duck_silver(
    feed: str, keys: list[str], cleaned: list[str], clean_keys: list[str] | None = None, required: tuple = (),
    refs: tuple = (),
) -> str:
    """DuckDB text: first-arrival Bronze rows of a feed, cleaned, repeats collapsed, conflicts set aside."""
    clean_keys = clean_keys or keys
    cols = ", ".join(cleaned)
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    any_null = " OR ".join(f"b.{k} IS NULL" for k in keys)
    on = " AND ".join(f"b.{k} = firsts.{k}" for k in keys)
    clean_not_null = " AND ".join(f"{k} IS NOT NULL" for k in clean_keys)
    return f"""
WITH b AS (SELECT *, CAST(received_at AS DATE) AS run_date FROM {feed}),
firsts AS (SELECT {key_list}, min(run_date) AS first_run FROM b WHERE {not_null} GROUP BY ALL),
bronze AS (SELECT b.* FROM b LEFT JOIN firsts ON {on} WHERE {any_null} OR b.run_date = firsts.first_run),
c AS (SELECT DISTINCT {cols} FROM bronze),
counted AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(clean_keys)}) AS n FROM c WHERE {clean_not_null})
SELECT * EXCLUDE (n) FROM counted WHERE n = 1{"".join(f" AND {r} IS NOT NULL" for r in required)}
{"".join(f" AND ({c} IS NULL OR {c} IN (SELECT {pc} FROM ({psql})))" for c, psql, pc in refs)}
"""


# Reference SQL (DuckDB dialect, raw feed tables as views) for Silver tables without references.
CLEAN_CATEGORY_TRANSLATION_SQL = _duck_silver(
    "category_names",
    ["product_category_name"],
    [
        "trim(replace(product_category_name, '_', ' ')) AS product_category_name",
        "trim(replace(product_category_name_english, '_', ' ')) AS product_category_name_english",
    ],
)

CLEAN_PRODUCTS_SQL = _duck_silver(
    "catalog_products",
    ["product_id"],
    ["product_id", "trim(replace(product_category_name, '_', ' ')) AS product_category_name"]
    + [f"{_duck_whole(m)} AS {m}" for m in MEASURES],
)

CLEAN_LEADS_SQL = _duck_silver(
    "mql_leads",
    ["mql_id"],
    [
        "mql_id",
        f"CAST(CAST({_duck_time('first_contact_date')} AS DATE) AS TIMESTAMP) AS first_contact_date",
        "landing_page_id",
        "trim(replace(origin, '_', ' ')) AS origin",
    ],
)

CLEAN_REVIEWS_SQL = _duck_silver(
    "order_reviews",
    ["review_id", "order_id"],
    [
        "review_id",
        "order_id",
        f"{_duck_int('review_score')} AS review_score",
        "review_comment_title",
        "review_comment_message",
        f"CAST(CAST({_duck_time('review_creation_date')} AS DATE) AS TIMESTAMP) AS review_creation_date",
        f"{_duck_time('review_answer_timestamp')} AS review_answer_timestamp",
    ],
)


def _duck_city(raw: str) -> str:
    return X.duck_city_sql(f"({X.duck_normalized_city(raw)})")


CLEAN_SELLERS_SQL = _duck_silver(
    "merchants",
    ["seller_id"],
    ["trim(seller_id) AS seller_id", "seller_zip_code_prefix", f"{_duck_city('seller_city')} AS seller_city",
     "upper(trim(seller_state)) AS seller_state"],
    clean_keys=["seller_id"],
)

CLEAN_CUSTOMERS_SQL = _duck_silver(
    "shoppers",
    ["customer_id"],
    ["customer_id", "customer_unique_id", "customer_zip_code_prefix", f"{_duck_city('customer_city')} AS customer_city",
     "upper(trim(customer_state)) AS customer_state"],
    required=("customer_unique_id",),
)

CLEAN_ORDERS_SQL = _duck_silver(
    "shop_orders",
    ["order_id"],
    ["order_id", "customer_id", "trim(order_status) AS order_status"]
    + [f"{_duck_time(t)} AS {t}" for t in ORDER_TIMES],
    required=("customer_id",),
    refs=(("customer_id", CLEAN_CUSTOMERS_SQL, "customer_id"),),
)

CLEAN_PAYMENTS_SQL = _duck_silver(
    "order_payments",
    ["order_id", "payment_sequential"],
    [
        "order_id",
        f"{_duck_int('payment_sequential')} AS payment_sequential",
        "trim(replace(payment_type, '_', ' ')) AS payment_type",
        f"{_duck_int('payment_installments')} AS payment_installments",
        "CASE WHEN regexp_full_match(trim(payment_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        "THEN TRY_CAST(trim(payment_value) AS DECIMAL(12,2)) END AS payment_value",
    ],
    clean_keys=["order_id", "payment_sequential"],
    refs=(("order_id", CLEAN_ORDERS_SQL, "order_id"),),
)

CLEAN_ORDER_ITEMS_SQL = _duck_silver(
    "order_lines",
    ["order_id", "order_item_id"],
    [
        "trim(order_id) AS order_id",
        f"{_duck_int('order_item_id')} AS order_item_number",
        "trim(product_id) AS product_id",
        "trim(seller_id) AS seller_id",
        f"{_duck_time('shipping_limit_date')} AS shipping_limit_date",
        "CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        "THEN TRY_CAST(trim(price) AS DECIMAL(12,2)) END AS price",
        "CASE WHEN regexp_full_match(trim(freight_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        "THEN TRY_CAST(trim(freight_value) AS DECIMAL(12,2)) END AS freight_value",
    ],
    clean_keys=["order_id", "order_item_number"],
    required=("product_id", "seller_id"),
    refs=(
        ("order_id", CLEAN_ORDERS_SQL, "order_id"),
        ("product_id", CLEAN_PRODUCTS_SQL, "product_id"),
        ("seller_id", CLEAN_SELLERS_SQL, "seller_id"),
    ),
)


def _duck_flag(x: str) -> str:
    t = f"lower(trim({x}))"
    return (f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false "
            f"WHEN regexp_full_match({t}, '[+-]?0+') THEN false WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN true END")


CLEAN_CLOSED_DEALS_SQL = _duck_silver(
    "won_deals",
    ["mql_id"],
    [
        "mql_id", "seller_id", "sdr_id", "sr_id", f"{_duck_time('won_date')} AS won_date",
        "trim(replace(business_segment, '_', ' ')) AS business_segment",
        "trim(replace(lead_type, '_', ' ')) AS lead_type",
        "CASE WHEN trim(lead_behaviour_profile) = '' OR lower(trim(lead_behaviour_profile)) = 'invalid' THEN NULL "
        "ELSE trim(lead_behaviour_profile) END AS lead_behaviour_profile",
        f"{_duck_flag('has_company')} AS has_company",
        f"{_duck_flag('has_gtin')} AS has_gtin",
        "CASE WHEN lower(trim(average_stock)) = 'unknown' THEN NULL ELSE trim(average_stock) END AS average_stock",
        "trim(business_type) AS business_type",
        f"{_duck_whole('declared_product_catalog_size')} AS declared_product_catalog_size",
        f"{_duck_whole('declared_monthly_revenue')} AS declared_monthly_revenue",
    ],
    required=("seller_id",),
)
