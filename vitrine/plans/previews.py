"""Lookup views of the cleansing rules and draft display views of the feeds.

The lookups list each distinct raw value once with its cleaned reading, so a
data steward can review every rule outcome; the drafts show feeds the way an
analyst first inspects them (day-first dates, floating-point money).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.functions import text as X
from vitrine.functions.sql import lit
from vitrine.plans.silver import MEASURES


def _distinct_values(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


def canonical_city(raw: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw customer or seller city with its canonical form."""
    cities = _distinct_values(
        [
            raw["shoppers"].select(F.col("customer_city").alias("raw_city")),
            raw["merchants"].select(F.col("seller_city").alias("raw_city")),
        ]
    )
    return cities.selectExpr("raw_city", f"{X.normalize_city('raw_city')} AS _n").selectExpr(
        "raw_city", f"{X.correct_city('_n')} AS canonical_city"
    )


def coerce_whole_numbers(raw: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw product measure or declared deal size with its whole-number reading."""
    parts = [raw["catalog_products"].select(F.col(m).alias("raw_value")) for m in MEASURES]
    parts += [
        raw["won_deals"].select(F.col(c).alias("raw_value"))
        for c in ("declared_product_catalog_size", "declared_monthly_revenue")
    ]
    return _distinct_values(parts).selectExpr("raw_value", f"{C.read_whole_number_sql('raw_value')} AS whole_value")


def coerce_flags(raw: dict[str, DataFrame]) -> DataFrame:
    """Each distinct raw deal flag text with its nullable boolean reading."""
    parts = [raw["won_deals"].select(F.col(c).alias("raw_value")) for c in ("has_company", "has_gtin")]
    return _distinct_values(parts).selectExpr("raw_value", f"{C.read_flag_sql('raw_value')} AS flag")


def _day_first(x: str, with_time: bool) -> str:
    pattern = "dd/MM/yyyy HH:mm:ss" if with_time else "dd/MM/yyyy"
    return f"date_format({C.read_time_sql(x)}, '{pattern}')"


def _num(x: str, strict: bool) -> str:
    return f"CAST(trim({x}) AS DOUBLE)" if strict else f"try_cast(trim({x}) AS DOUBLE)"


def _int(x: str, strict: bool) -> str:
    return f"CAST(trim({x}) AS INT)" if strict else C.read_int_sql(x)


def display_views(bronze: dict[str, DataFrame], strict: bool = False) -> dict[str, DataFrame]:
    """Draft display views of the eight feeds that carry no city.

    Dates become day-first strings, money and sizes floating numbers, labels
    are humanized and placeholder profiles nulled. With ``strict=True`` the
    numeric conversions use plain casts, which fail the query on bad input
    (ANSI mode) instead of yielding NULL.
    """
    b = bronze
    return {
        "shop_orders": b["shop_orders"].selectExpr(
            "order_id", "customer_id", "trim(order_status) AS order_status",
            *[f"{_day_first(t, True)} AS {t}" for t in (
                "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date")],
            f"{_day_first('order_estimated_delivery_date', False)} AS order_estimated_delivery_date",
        ),
        "order_lines": b["order_lines"].selectExpr(
            "order_id", f"{_int('order_item_id', strict)} AS order_item_id", "product_id", "seller_id",
            f"{_day_first('shipping_limit_date', True)} AS shipping_limit_date",
            f"{_num('price', strict)} AS price", f"{_num('freight_value', strict)} AS freight_value",
        ),
        "order_payments": b["order_payments"].selectExpr(
            "order_id", f"{_int('payment_sequential', strict)} AS payment_sequential",
            f"{X.humanize_label('payment_type')} AS payment_type",
            f"{_int('payment_installments', strict)} AS payment_installments",
            f"{_num('payment_value', strict)} AS payment_value",
        ),
        "order_reviews": b["order_reviews"].selectExpr(
            "review_id", "order_id", f"{_int('review_score', strict)} AS review_score",
            "review_comment_title", "review_comment_message",
            f"{_day_first('review_creation_date', False)} AS review_creation_date",
            f"{_day_first('review_answer_timestamp', True)} AS review_answer_timestamp",
        ),
        "catalog_products": b["catalog_products"].selectExpr(
            "product_id", f"{X.humanize_label('product_category_name')} AS product_category_name",
            *[f"{_num(m, strict)} AS {m}" for m in MEASURES],
        ),
        "category_names": b["category_names"].selectExpr(
            f"{X.humanize_label('product_category_name')} AS product_category_name",
            f"{X.humanize_label('product_category_name_english')} AS product_category_name_english",
        ),
        "mql_leads": b["mql_leads"].selectExpr(
            "mql_id", f"{_day_first('first_contact_date', False)} AS first_contact_date", "landing_page_id",
            f"{X.humanize_label('origin')} AS origin",
        ),
        "won_deals": b["won_deals"].selectExpr(
            "mql_id", "seller_id", "sdr_id", "sr_id", f"{_day_first('won_date', True)} AS won_date",
            f"{X.humanize_label('business_segment')} AS business_segment",
            f"{X.humanize_label('lead_type')} AS lead_type",
            "CASE WHEN trim(lead_behaviour_profile) = '' OR lower(trim(lead_behaviour_profile)) = 'invalid' "
            "THEN NULL ELSE trim(lead_behaviour_profile) END AS lead_behaviour_profile",
            "has_company", "has_gtin", "trim(average_stock) AS average_stock", "business_type",
            f"{_num('declared_product_catalog_size', strict)} AS declared_product_catalog_size",
            f"{_num('declared_monthly_revenue', strict)} AS declared_monthly_revenue",
        ),
    }


def preview_display(bronze: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """All eight display views as one long table: feed, row number in the feed's first column order, field, text."""
    parts = []
    for feed, df in display_views(bronze, strict).items():
        cols = df.columns
        long = df.select(
            F.lit(feed).alias("feed"),
            F.col(cols[0]).cast("string").alias("row_id"),
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in cols[1:]])
            ).alias("kv"),
        )
        parts.append(long.select("feed", "row_id", "kv.field", "kv.value"))
    return reduce(DataFrame.unionByName, parts)


# Misspellings that only the geolocation draft corrects; the customer and seller drafts correct all other aliases.
GEO_DRAFT_ALIASES = (
    "bh", "rj", "maceiao", "linharesl", "mogidascruzes", "embuguacu", "saopaulo", "vila bela da santssima trindade",
    "bacaxa (saquarema)   distrito", "praia grande (fundao)   distrito", "vitorinos   alto rio doce",
)
# Values that a single draft treats in its own way.
DRAFT_EXTRAS = {
    "geo_points": {"sp": "sao paulo", "* cidade": "cidade"},
    "merchants": {"vendas@creditparts.com.br": "unknown", "04482255": "sao paulo"},
    "shoppers": {},
}
DRAFT_JUNK = ("bahia", "minas gerais", "santa catarina", "parana", "centro", "unknown")  # not in the geolocation draft


def draft_corrections(feed: str) -> dict[str, str]:
    """Normalized city values that the draft of ``feed`` replaces, each with its replacement."""
    geo = feed == "geo_points"
    fixed = {alias: city for aliases, city in reversed(X.CITY_ALIASES) for alias in aliases if (alias in GEO_DRAFT_ALIASES) == geo}
    return fixed | ({} if geo else dict.fromkeys(DRAFT_JUNK, "unknown")) | DRAFT_EXTRAS[feed]


def _draft_rule(x: str, feed: str) -> str:
    """Suffix rules exist in the geolocation draft only, which also leaves spaces as they are."""
    pairs = ", ".join(f"{lit(k)}, {lit(v)}" for k, v in draft_corrections(feed).items())
    if feed != "geo_points":
        return f"coalesce(element_at(map({pairs}), {x}), replace({x}, '  ', ' '))"
    parts = ["CASE"]
    for endings, replacements in X.APOSTROPHE_SUFFIX_RULES:
        fixed = x
        for find, repl in replacements:
            fixed = f"replace({fixed}, {lit(find)}, {lit(repl)})"
        parts.append("WHEN " + " OR ".join(f"endswith({x}, {lit(e)})" for e in endings) + f" THEN {fixed}")
    return " ".join([*parts, f"ELSE coalesce(element_at(map({pairs}), {x}), {x}) END"])


def preview_city_rules(bronze: dict[str, DataFrame]) -> DataFrame:
    """Draft per-feed city rules next to the rules the load applies, per distinct raw city."""
    sources = {
        "geo_points": ("geolocation_city", X.normalize_geo_city),
        "merchants": ("seller_city", X.normalize_city),
        "shoppers": ("customer_city", X.normalize_city),
    }
    parts = []
    for feed, (col, norm) in sources.items():
        cities = bronze[feed].select(F.col(col).alias("raw_city")).distinct()
        parts.append(
            cities.selectExpr(f"'{feed}' AS feed", "raw_city", f"{norm('raw_city')} AS _n").selectExpr(
                "feed", "raw_city", f"{_draft_rule('_n', feed)} AS draft_city", f"{X.correct_city('_n')} AS load_city"
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("differs", ~F.col("draft_city").eqNullSafe(F.col("load_city")))


# Reference SQL (DuckDB dialect, raw feed tables as views) for the two rule lookups.
COERCE_FLAGS_SQL = """
WITH v AS (SELECT has_company AS raw_value FROM won_deals UNION SELECT has_gtin FROM won_deals)
SELECT raw_value,
       CASE WHEN lower(trim(raw_value)) = 'true' THEN true
            WHEN lower(trim(raw_value)) = 'false' THEN false
            WHEN regexp_full_match(trim(raw_value), '[+-]?0+') THEN false
            WHEN regexp_full_match(trim(raw_value), '[+-]?[0-9]+') THEN true END AS flag
FROM v
"""

COERCE_WHOLE_NUMBERS_SQL = """
WITH v AS (
    SELECT product_name_length AS raw_value FROM catalog_products
    UNION SELECT product_description_length FROM catalog_products
    UNION SELECT product_photos_qty FROM catalog_products
    UNION SELECT product_weight_g FROM catalog_products
    UNION SELECT product_length_cm FROM catalog_products
    UNION SELECT product_height_cm FROM catalog_products
    UNION SELECT product_width_cm FROM catalog_products
    UNION SELECT declared_product_catalog_size FROM won_deals
    UNION SELECT declared_monthly_revenue FROM won_deals
)
SELECT raw_value,
       CASE WHEN regexp_full_match(trim(raw_value), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(trunc(TRY_CAST(trim(raw_value) AS DECIMAL(38,2))) AS INTEGER) END AS whole_value
FROM v
"""


# Reference SQL (DuckDB dialect, raw feed tables as views) for canonical_city, built from the same rule lists.
CANONICAL_CITY_SQL = f"""
WITH c AS (SELECT customer_city AS raw_city FROM shoppers UNION SELECT seller_city FROM merchants),
n AS (
    SELECT raw_city,
           {X.duck_normalized_city("raw_city")} AS n
    FROM c
)
SELECT raw_city, {X.duck_city_sql()} AS canonical_city FROM n
"""
