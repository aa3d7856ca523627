"""Data-quality reports over cleaned rows: duplicate keys, orphans, missing values, domains, quarantine.

Each check is a filter plus an aggregate over the cleaned data, run as one
distributed job per report; only the violating values come out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.sql import in_list
from vitrine.plans.silver import LINEAGE, SILVER_SPECS, SPECS_BY_TABLE, Silver, cleaned_rows, collapse_repeats
from vitrine.sources.feeds import FEEDS

REQUIRED_CHECKS = {
    "customers": ("customer_unique_id",),
    "closed_deals": ("seller_id",),
    "order_items": ("product_id", "seller_id"),
    "orders": ("customer_id",),
}


def _keyed_specs():
    return [s for s in SILVER_SPECS if s.table != "geolocation"]


def _key_text(keys) -> F.Column:
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def duplicate_keys_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """Silver key values held by two or more cleaned rows, with how many of those rows differ."""
    parts = []
    for spec in _keyed_specs():
        c = cleaned_rows(bronze[spec.feed], spec).drop(*LINEAGE)
        c = c.where(" AND ".join(f"`{k}` IS NOT NULL" for k in spec.keys))
        per_content = c.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_content.groupBy(*spec.keys).agg(
            F.sum("n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
        )
        parts.append(
            per_key.where(F.col("row_count") >= 2).select(
                F.lit(spec.table).alias("table_name"), _key_text(spec.keys).alias("key_value"), "row_count",
                "distinct_rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _collapsed(bronze, table):
    spec = SPECS_BY_TABLE[table]
    return collapse_repeats(cleaned_rows(bronze[spec.feed], spec))


def orphan_references(bronze: dict[str, DataFrame], silver: Silver) -> DataFrame:
    """Foreign-key values of cleaned child rows with no parent row in Silver."""
    parts = []
    for spec in _keyed_specs():
        if not spec.references:
            continue
        child = _collapsed(bronze, spec.table)
        for ref in spec.references:
            parent = silver[ref.parent].select(F.col(ref.parent_column).alias("_p"))
            # Counted first: one row for each value, not for each child, meets the parents.
            vals = child.where(F.col(ref.column).isNotNull()).groupBy(F.col(ref.column).alias("missing_value")).agg(
                F.count(F.lit(1)).cast("long").alias("child_rows"))
            orphans = vals.join(parent, vals["missing_value"] == parent["_p"], "left_anti")
            parts.append(orphans.select(F.lit(f"{spec.table}.{ref.column}").alias("relation"), "missing_value", "child_rows"))
    return reduce(DataFrame.unionByName, parts)


def missing_required(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per table and checked column, cleaned rows whose value is NULL after typing."""
    parts = []
    for spec in _keyed_specs():
        cols = list(spec.keys) + [c for c in REQUIRED_CHECKS.get(spec.table, ()) if c not in spec.keys]
        c = _collapsed(bronze, spec.table)
        agg = c.agg(*[F.count(F.when(F.col(x).isNull(), 1)).cast("long").alias(x) for x in cols])
        stacked = agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(x).alias("column_name"), F.col(x).alias("null_rows")) for x in cols])
            ).alias("s")
        ).select(F.lit(spec.table).alias("table_name"), "s.column_name", "s.null_rows")
        parts.append(stacked.where(F.col("null_rows") > 0))
    return reduce(DataFrame.unionByName, parts)


ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
PAYMENT_TYPES = ("credit card", "boleto", "voucher", "debit card", "not defined")

# (table, column, SQL condition a non-NULL value ``v`` must meet)
DOMAIN_RULES = (
    ("orders", "order_status", f"lower(v) IN {in_list(ORDER_STATUSES)}"),
    ("payments", "payment_type", f"lower(v) IN {in_list(PAYMENT_TYPES)}"),
    ("reviews", "review_score", "CAST(v AS INT) BETWEEN 1 AND 5"),
    ("customers", "customer_state", "v RLIKE '^[A-Z]{2}$'"),
    ("sellers", "seller_state", "v RLIKE '^[A-Z]{2}$'"),
    ("customers", "customer_zip_code_prefix", "v RLIKE '^[0-9]{5}$'"),
    ("sellers", "seller_zip_code_prefix", "v RLIKE '^[0-9]{5}$'"),
)


def domain_violations(silver: Silver) -> DataFrame:
    """Silver values outside their allowed set or shape, with row counts; NULL is allowed."""
    parts = []
    for table, column, ok in DOMAIN_RULES:
        v = silver[table].select(F.col(column).cast("string").alias("v")).where(F.col("v").isNotNull())
        bad = v.where(f"NOT ({ok})").groupBy("v").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        parts.append(
            bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                       F.col("v").alias("bad_value"), "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_by_reason(silver: Silver) -> DataFrame:
    """Rows set aside by the Silver rebuild, per table and reason."""
    parts = [
        q.groupBy("_reason").agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("_reason").alias("reason"), "row_count"
        )
        for t, q in silver.quarantine.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Declared widths of the raw text columns that differ from 50 characters; None means that any length is allowed.
DECLARED_WIDTHS = {
    **dict.fromkeys((
        "customer_state", "seller_state", "geolocation_state", "review_score", "has_company", "has_gtin", "order_item_id",
        "payment_sequential", "payment_installments", "product_name_length", "product_description_length", "product_photos_qty",
    ), 10),
    **dict.fromkeys((
        "customer_zip_code_prefix", "seller_zip_code_prefix", "geolocation_zip_code_prefix", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ), 20),
    **dict.fromkeys((
        "customer_city", "seller_city", "geolocation_city", "business_segment", "lead_type", "lead_behaviour_profile",
        "product_category_name",
    ), 100),
    "review_comment_title": None,
    "review_comment_message": None,
}


def declared_width_check(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw text column: its declared width, greatest length and rows beyond the width, one pass per feed.

    Length counts UTF-16 units of the untrimmed value, as the warehouse's text types do.
    """
    parts = []
    for name, df in raw.items():
        widths = {c: DECLARED_WIDTHS.get(c, 50) for c in FEEDS[name].columns}
        widths = {c: w for c, w in widths.items() if w and name != "category_names"}
        if not widths:
            continue
        units = df.select(*[(F.octet_length(F.encode(F.col(c), "UTF-16BE")) / 2).cast("int").alias(c) for c in widths])
        row = units.agg(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("declared_width"), F.max(c).alias("longest"),
                     F.count(F.when(F.col(c) > w, 1)).alias("too_long_rows")).alias(c)
            for c, w in widths.items()
        ])
        parts.append(row.select(F.lit(name).alias("table_name"), F.inline(F.array(*widths))))
    return reduce(DataFrame.unionByName, parts)
