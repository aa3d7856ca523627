"""Feed specifications and readers for the eleven raw feeds.

Each feed is declared once: its columns in file order, its Bronze append key
and the Silver table it becomes. Readers bind fields by position to an
all-string schema, so a renamed header never silently shifts a column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    silver_table: str
    null_key_is_empty: bool = False
    quoted: bool = False  # its CSV files quote fields that hold commas, quotes or line breaks

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.columns])


FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed(
            "shoppers",
            ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
            ("customer_id",),
            "customers",
        ),
        Feed(
            "catalog_products",
            (
                "product_id", "product_category_name", "product_name_length", "product_description_length",
                "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
                "product_width_cm",
            ),
            ("product_id",),
            "products",
        ),
        Feed(
            "merchants",
            ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
            ("seller_id",),
            "sellers",
            quoted=True,
        ),
        Feed(
            "category_names",
            ("product_category_name", "product_category_name_english"),
            ("product_category_name",),
            "category_translation",
        ),
        Feed(
            "geo_points",
            (
                "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
                "geolocation_state",
            ),
            ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
            "geolocation",
            null_key_is_empty=True,
        ),
        Feed(
            "mql_leads",
            ("mql_id", "first_contact_date", "landing_page_id", "origin"),
            ("mql_id",),
            "leads",
        ),
        Feed(
            "won_deals",
            (
                "mql_id", "seller_id", "sdr_id", "sr_id", "won_date", "business_segment", "lead_type",
                "lead_behaviour_profile", "has_company", "has_gtin", "average_stock", "business_type",
                "declared_product_catalog_size", "declared_monthly_revenue",
            ),
            ("mql_id",),
            "closed_deals",
            quoted=True,
        ),
        Feed(
            "shop_orders",
            (
                "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date",
                "order_estimated_delivery_date",
            ),
            ("order_id",),
            "orders",
        ),
        Feed(
            "order_lines",
            ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
            ("order_id", "order_item_id"),
            "order_items",
        ),
        Feed(
            "order_payments",
            ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
            ("order_id", "payment_sequential"),
            "payments",
        ),
        Feed(
            "order_reviews",
            (
                "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                "review_creation_date", "review_answer_timestamp",
            ),
            ("review_id", "order_id"),
            "reviews",
            quoted=True,
        ),
    ]
}

# Lineage columns every raw row carries: the delivery file and its arrival time.
LINEAGE_COLUMNS = ("source_file", "received_at")


def bind_by_position(df: DataFrame, feed: Feed) -> DataFrame:
    """Rename the first len(feed.columns) fields to the declared names, as strings.

    Lineage columns are kept by name when present.
    """
    data_cols = [c for c in df.columns if c not in LINEAGE_COLUMNS]
    if len(data_cols) < len(feed.columns):
        raise ValueError(f"{feed.name}: expected {len(feed.columns)} fields, found {len(data_cols)}")
    cols = [F.col(f"`{src}`").cast("string").alias(dst) for src, dst in zip(data_cols, feed.columns)]
    cols += [F.col(c) for c in LINEAGE_COLUMNS if c in df.columns]
    return df.select(*cols)


def read_feed_table(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed delivered as a Parquet table of string fields plus lineage."""
    return bind_by_position(spark.read.parquet(path), feed)


# Column that holds a malformed line whole; it is NULL in well-formed rows.
MALFORMED = "_corrupt_record"


def _csv_reader(spark: SparkSession, schema: T.StructType, quoted: bool):
    """Spark's CSV reader for one feed: only LF ends a line, and a wrong number of fields makes it malformed.

    Column pruning is off, as the reader would otherwise not notice missing or surplus fields.
    """
    reader = (
        spark.read.schema(T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType())])).option("header", True)
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED).option("columnPruning", False)
        .option("lineSep", "\n")
    )
    if quoted:
        return reader.option("quote", '"').option("escape", '"').option("multiLine", True)
    return reader.option("quote", "")


def read_deliveries(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """All CSV delivery files of a feed, with their lineage and with malformed lines kept whole in ``_corrupt_record``.

    Files lie in ``folder``/<feed>/received_at=<time>/source_file=<name>/, so a filter on the arrival time opens
    only the files of that time.
    """
    lineage = [T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampNTZType())]
    return _csv_reader(spark, T.StructType([*feed.schema.fields, *lineage]), feed.quoted).csv(f"{folder}/{feed.name}")


def read_feed_csv(spark: SparkSession, path: str, feed: Feed, quoted: bool, received_at=None) -> DataFrame:
    """Read CSV delivery files of one feed with its declared all-string schema.

    ``quoted`` honours double quotes (embedded commas, doubled quotes and line
    breaks); otherwise quotes are plain characters, so a quoted comma splits a
    field and shifts the rest (Spark drops surplus tokens). Such lines also land
    whole in ``_corrupt_record``. The source
    file name comes from the file metadata, and ``received_at`` is stamped
    from the argument when the files do not carry it.
    """
    df = _csv_reader(spark, feed.schema, quoted).csv(path)
    df = df.withColumn("source_file", F.col("_metadata.file_path"))
    if received_at is not None:
        df = df.withColumn("received_at", F.lit(received_at).cast("timestamp_ntz"))
    return df


def read_raw_feeds(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    """All eleven feeds from ``feed_dir``/<feed>.parquet, bound by position."""
    return {name: read_feed_table(spark, f"{feed_dir}/{name}.parquet", feed) for name, feed in FEEDS.items()}


def key_is_null(feed: Feed):
    """True when any part of the feed's Bronze key is NULL (never for empty-as-NULL keys)."""
    if feed.null_key_is_empty:
        return F.lit(False)
    cond = F.lit(False)
    for k in feed.keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_columns(feed: Feed) -> list:
    """Key expressions as compared in Bronze: exact text, NULL read as '' where the feed says so."""
    if feed.null_key_is_empty:
        return [F.coalesce(F.col(k), F.lit("")).alias(f"_k{i}") for i, k in enumerate(feed.keys)]
    return [F.col(k).alias(f"_k{i}") for i, k in enumerate(feed.keys)]
