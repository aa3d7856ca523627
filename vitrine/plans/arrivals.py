"""What the order of arrival does to the warehouse: addresses over time, lines that wait for their parents, recalled days."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import coerce as C
from vitrine.operators.relational import compare_states
from vitrine.plans import jobs as J
from vitrine.plans.silver import LINEAGE, SILVER_SPECS, SPECS_BY_TABLE, SilverSpec, cleaned_rows
from vitrine.sources.store import TableStore


def address_versions(merchants: DataFrame) -> DataFrame:
    """Each seller's addresses over time, from all raw merchant rows: a new city or state opens the next version.

    A version holds from its first row's arrival (``valid_from``) until the next version's (``valid_to``, excluded;
    NULL if open). Of rows that arrive together, the smallest by state, city and zip counts, NULL first.
    """
    rows = cleaned_rows(merchants, SPECS_BY_TABLE["sellers"]).where("seller_id IS NOT NULL")
    address = F.min(F.struct("seller_state", "seller_city", "seller_zip_code_prefix")).alias("_address")
    seller = Window.partitionBy("seller_id").orderBy("valid_from")
    place = F.struct(F.coalesce("_address.seller_city", F.lit("")), F.coalesce("_address.seller_state", F.lit("")))
    return (
        rows.groupBy("seller_id", F.col("_received_at").alias("valid_from")).agg(address)
        .withColumn("_before", F.lag(place).over(seller))
        .where(F.col("_before").isNull() | (F.col("_before") != place))
        .select(
            "seller_id", F.row_number().over(seller).alias("version"), "_address.seller_city", "_address.seller_state",
            "valid_from", F.lead("valid_from").over(seller).alias("valid_to"),
        )
    )


def seller_sales_by_address(merchants: DataFrame, silver) -> DataFrame:
    """Items, revenue and freight of each seller address, credited by the time of purchase.

    The first address also covers everything before it. Each item falls into exactly one version, so the join on
    the validity interval adds no rows.
    """
    versions = address_versions(merchants)
    orders = silver["orders"].where(C.revenue_eligible(F.col("order_status"))).select(
        "order_id", F.col("order_purchase_timestamp").alias("_bought"))
    spans = versions.select(
        "seller_id", "version", F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"), F.col("valid_to").alias("_to"))
    sold = (
        silver["order_items"].select("order_id", "seller_id", "price", "freight_value")
        .join(orders.where("_bought IS NOT NULL"), "order_id")
        .join(spans, "seller_id")
        .where("(_from IS NULL OR _bought >= _from) AND (_to IS NULL OR _bought < _to)")
        .groupBy("seller_id", "version")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    )
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    return versions.join(sold, ["seller_id", "version"], "left").select(
        *versions.columns, F.coalesce("items", F.lit(0)).cast("long").alias("items"), money("revenue"), money("freight"))


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def presence(bronze: dict[str, DataFrame], spec: SilverSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """When each row would stand in its Silver table if that were rebuilt monthly, without rebuilding it.

    Rows have the table's columns and three kinds of bounds, all first days of months: ``_from`` to ``_until``
    (excluded) is the time when only its parents could keep the row out: it has arrived and no second, different
    row has taken its key yet. ``_in`` to ``_out`` (excluded) is the time when each parent is there as well.
    ``_parents`` gives each parent's own bounds. ``parents`` holds the presence of the tables that this one refers to.
    """
    cleaned = cleaned_rows(bronze[spec.feed], spec)
    data = [c for c in cleaned.columns if c not in LINEAGE]
    seen = cleaned.where(" AND ".join(f"`{k}` IS NOT NULL" for k in spec.keys)).groupBy(*data).agg(F.min(_month("_received_at")).alias("_from"))
    key = Window.partitionBy(*spec.keys).orderBy("_from")
    rows = (
        seen.select("*", F.row_number().over(key).alias("_n"), F.lead("_from").over(key).alias("_until"))
        .where("_n = 1 AND (_until IS NULL OR _from < _until)").drop("_n")
    )
    for c in spec.required:
        rows = rows.where(F.col(c).isNotNull())
    bounds = []
    for i, ref in enumerate(spec.references):
        parent = parents[ref.parent].where("_in IS NOT NULL").select(
            F.col(ref.parent_column).alias("_key"), F.struct("_in", "_out").alias(f"_p{i}"))
        rows = rows.join(parent, F.col(ref.column) == F.col("_key"), "left").drop("_key")
        bounds.append(F.col(f"_p{i}"))
    starts = [F.col("_from"), *[b["_in"] for b in bounds]]
    all_there = reduce(lambda a, b: a & b, [s.isNotNull() for s in starts])
    begin = F.greatest(*starts) if bounds else F.col("_from")
    end = F.least(F.col("_until"), *[b["_out"] for b in bounds]) if bounds else F.col("_until")
    there = all_there & (end.isNull() | (begin < end))
    return rows.select(
        *data, "_from", "_until", F.when(there, begin).alias("_in"), F.when(there, end).alias("_out"),
        F.array(*bounds).alias("_parents") if bounds else F.lit(None).alias("_parents"))


def early_order_lines(bronze: dict[str, DataFrame]) -> DataFrame:
    """Order lines that a monthly Silver load held back because a parent was missing, and the load that let them in.

    ``bronze`` needs the run history of lines, orders, shoppers, products and merchants. A parent can also leave, when a
    second, different row takes its key; lines that were in before are then held from that month on.
    """
    found: dict[str, DataFrame] = {}
    for table in ("customers", "products", "sellers", "orders", "order_items"):
        found[table] = presence(bronze, SPECS_BY_TABLE[table], found)
    names = [ref.parent.removesuffix("s") for ref in SPECS_BY_TABLE["order_items"].references]
    waits = F.col("_in").isNull() | (F.col("_from") < F.col("_in"))
    leaves = F.col("_out").isNotNull() & (F.col("_until").isNull() | (F.col("_out") < F.col("_until")))
    held = F.when(waits, F.col("_from")).when(leaves, F.col("_out"))
    lines = found["order_items"].withColumn("held_month", held).where("held_month IS NOT NULL")

    def lacks(i: int) -> Column:
        there = F.col("_parents")[i]
        inside = (there["_in"] <= F.col("held_month")) & (there["_out"].isNull() | (F.col("held_month") < there["_out"]))
        return F.when(~F.coalesce(inside, F.lit(False)), names[i])

    return lines.select(
        "order_id", "order_item_number", "held_month",
        F.concat_ws("+", *[lacks(i) for i in range(len(names))]).alias("missing_parents"),
        F.when(F.col("_in") > F.col("held_month"), F.col("_in")).alias("loaded_month"),
    ).withColumn("months_held", F.months_between("loaded_month", "held_month").cast("int"))


def busiest_day(lines: DataFrame) -> dt.date | None:
    """The day on which most order lines arrived, the earliest of equals."""
    days = lines.groupBy(F.to_date("received_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    top = days.orderBy(F.desc("n"), "day").first()
    return top and top["day"]


def withdraw_delivery_day(
    spark: SparkSession, raw: dict[str, DataFrame], store: TableStore, day: dt.date, clock: dt.datetime,
) -> DataFrame:
    """Recall the files of ``day`` from a stored warehouse, rebuild Silver and count what changed in each table."""
    before = J.read_silver(store)
    J.withdraw_day(spark, raw, store, day)
    J.silver_rebuild(spark, store, f"withdraw-{day:%Y%m%d}", clock)
    after = J.read_silver(store)
    added = ("batch_id", "load_date_timestamp", *LINEAGE)
    parts = []
    for spec in SILVER_SPECS:
        change = compare_states(before[spec.table].drop(*added), after[spec.table].drop(*added), list(spec.keys))
        count = lambda *kinds: F.count(F.when(F.col("change").isin(*kinds), 1)).cast("long")
        parts.append(change.agg(
            count("removed", "changed", "same").alias("rows_before"), count("removed").alias("rows_removed"),
            count("added").alias("rows_added"), count("changed").alias("rows_changed"),
            count("added", "changed", "same").alias("rows_after"),
        ).select(F.lit(spec.table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
