"""Merkle manifest: a digest for each row of a dataset, one root for all of it, and a proof that ties them together.

Rows are leaves. The leaves of a group, in order, are hashed in runs of 16 until one digest is left, its subroot; the
subroots, ordered by group, are hashed likewise into the root. With its siblings on that way a row can be checked
against the root alone. A level is kept as concatenated hexadecimal digests: blocks of 256 aligned nodes hold one string
per level, in which fixed-width substrings give the parents and what flanks a digest gives its siblings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.common import shuffle_partitions, stored

_RUN = 16
_BLOCK = _RUN * _RUN
_HEX = 64
_SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length before it so that no two rows are written alike; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` and its siblings lead to: the stored root exactly if the row is unchanged."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings, from the leaf's run up to the root's."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _ranked(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``_rank`` (from 0) and ``_total`` within ``_group``; also return the size of the largest group.

    Rows are dealt by ranges of group and order, so a group of any size spreads over many tasks.
    """
    parts = shuffle_partitions(df.sparkSession)
    dealt = stored(
        df.repartitionByRange(parts, "_group", *order).sortWithinPartitions("_group", *order)
        .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
    )
    group = Window.partitionBy("_group")  # one row for each task that holds a piece of the group
    pieces = stored(
        dealt.groupBy("_group", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumns({"_total": F.sum("_rows").over(group),
                      "_end": F.sum("_rows").over(group.orderBy("_part"))})
    )
    ranked = dealt.join(pieces, ["_group", "_part"]).withColumn(
        "_rank", F.col("_end") - F.col("_rows") + F.col("_at") - F.col("_first"))
    return ranked.drop("_part", "_at", "_first", "_rows", "_end"), pieces.agg(F.max("_total")).first()[0] or 0


def _parents(level: Column, nodes: Column) -> Column:
    """The next level: a digest for each run of the level's ``nodes`` digests."""
    runs = F.sequence(F.lit(0), F.ceil(nodes / _RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * _RUN * _HEX + 1, F.lit(_RUN * _HEX)), 256)), "")


def _flanks(level: Column, place: Column) -> Column:
    """What stands before and after the digest at ``place`` in its run."""
    inside = F.pmod(place, F.lit(_RUN)).cast("int")
    return F.struct(
        F.substring(level, (place - inside) * _HEX + 1, inside * _HEX).alias("left"),
        F.substring(level, (place + 1) * _HEX + 1, (_RUN - 1 - inside) * _HEX).alias("right"),
    )


def _climb(nodes: DataFrame, largest: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give every node its ``_siblings`` up to the root.

    ``nodes`` has ``_group``, ``_rank``, ``_total``, ``_node`` and ``_row``, a struct that is handed back. Each round
    turns 256 nodes into one, until one is left in each group; ``top`` then goes on with these and returns ``_group``,
    ``_siblings`` and ``_found``, a struct with what it adds to each row.
    """
    if largest <= 1:
        found = top(nodes.select("_group", "_node"))
        return nodes.join(found, "_group").select("_group", "_rank", "_row", "_siblings", "_found")
    several, many = F.col("_total") > 1, F.col("_total") > _RUN
    blocks = stored(
        nodes.groupBy("_group", F.floor(F.col("_rank") / _BLOCK).alias("_block"))
        .agg(F.array_sort(F.collect_list(F.struct("_rank", "_node", "_row"))).alias("_rows"), F.max("_total").alias("_total"))
        .withColumn("_leaves", F.array_join(F.transform("_rows", lambda x: x["_node"]), ""))
        .withColumn("_runs", F.when(several, _parents(F.col("_leaves"), F.size("_rows"))))
        .withColumn("_top", F.when(many, F.sha2("_runs", 256)).when(several, F.col("_runs")).otherwise(F.col("_leaves")))
    )
    above = _climb(
        blocks.select("_group", F.col("_block").alias("_rank"), F.ceil(F.col("_total") / _BLOCK).alias("_total"),
                      F.col("_top").alias("_node"), F.struct(F.lit(0)).alias("_row")),
        -(-largest // _BLOCK), top,
    ).select("_group", F.col("_rank").alias("_block"), F.col("_siblings").alias("_above"), "_found")
    place = F.col("_place")
    here = (
        F.when(many, F.array(_flanks(F.col("_leaves"), place), _flanks(F.col("_runs"), F.floor(place / _RUN).cast("int"))))
        .when(several, F.array(_flanks(F.col("_leaves"), place)))
        .otherwise(F.array().cast(_SIBLINGS))
    )
    return (
        blocks.join(above, ["_group", "_block"])
        .select("*", F.posexplode("_rows").alias("_place", "_each"))
        .select("_group", F.col("_each._rank").alias("_rank"), F.col("_each._row").alias("_row"),
                F.concat(here, "_above").alias("_siblings"), "_found")
    )


def with_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` and ``siblings`` (``left`` and ``right`` hexadecimal
    digests of each level, from the leaf's up to the root's).

    ``leaves`` holds a digest such as :func:`row_digest` for each row; select only what is to be kept beside it, since
    all columns travel. They must be sortable, and columns called ``subroot``, ``root`` or ``siblings`` are replaced. Groups go
    by their text in byte order, null first; rows within a group by ``order``, null first, then by digest, so repeated
    rows are leaves of their own. An empty table gives no rows.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    # A first character keeps a null apart from an empty text without changing the order.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(
        key.alias("_group"), F.col(order).alias("_order"), F.col(leaf).alias("_node"), F.struct(*kept).alias("_row"))
    ranked, largest = _ranked(rows, ["_order", "_node"])

    def root(nodes: DataFrame) -> DataFrame:
        return nodes.select("_group", F.array().cast(_SIBLINGS).alias("_siblings"), F.struct(F.col("_node").alias("root")).alias("_found"))

    def subroots(nodes: DataFrame) -> DataFrame:
        groups, count = _ranked(
            nodes.select(F.lit(0).alias("_group"), F.col("_group").alias("_name"), "_node",
                         F.struct(F.col("_group").alias("name"), F.col("_node").alias("subroot")).alias("_row")), ["_name"])
        return _climb(groups, count, root).select(
            F.col("_row.name").alias("_group"), "_siblings", F.struct("_row.subroot", "_found.root").alias("_found"))

    return _climb(ranked, largest, subroots).select("_row.*", "_found.subroot", "_found.root", F.col("_siblings").alias("siblings"))
