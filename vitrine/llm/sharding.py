"""Byte-balanced shards by the differencing method of Karmarkar and Karp.

Documents with equal texts form a group that stays in one shard. Each task combines its groups into one partial
partition, a row of sums with a small spread; the driver combines these rows, one per task, the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import documents, numbered, stored


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions, given as rows of sums, into one partition with nearly equal sums.

    The two with the largest spread are added, one's largest sum to the other's smallest, until one is left.
    Returns for each row and column the number of the resulting sum that it went to.
    """
    n, k = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = dict(enumerate(np.take_along_axis(parts, order, 1)))
    heap = [(-int(s[0] - s[-1]), i) for i, s in sums.items()]
    heapq.heapify(heap)
    joined = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        total = sums.pop(a) + sums.pop(b)[::-1]
        turn = np.argsort(-total, kind="stable")
        joined.append((a, b, turn))
        new = n + len(joined) - 1
        sums[new] = total = total[turn]
        heapq.heappush(heap, (-int(total[0] - total[-1]), new))
    place = {heap[0][1]: np.arange(k)} if n else {}
    for new in range(n + len(joined) - 1, n - 1, -1):
        a, b, turn = joined[new - n]
        here = place.pop(new)
        place[a], place[b] = np.empty(k, int), np.empty(k, int)
        place[a][turn] = here
        place[b][k - 1 - turn] = here
    out = np.empty((n, k), int)
    for i in range(n):
        out[i, order[i]] = place[i]
    return out


def balance(groups: DataFrame, shards: int, per_task: int = 50_000) -> DataFrame:
    """Give each row of ``groups`` (``key``, ``size``) a ``shard`` from 0 so that the shards' sizes are near equal.

    Keys must be unique. A group larger than an even share fills a shard of its own. ``per_task`` is the usual number
    of groups that one task combines; more groups mean more tasks.
    """
    groups = stored(groups.select("key", F.col("size").cast("long")))
    tasks = max(1, -(-groups.count() // per_task))

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        parts = np.zeros((len(rows), shards), np.int64)
        parts[:, 0] = rows["size"]
        return rows.assign(column=difference(parts)[:, 0])

    partial = stored(
        groups.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)).cast("int"))
        .groupBy("task").applyInPandas(combine, "key long, size long, task int, column int")
    )
    sums = partial.groupBy("task", "column").agg(F.sum("size").alias("size")).toPandas()  # one row of sums per task
    numbers = {t: i for i, t in enumerate(sorted(sums["task"].unique()))}
    parts = np.zeros((len(numbers), shards), np.int64)
    parts[sums["task"].map(numbers).astype(int), sums["column"].astype(int)] = sums["size"]
    final = difference(parts)
    columns = [(int(t), c, int(final[i, c])) for t, i in numbers.items() for c in range(shards)]
    spread = groups.sparkSession.createDataFrame(columns, "task int, column int, shard int")
    return partial.join(F.broadcast(spread), ["task", "column"]).select("key", "shard")


def shard_documents(docs: DataFrame, shards: int, text: str = "text", row_bytes: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in each shard) of each row.

    A row's size is its text in UTF-8 and ``row_bytes``. Rows with equal texts share a shard; a null text counts as
    empty. Groups are told apart by a 64-bit hash: should two collide they merely stay together. Other columns
    are left out. An empty table gives no rows.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(
        "doc_id",
        (F.octet_length(whole) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.xxhash64(whole).alias("key"),
    ))
    placed = balance(rows.groupBy("key").agg(F.sum("size").alias("size")), shards)
    return numbered(stored(rows.join(placed, "key")), "shard", ["doc_id", "key"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over 40 shards of nearly equal bytes, copies of a text together."""
    return shard_documents(documents(spark, folder), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
