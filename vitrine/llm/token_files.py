"""Token ids in ORC files, ordered by document id and read back by stripe.

ORC stores the ids with run-length integer encoding, keeps minima and maxima per stripe and row group, and a
Bloom filter on the document id, so a reader of a few documents skips the rest and large reads split by stripe.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from vitrine.llm.common import documents, new_folder, shuffle_partitions, tokenizer_file
from vitrine.llm.token_ids import id_encoder

_FILE_SCHEMA = "part int, part_start long, doc_id long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, files: int | None = None, stripe_bytes: int = 64 << 20,
) -> None:
    """Write the ids of each document's whole text, and ``end_id`` after them, to ORC files under ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. Files follow each other in ascending
    ``doc_id`` order, null ids first; rows that share an id are ordered by text. A null or empty text
    becomes ``end_id`` alone. An empty table gives a readable folder without rows. ``tokenizer`` is a file found at the
    same path on every node.
    """

    def encode(batches):
        written = 0
        for batch in batches:
            part, doc_id, texts = (batch.column(i) for i in range(3))
            for begin in range(0, batch.num_rows, 1000):
                ids = [np.append(x, np.uint32(end_id)) for x in id_encoder(tokenizer).encode(texts.slice(begin, 1000).to_pylist())]
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = np.cumsum(sizes)
                values = pa.array(np.concatenate(ids).view(np.int32))
                yield pa.RecordBatch.from_arrays([
                    part.slice(begin, 1000),
                    pa.array(written + ends - sizes),
                    doc_id.slice(begin, 1000),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values),
                ], names=["part", "part_start", "doc_id", "n_tokens", "ids"])
                written += int(ends[-1])

    count = files or shuffle_partitions(docs.sparkSession)
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text"))
        .repartitionByRange(count, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(encode, _FILE_SCHEMA)
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.create.index", "true")
        .option("orc.stripe.size", str(stripe_bytes))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` reaches the files, where Bloom filters and row indexes skip what can't match.
    """
    rows = spark.read.schema(_FILE_SCHEMA).orc(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = (
        rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("_ids"))
        .select("part", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_before"))
    )
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("_before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    ends = ids.offsets.to_numpy()
    data = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
    return pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC, and list each document's place and checksum as read back."""
    path = new_folder(spark)
    write_token_files(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
