"""Helpers that several corpus operators share: stored intermediates and numbering within a key."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession) -> str:
    """A fresh path in the session's shared checkpoint folder; sets a temporary one only where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: its lineage ends there, so a lost executor
    costs no recomputation, and every later use reads the same rows."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value of ``key``, which must not be null.

    A key may hold most of the rows, so its rows are dealt over buckets by a hash of ``order``, numbered
    inside each bucket and shifted by the sizes of the buckets before it. ``df`` is read twice: store it first.
    """
    buckets = shuffle_partitions(df.sparkSession)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .select(key, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_shift"))
    )
    inside = Window.partitionBy(key, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_inside", F.row_number().over(inside))
        .join(shifts, [key, "_bucket"])
        .withColumn(name, F.col("_shift") + F.col("_inside") - 1)
        .drop("_bucket", "_inside", "_shift")
    )
