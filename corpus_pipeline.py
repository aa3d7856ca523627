"""Prepares a text corpus for training in five steps, each written to the shared folder before the next one reads it.

Each step takes the documents that the one before has kept and the folder with the other tables. All but the last return
documents with the columns that they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import stored, tokenizer_file
from vitrine.llm.decontamination import without_copies
from vitrine.llm.packing import pack_documents
from vitrine.llm.personal_data import redacted, train, with_personal_data
from vitrine.llm.quality import judge
from vitrine.llm.simhash import fingerprints, near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Rows that share an id are judged each by its own text."""
    judged = judge(docs, spark.read.parquet(f"{folder}/labels.parquet"), whole_rows=True)
    return judged.where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, once if its row is repeated.

    Different texts that share an id are judged each by its own text. Documents without an id are in no group of their
    own and stay. Copies are a steady share of a corpus, too many to broadcast from a large one, so the texts are
    shuffled once at every size.
    """
    found = stored(near_duplicates(docs.where("doc_id is not null"), shingle=3, distance=2))
    ids = stored(
        found.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("rows"))
        .where("first < doc_id or rows > 1")
    )
    kept = docs.join(ids.select("doc_id").hint("merge"), "doc_id", "left_anti").select(*docs.columns)
    shared = ids.where("rows > 1").select("doc_id")
    if shared.isEmpty():
        return kept
    first = found.where("component_id = doc_id").join(shared, "doc_id", "left_semi").select("doc_id", "fingerprint", "root").distinct()
    once = (
        docs.join(shared, "doc_id", "left_semi").select("doc_id", fingerprints(F.col("text"), 3).alias("fingerprint"), F.struct(*docs.columns).alias("row"))
        .join(first, ["doc_id", "fingerprint"]).dropDuplicates(["doc_id", "root"]).select("row.*")
    )
    return kept.unionByName(once)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, each row judged by its own text."""
    return without_copies(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind, and ``n_chars`` to match."""
    changed = with_personal_data(docs, train(docs)).withColumn("text", redacted(F.col("text"), F.col("personal")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.size("personal") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document, or piece of a long one, in training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stored(step(spark, docs, sf_dir))
    return docs
