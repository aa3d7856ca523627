"""Finds copies of benchmark items in training documents, edited ones included.

An edited copy keeps some pairs of neighbouring words of its item, however the changes are spread. So each item is sought by its
rarest pairs, as many as make sure that every copy holds a few of them. Joined with the pairs of all documents, they lead to
passages, and an alignment of words decides on each passage.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from vitrine.llm.common import documents, stored
from vitrine.llm.ngrams import joined, window_keys, word_hashes

_PUNCTUATION = string.punctuation.encode()
_PENALTY = 0.25
_SEEDS = 3  # pairs of an item that a passage must hold, where its length allows as many


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower().encode().translate(None, _PUNCTUATION).split())


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best Smith-Waterman score of a local alignment of words, as a share of the item's words.

    A common word counts 1; a changed, added or missing one takes ``_PENALTY`` off.
    """
    slope = _PENALTY * np.arange(len(passage))
    row, best = np.zeros(len(passage)), 0.0
    for w in item:
        before = np.append(0.0, row[:-1])
        row = np.maximum(np.maximum(before + np.where(passage == w, 1.0, -_PENALTY), row - _PENALTY), 0.0)
        row = np.maximum.accumulate(row + slope) - slope  # words added on the passage's side
        best = max(best, float(row.max(initial=0.0)))
    return best / len(item)


def shortest_item(similarity: float) -> int:
    """Words from which on every copy of an item keeps a pair of neighbours.

    The cheapest way to part two neighbours is a word added between them, at ``_PENALTY``.
    """
    parted = (1 - similarity) / _PENALTY  # pairs that a copy may lose, for each word of its item
    if parted > 1 - 1e-9:
        raise ValueError(f"similarity must be above {1 - _PENALTY}: less similar copies may keep no pair of words")
    return math.floor(1 / (1 - parted) + 1e-9) + 1


@F.arrow_udf(ArrayType(LongType()))
def _word_list(texts: pa.Array) -> pa.Array:
    return pa.array([_words(t).view(np.int64) for t in texts.to_pylist()], pa.list_(pa.int64()))


def _pairs(text: str, short: int, only_whole: bool = False) -> Column:
    """Hashes of neighbouring words, in the order of the text.

    After them comes a hash of all words if they are fewer than ``short``, with ``only_whole`` in their place.
    """

    @F.arrow_udf(ArrayType(LongType()))
    def pairs(texts: pa.Array) -> pa.Array:
        seeds, ends = [], [0]
        for text in texts.to_pylist():
            words = _words(text)
            found = joined(words[:-1], words[1:])
            if 0 < len(words) < short:
                whole = ~window_keys(words, len(words))
                found = whole if only_whole else np.append(found, whole)
            seeds.append(found.view(np.int64))
            ends.append(ends[-1] + len(found))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(seeds))

    return pairs(text)


def _passages(text: str, numbers: str, width: int) -> Column:
    """Words of the passages ``numbers`` of a text, in that order; each has two blocks of ``width`` words, from its number's on."""

    @F.arrow_udf(ArrayType(ArrayType(LongType())))
    def passages(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        cut = []
        for text, wanted in zip(texts.to_pylist(), numbers.to_pylist(), strict=True):
            words = _words(text).view(np.int64)
            cut.append([words[n * width : (n + 2) * width] for n in wanted])
        return pa.array(cut, pa.list_(pa.list_(pa.int64())))

    return passages(text, numbers)


def _similarity(item: str, passage: str, least: float) -> Column:
    """Similarity of the best copy of ``item`` in ``passage``, or 0 where too few words agree for ``least``."""

    @F.arrow_udf("double")
    def similarity(items: pa.Array, passages: pa.Array) -> pa.Array:
        scores = []
        for i, p in zip(items, passages, strict=True):
            words, there = (np.asarray(a.values) for a in (i, p))
            common = np.isin(there, words).sum() >= least * len(words) - 1e-9
            scores.append(alignment(words, there) if common else 0.0)
        return pa.array(scores, pa.float64())

    return similarity.asNondeterministic()(item, passage)  # so that a filter on the result doesn't align again


def _copies(docs: DataFrame, items: DataFrame, similarity: float, width: int) -> DataFrame:
    """The rows of ``docs`` that hold a copy, once for each item and passage, with ``item_id`` and ``similarity``."""
    short = shortest_item(similarity)
    items = stored(
        items.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
        .select(F.monotonically_increasing_id().alias("item"), "item_id", "text", _word_list("text").alias("item_words"))
        .where(F.size("item_words") > 0)
    )
    parted = F.floor(F.size("item_words") * ((1 - similarity) / _PENALTY) + 1e-9)
    reach = F.size("item_words") + parted + 1  # words from a copy's first to its last, at most
    width = max(width, 2 * (items.agg(F.max(reach)).first()[0] or 0))

    is_short = F.size("item_words") < short
    lost = F.when(is_short, 0).otherwise(parted)
    kept = F.when(is_short, 1).otherwise(F.least(F.lit(_SEEDS), F.size("item_words") - 1 - parted))
    seeds = stored(
        items.select("item", reach.alias("reach"), lost.alias("lost"), kept.alias("kept"), F.explode(_pairs("text", short, only_whole=True)).alias("seed"))
        .groupBy("item", "reach", "lost", "kept", "seed").agg(F.count(F.lit(1)).alias("times"))
    )
    # Equal texts share a key. Different texts that share one by chance only cost an alignment more.
    pairs = docs.select(F.xxhash64("text").alias("text_key"), F.posexplode(_pairs("text", short)).alias("at", "seed"))
    hits = stored(pairs.join(seeds.select("seed").distinct(), "seed"))

    uses = hits.groupBy("seed").agg(F.count(F.lit(1)).alias("uses"))
    rarest = Window.partitionBy("item").orderBy(F.coalesce("uses", F.lit(0)), "seed").rowsBetween(Window.unboundedPreceding, -1)
    sought = (
        seeds.join(uses, "seed", "left").withColumn("before", F.coalesce(F.sum("times").over(rarest), F.lit(0)))
        .where("before < lost + kept and uses > 0").select("item", "seed", "times", "reach", "kept")
    )
    # A copy lies within two neighbouring stretches of its item's reach, and these within one passage.
    found = stored(
        hits.join(sought, "seed")
        .select("text_key", F.explode(F.expr("array(at div reach - 1, at div reach)")).alias("stretch"), "item", "seed", "times", "reach", "kept").distinct()
        .groupBy("text_key", "stretch", "item", "reach", "kept").agg(F.sum("times").alias("held")).where("held >= kept")
        .select("text_key", F.expr("cast(greatest(stretch, 0) * reach div %d as int)" % width).alias("passage"), "item").distinct()
    )
    wanted = found.groupBy("text_key").agg(F.collect_set("passage").alias("numbers"))  # no more than the text has
    return (
        docs.withColumn("text_key", F.xxhash64("text")).join(wanted, "text_key")
        .select("*", F.explode(F.arrays_zip("numbers", _passages("text", "numbers", width).alias("words"))).alias("cut"))
        .select("text_key", *docs.columns, F.col("cut.numbers").alias("passage"), F.col("cut.words").alias("words"))
        .join(found, ["text_key", "passage"]).join(items.select("item", "item_id", "item_words"), "item")
        .withColumn("similarity", _similarity("item_words", "words", similarity)).where(F.col("similarity") >= similarity)
    )


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, width: int = 256) -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` of each test item that a document holds a copy of.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``. Case and punctuation don't count.
    Every passage whose alignment with an item reaches ``similarity`` is found, wherever its words were changed. Each
    pair appears once with its best score. Null or empty texts match nothing, nor do rows with a null id.
    Items of fewer than ``shortest_item(similarity)`` words (six at 0.8), such as "yes", occur everywhere by chance: they are
    found only where they are a whole document. Passages advance by ``width`` words, or by more for longer items.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = _copies(docs, items.where("item_id is not null"), similarity, width)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def without_copies(docs: DataFrame, items: DataFrame, similarity: float = 0.8, width: int = 256) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds a copy of none of the ``items``, found as in ``contaminated``.

    Ids decide nothing, and may be null. Rows with a null or empty text stay.
    """
    found = stored(_copies(docs.select("text", F.md5("text").alias("digest")), items, similarity, width).select("digest").distinct())
    return docs.join(found, F.md5(docs["text"]) == found["digest"], "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
