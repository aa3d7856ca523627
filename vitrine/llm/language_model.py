"""A word bigram model with interpolated modified Kneser-Ney smoothing, counted and applied in shards.

No worker ever holds the whole model. The pairs of neighbouring words are dealt over shards by a hash, together
with the documents that use them. A shard counts its pairs; what it can't know alone, how often and in how many pairs each
word occurs, it gets from the shards of a second deal, by word. Then it has its part of the model as sorted arrays of hashes,
which it maps from a file, and scores its pairs of all documents. A document's score is the sum over the shards.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import documents, shuffle_partitions
from vitrine.llm.ngrams import joined, word_hashes

_START, _END = np.uint64(1), np.uint64(2)  # in place of hashes: before the first word and after the last one
_BLOCK_TOKENS = 4_000_000
_BLOCK_DOCS = 1 << 15  # a place is a document's number in its block and, in the lowest bit, whether it trains the model
_DEALT = "shard int, block long, words binary, first binary, second binary, uses binary, places binary, ids array<long>, held array<boolean>, tokens array<long>"
_ASKED = "word_shard int, shard int, words binary, stats binary, pairs array<long>"
_TOLD = "shard int, word_shard int, stats binary, pairs array<long>, totals array<long>"
_PARTIAL = "block long, score binary, base binary, known binary, trained long, ids array<long>, held array<boolean>, tokens array<long>"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _table(schema: str, rows: list[dict]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_(),
             "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [f.split(" ") for f in schema.split(", ")]
    return pa.table({name: pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in fields})


def frequent_words(docs: DataFrame, share: float = 0.01, sample: int = 10_000) -> np.ndarray:
    """Hashes of words that make up at least ``share`` of a sample; at most 1 / ``share``. They only steer the dealing."""
    part = docs.sample(min(1.0, sample / max(1, docs.count())), seed=1)
    words = part.select(F.explode(F.split(F.translate(F.lower("text"), "\n\t", "  "), " ")).alias("word")).where("word != ''")
    counts = words.groupBy("word").count()
    least = share * (counts.agg(F.sum("count")).first()[0] or 0)
    return np.append(word_hashes([r["word"].encode() for r in counts.where(F.col("count") >= least).collect()]), _START)


def _blocks(batches: Iterator[pa.RecordBatch], shards: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of the documents, sorted and counted by shard, and a list of the documents, dealt over as many further shards."""
    block = TaskContext.get().partitionId() << 32
    held: list[tuple] = []

    def deal() -> pa.RecordBatch:
        tokens = np.array([len(h) + 1 for *_, h in held])
        second = np.concatenate([x for *_, h in held for x in (h, [_END])]).astype(np.uint64)
        first = np.concatenate([x for *_, h in held for x in ([_START], h)]).astype(np.uint64)
        places = np.repeat(np.array([2 * i + (not out) for i, (_, out, _) in enumerate(held)], np.uint16), tokens)
        shard = ((first ^ np.where(np.isin(first, frequent), second, np.uint64(0))) % np.uint64(shards)).astype(np.uint16)
        pair = joined(first, second)
        order = np.argsort(pair)
        order = order[np.argsort(shard[order], kind="stable")]
        first, second, places, shard, pair = first[order], second[order], places[order], shard[order], pair[order]
        starts = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (shard[1:] != shard[:-1])))
        uses = np.diff(np.append(starts, len(pair))).astype(np.uint32)
        rows = []
        for s in np.unique(shard):
            a, b = np.searchsorted(shard[starts], [s, s + 1])
            here = starts[a:b]
            words, at = np.unique(np.concatenate([first[here], second[here]]), return_inverse=True)
            at = at.astype(np.uint32)
            end = starts[b] if b < len(starts) else len(pair)
            rows.append({"shard": int(s), "block": block, "words": words.tobytes(), "first": _pack(at[: b - a]), "second": _pack(at[b - a :]),
                         "uses": _pack(uses[a:b]), "places": _pack(places[here[0] : end])})
        rows.append({"shard": shards + ((block >> 32) + (block & 0xFFFFFFFF)) % shards, "block": block, "ids": [i for i, *_ in held], "held": [out for _, out, _ in held], "tokens": tokens.tolist()})
        return _table(_DEALT, rows).combine_chunks().to_batches()[0]

    size = 0
    for batch in batches:
        for doc_id, out, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = text.lower().split()  # of bytes: lower-cases A to Z, splits at ASCII white space
            held.append((doc_id, out, word_hashes(words)))
            size += len(words) + 1
            if size >= _BLOCK_TOKENS or len(held) == _BLOCK_DOCS:
                yield deal()
                held, size, block = [], 0, block + 1
    if held:
        yield deal()


class _Shard:
    """The pairs of one shard over all blocks: ``words`` (sorted hashes), ``codes`` (sorted pairs of places in it), ``counts``."""

    def __init__(self, table: pa.Table):
        self.rows = [(r["block"], np.frombuffer(r["words"], np.uint64), *(_unpack(r[c], "<u4").astype(np.int64) for c in ("first", "second", "uses")), _unpack(r["places"], "<u2"))
                     for r in table.to_pylist()]
        self.words = np.unique(np.concatenate([r[1] for r in self.rows]))
        codes = [self.code(*r[1:4]) for r in self.rows]
        trained = [np.add.reduceat(r[5] & 1, np.cumsum(r[4]) - r[4], dtype=np.int64) for r in self.rows]
        self.codes, at = np.unique(np.concatenate(codes), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate(trained), len(self.codes)).astype(np.int64)

    def code(self, words: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, words)
        return at[first] * len(self.words) + at[second]

    def word_shards(self, shards: int) -> np.ndarray:
        return ((self.words >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)


def _ask(shards: int):
    """Counts of a shard's words, dealt by word: occurrences, pairs it ends; as a first word occurrences and pairs seen 1, 2, 3 or more times."""

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() >= shards:
            return _table(_ASKED, [])
        shard = _Shard(table)
        n, seen = len(shard.words), shard.counts > 0
        first, second, counts = shard.codes[seen] // n, shard.codes[seen] % n, shard.counts[seen]
        stats = np.array([np.bincount(second, counts, n), np.bincount(second, minlength=n), np.bincount(first, counts, n),
                          *(np.bincount(first[k], minlength=n) for k in (counts == 1, counts == 2, counts >= 3))]).astype(np.int64)
        pairs = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
        to = shard.word_shards(shards)
        return _table(_ASKED, [
            {"word_shard": u, "shard": key[0].as_py(), "words": shard.words[to == u].tobytes(), "stats": _pack(stats[:, to == u]), "pairs": pairs}
            for u in range(shards)
        ])

    return ask


def _tell(key: tuple, table: pa.Table) -> pa.Table:
    """Sums over all shards, for each shard's own words; with the sums over this deal's words and over all pairs."""
    rows = [(r["shard"], np.frombuffer(r["words"], np.uint64), _unpack(r["stats"], "<i8").reshape(6, -1), r["pairs"]) for r in table.to_pylist()]
    words = np.unique(np.concatenate([r[1] for r in rows]))
    stats = np.zeros((6, len(words)), np.int64)
    for _, own, counted, _ in rows:
        stats[:, np.searchsorted(words, own)] += counted
    ends = stats[1]
    totals = [int(stats[0].sum()), int((stats[0] > 0).sum()), int(ends.sum()), *(int((ends == k).sum()) for k in (1, 2, 3, 4))]
    pairs = np.sum([r[3] for r in rows], axis=0).tolist()
    return _table(_TOLD, [
        {"shard": s, "word_shard": key[0].as_py(), "stats": _pack(stats[:, np.searchsorted(words, own)]), "pairs": pairs, "totals": totals}
        for s, own, _, _ in rows
    ])


def discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from how many things were counted 1 to 4 times."""
    if min(n) <= 0:  # too few counts to estimate from
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], 0.0, [0.0, 0.99, 1.99, 2.99])


def probabilities(counts, ends, total, few, pairs: list[int], totals: list[int]) -> np.ndarray:
    """P(second word | first word) of pairs with these ``counts``.

    ``ends``: pairs that the second word ends; ``total``: occurrences of the first word; ``few``: its pairs seen 1, 2 and 3 or
    more times. ``pairs`` and ``totals`` are sums over the corpus. The lower order counts pairs, not occurrences, and is
    interpolated with an even share for each known word and one for all unknown ones.
    """
    _, known, distinct, *ones = totals
    low = discounts(ones)
    spare = low[1] * ones[0] + low[2] * ones[1] + low[3] * (known - ones[0] - ones[1])
    below = (np.maximum(ends - low[np.minimum(ends, 3)], 0) + spare / (known + 1)) / distinct if distinct else np.ones(len(counts))
    off = discounts(pairs)
    safe = np.maximum(total, 1)
    return np.where(total > 0, (counts - off[np.minimum(counts, 3)] + (off[1:] @ few) * below) / safe, below)


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in an unnamed temporary file, so that the system can drop and reread its pages."""
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape) if values.size else values


def _score(shards: int):
    """A shard's share of the scores of each block's documents."""

    def score(key: tuple, dealt: pa.Table, told: pa.Table) -> pa.Table:
        if key[0].as_py() >= shards:
            return _table(_PARTIAL, dealt.select(["block", "ids", "held", "tokens"]).to_pylist())
        shard = _Shard(dealt)
        n, to = len(shard.words), shard.word_shards(shards)
        stats = np.zeros((6, n), np.int64)
        replies = told.to_pylist()
        for r in replies:
            stats[:, to == r["word_shard"]] = _unpack(r["stats"], "<i8").reshape(6, -1)
        totals = np.sum([r["totals"] for r in replies], axis=0).tolist()
        first, second = shard.codes // n, shard.codes % n
        p = probabilities(shard.counts, stats[1, second], stats[2, first], stats[3:, first], replies[0]["pairs"], totals)
        codes, model = _mapped(shard.codes), _mapped(np.log10(p))
        base = np.log10((stats[0] + 0.1) / (totals[0] + 0.1 * (totals[1] + 1)))
        rows = []
        for block, words, a, b, uses, places in shard.rows:
            code, docs = shard.code(words, a, b), places >> 1
            word = code % n
            spread = lambda values, uses=uses, docs=docs: np.bincount(docs, np.repeat(values, uses))
            rows.append({"block": block, "trained": totals[0], "score": _pack(spread(model[np.searchsorted(codes, code)])),
                         "base": _pack(spread(base[word])), "known": _pack(spread((stats[0, word] > 0).astype(float)).astype(np.int64))})
        return _table(_PARTIAL, rows)

    return score


def _sum(table: pa.Table) -> pa.Table:
    """Rows of a block's documents from its list and all partial sums."""
    rows = table.to_pylist()
    listed = next(r for r in rows if r["ids"] is not None)
    n = len(listed["ids"])
    sums = {"score": np.zeros(n), "base": np.zeros(n), "known": np.zeros(n, np.int64)}
    for r in rows:
        for name, total in sums.items():
            if r[name] is not None:
                part = _unpack(r[name], total.dtype.str)
                total[: len(part)] += part
    trained = max(r["trained"] or 0 for r in rows)
    return pa.table({
        "doc_id": pa.array(listed["ids"], pa.int64()), "held_out": pa.array(listed["held"], pa.bool_()), "n_tokens": pa.array(listed["tokens"], pa.int64()),
        "n_known": sums["known"], "train_tokens": np.full(n, trained), "base_score": sums["base"], "score": sums["score"],
    })


def score_documents(docs: DataFrame, held_out: Column, shards: int | None = None) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score all rows of ``docs`` (``doc_id``, ``text``).

    Tokens are words between ASCII white space, with A to Z in lower case, and one end. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (an additively smoothed unigram model) and ``score`` (the
    bigram model), both as log10 probabilities of the whole text. A null or empty text is an end alone. A null ``held_out``
    counts as true. Repeated rows are counted and scored each. Without training rows every word is unknown.
    """
    shards = shards or min(shuffle_partitions(docs.sparkSession), 1 << 15)
    frequent = frequent_words(docs)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(True)).alias("held"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    dealt = rows.mapInArrow(lambda batches: _blocks(batches, shards, frequent), _DEALT)  # used twice, but shuffled once
    told = dealt.groupBy("shard").applyInArrow(_ask(shards), _ASKED).groupBy("word_shard").applyInArrow(_tell, _TOLD)
    partial = dealt.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(_score(shards), _PARTIAL)
    return partial.groupBy("block").applyInArrow(_sum, _SCORED)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of nine tenths of them; the rest, chosen by a checksum of the id, is held out."""
    return score_documents(documents(spark, folder), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
