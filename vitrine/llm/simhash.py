"""Near-duplicate groups by SimHash fingerprints and a hierarchical index in Gray order.

Fingerprints that differ in few bits share most others. The index has three levels: masked bit patterns that
Spark groups by, runs of Gray-ordered fingerprints with the bits that all of a run share, and the fingerprints. A search
adds up the differences on its way down and leaves a run as soon as they exceed the distance.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import documents, stored

_RUN = 32
_CHUNK = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of the words of ``text``, which is cut at ASCII white space; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: lower-cases A to Z only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[i : i + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of each text as a long; a null text counts as empty."""

    @F.arrow_udf("long")
    def codes(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return codes(F.coalesce(text, F.lit("")).cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked(codes: np.ndarray, distance: int) -> np.ndarray:
    """Pairs that connect all of ``codes`` (distinct) that chains of at most ``distance`` bits connect.

    Returns rows (code, smallest code of its group), without codes that are alone.
    """
    codes = codes[np.argsort(gray_rank(codes))]
    n = len(codes)
    starts = np.arange(0, n, _RUN)
    shared = ~(np.bitwise_or.reduceat(codes, starts) ^ np.bitwise_and.reduceat(codes, starts))
    pattern = codes[starts] & shared
    parent = np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for run, start in enumerate(starts):
        own = codes[start : start + _RUN]
        # Runs before this one have met it already.
        near = np.bitwise_count((own[:, None] ^ pattern[run:]) & shared[run:]) <= distance
        for other in np.flatnonzero(near.any(0)) + run:
            there = codes[starts[other] : starts[other] + _RUN]
            for a, b in np.argwhere(np.bitwise_count(own[:, None] ^ there) <= distance):
                x, y = root(start + a), root(starts[other] + b)
                parent[max(x, y)] = min(x, y)
    roots = np.array([root(i) for i in range(n)])
    least = codes.copy()
    np.minimum.at(least, roots, codes)
    least = least[roots]
    return np.stack([codes, least], 1)[codes != least]


def near_links(codes: DataFrame, distance: int, blocks: int = 6) -> DataFrame:
    """Links (``a``, ``b``) that connect every two of the distinct ``code`` values within ``distance`` bits.

    The 64 bits fall into ``blocks`` blocks. Two codes that differ in at most ``distance`` bits agree on at
    least ``blocks - distance`` of them, so they meet under one of the masks that keep so many. What a mask hides, 22
    bits at a distance of 2, bounds the distinct codes that can share a pattern, whatever the data.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = []
    for kept in combinations(range(blocks), blocks - distance):
        mask = sum(((1 << int(edges[b + 1] - edges[b])) - 1) << int(edges[b]) for b in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def search(groups: pa.Array) -> pa.Array:
        ends = groups.offsets.to_numpy()
        values = groups.values.to_numpy().view(np.uint64)
        found = [linked(values[a:b], distance) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        pairs = np.concatenate([*found, np.empty((0, 2), np.uint64)]).view(np.int64)
        offsets = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.StructArray.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])
        )

    patterns = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)
    ])).alias("pattern"))
    return (
        patterns.groupBy("pattern").agg(F.collect_list("code").alias("codes"))
        .where(F.size("codes") > 1)
        .select(F.explode(search("codes")).alias("link")).select("link.*").distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected to, for each node of ``links`` that isn't a root.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones, are linked to
    the smallest node that it knows. Each round is written to the shared folder.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = (
            both.where("root > node").join(least, "node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        ).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("l")
        ).select("l.*").where("node != root").distinct()
        links = stored(small)
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return links
        state = seen


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long), ``component_id`` and ``root`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits; a component's id is its smallest
    ``doc_id`` and its root its smallest fingerprint, which tells components apart where different texts share an id.
    A null text counts as empty; texts without words have fingerprint 0 and are
    linked like any others. Rows with a null id take part and get their component's id. Repeated rows stay.
    """
    rows = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")))
    codes = stored(rows.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first")))
    roots = components(near_links(codes, distance))
    grouped = codes.join(roots, codes["code"] == roots["node"], "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    by_code = grouped.join(ids, "root").select(F.col("code").alias("fingerprint"), "component_id", "root")
    return rows.join(by_code, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: three-word shingles, at most two differing bits."""
    found = near_duplicates(documents(spark, folder), shingle=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
