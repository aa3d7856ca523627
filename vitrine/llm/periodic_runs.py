"""Periodic runs: stretches of words that repeat with a fixed period three times or more.

Periods under 12 words are found by comparing each word with the one a period before it. Longer ones come from string
synchronising sets at scales 8, 16, 32 and so on. At a scale, positions are chosen by the hashes of the next ``scale``
words, so that equal contexts choose alike and every ``scale`` positions hold a chosen one, except where a period of at
most a third of the scale rules; those regions are known from smaller scales. A run with a period of 1.5 to 3 times the
scale then holds two chosen positions, one period apart, that are neighbours among those with the same context. Their
distance is proposed as the period and confirmed, or dropped, by comparing the words themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SMALLEST_SCALE = 8
_SLICE_BYTES = 4_000_000
_FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string, n_words long"
_NONE = np.uint64(2**64 - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of each context ``a`` followed by ``b``."""
    return _mixed(a * np.uint64(0x9E3779B97F4A7C15) + b)


def _stretches(flags: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each unbroken row of at least ``least`` true flags."""
    at = np.flatnonzero(flags)
    if len(at) < least:
        return at[:0], at[:0]
    new = np.flatnonzero(np.diff(at) > 1)
    first, last = at[np.append(0, new + 1)], at[np.append(new, len(at) - 1)]
    long = last - first + 1 >= least
    return first[long], last[long]


def _stretch_around(words: np.ndarray, i: int, period: int) -> tuple[int, int]:
    """The widest stretch around words ``i`` and ``i + period`` that repeats with ``period``; steps double as it grows."""
    low, step = i, 32
    while low > 0:
        a = max(0, low - step)
        differs = np.flatnonzero(words[a:low] != words[a + period : low + period])
        if len(differs):
            low = a + int(differs[-1]) + 1
            break
        low, step = a, step * 2
    high, step = i, 32
    while high + period < len(words):
        b = min(len(words) - period, high + step)
        differs = np.flatnonzero(words[high:b] != words[high + period : b + period])
        if len(differs):
            high += int(differs[0])
            break
        high, step = b, step * 2
    return low, high + period


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs of at least three periods as rows of start, end and period, by start and then period.

    ``words`` holds the word numbers of many texts, one number of its own after each text; ``sizes`` counts each
    text with that number. Runs never cross texts, as a number of its own equals nothing.
    """
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, _SMALLEST_SCALE * 3 // 2):
        first, last = _stretches(words[:-period] == words[period:], 2 * period)
        for a, b in zip(first.tolist(), last.tolist(), strict=True):
            runs.setdefault((a, b + period + 1), period)  # a multiple of a period found before covers the same words

    hashes = _mixed(words.astype(np.uint64) + np.uint64(1))
    places = np.arange(len(words))  # of what is left of the texts, as short ones drop out
    width, scale = 1, _SMALLEST_SCALE
    while True:
        long = sizes > 3 * (scale * 3 // 2)
        if not long.any():
            break
        if not long.all():
            left = np.repeat(long, sizes)
            # The last contexts of a text run into the next; the number after each text keeps them apart from all others.
            hashes, places, sizes = hashes[left], places[left], sizes[long]
        while width < scale:
            hashes = np.append(_pair(hashes[:-width], hashes[width:]), _mixed(places[-width:].astype(np.uint64) + (_NONE >> np.uint64(1))))
            width *= 2
        _add_runs_of_scale(words, hashes, places, scale, runs)
        scale *= 2
    found = np.array([(a, b, p) for (a, b), p in runs.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _add_runs_of_scale(words: np.ndarray, hashes: np.ndarray, places: np.ndarray, scale: int, runs: dict) -> None:
    n = len(hashes)
    # Contexts may pass the end of the last text, where nothing may equal them.
    hashes = np.append(hashes, _mixed(np.arange(3 * scale).astype(np.uint64) + (_NONE >> np.uint64(2))))
    ids = hashes
    ruled = [(a, b) for (a, b), p in runs.items() if 3 * p <= scale <= b - a]
    if ruled:
        ids = hashes.copy()
        for a, b in ruled:
            low, high = np.searchsorted(places, (a, b - scale + 1))
            ids[low:high] = _NONE
    least, width = ids, 1
    while width < scale:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    first, last = ids[:n], ids[scale : scale + n]
    least = np.minimum(least[:n], last)
    chosen = np.flatnonzero((least != _NONE) & ((least == first) | (least == last)))
    twice = _pair(hashes[chosen], hashes[chosen + scale])
    thrice = _pair(twice, hashes[chosen + 2 * scale])
    for context, length in ((twice, 2 * scale), (thrice, 3 * scale)):
        order = np.argsort(context, kind="stable")
        same = context[order[1:]] == context[order[:-1]]
        begin, end = places[chosen[order[:-1][same]]], places[chosen[order[1:][same]]]
        period = end - begin
        fits = (period >= scale * 3 // 2) & (period <= length)
        begin, period = begin[fits], period[fits]
        covered = {}
        for k in np.lexsort((begin, period)).tolist():
            i, p = int(begin[k]), int(period[k])
            if i < covered.get(p, 0):
                continue
            a, b = _stretch_around(words, i, p)
            covered[p] = b - p
            if b - a >= 3 * p:
                runs[a, b] = min(p, runs.get((a, b), p))


def _runs_of_texts(texts: pa.Array, shortest: int) -> pa.RecordBatch:
    """``runs``, ``collapsed`` and ``n_words`` for each text."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    ends = parts.offsets.to_numpy()
    full = pc.not_equal(parts.flatten(), "")  # white space at either end of a text leaves an empty part
    before = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    offsets = before[ends - ends[0]]
    values = parts.flatten().filter(full)
    sizes = np.diff(offsets)
    numbers = values.dictionary_encode()
    n_texts = len(texts)
    words = np.insert(numbers.indices.to_numpy().astype(np.int64), offsets[1:], len(numbers.dictionary) + np.arange(n_texts))
    found = find_runs(words, sizes + 1)
    found = found[found[:, 1] - found[:, 0] >= shortest]
    starts = offsets[:-1] + np.arange(n_texts)  # of each text among ``words``
    owner = np.searchsorted(starts, found[:, 0], "right") - 1

    kept = np.ones(len(values), bool)
    for (a, b, p), text in zip(found.tolist(), owner.tolist(), strict=True):
        kept[a + p - text : b - text] = False
    left = np.append(0, np.cumsum(kept))[offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), values.filter(pa.array(kept))), " ")
    runs = pa.StructArray.from_arrays(
        [pa.array(found[:, 0] - starts[owner]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
        ["start", "length", "period"])
    counts = np.searchsorted(owner, np.arange(n_texts + 1))
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), runs), collapsed, pa.array(sizes)],
        names=["runs", "collapsed", "n_words"])


def periodic_runs(text: Column, shortest: int = 24) -> Column:
    """``runs``, ``collapsed`` and ``n_words`` of a text.

    Words are whatever stands between ASCII white space. A run is a longest stretch of at least ``shortest`` words
    whose smallest period fits in it three times; ``runs`` gives its ``start`` (a word number from 0), ``length``
    and ``period``, by start and then period. ``collapsed`` joins with one space the words that are left when each
    run keeps only its first period. A null or empty text has no runs and collapses to an empty one.
    """

    @F.arrow_udf(f"struct<{', '.join(x.replace(' ', ':', 1) for x in _FOUND.split(', '))}>")
    def found(texts: pa.Array) -> pa.Array:
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(size // _SLICE_BYTES)) + 1).tolist(), len(texts)]
        parts = [_runs_of_texts(texts.slice(a, b - a), shortest).to_struct_array() for a, b in zip(cuts, cuts[1:]) if b > a]
        return pa.concat_arrays(parts)

    return found(text)


def with_periodic_runs(docs: DataFrame, shortest: int = 24) -> DataFrame:
    """``docs`` with the fields of :func:`periodic_runs` of its ``text``; columns with the same names are replaced."""
    found = docs.withColumn("_found", periodic_runs(F.col("text"), shortest))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("runs", "collapsed", "n_words")}).drop("_found")


def strongest(runs: Column) -> Column:
    """The run that repeats most often, the first of equals; null where there is none."""
    return F.reduce(runs, F.get(runs, 0), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))


def run_digests(found: DataFrame) -> DataFrame:
    """For each document its number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    best = F.col("_best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_best", strongest(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
