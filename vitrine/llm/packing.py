"""Packing of tokenised documents into training sequences by bin completion.

The number of different piece lengths is at most the length of a sequence, however many documents there are.
So the search for good fillings runs over a small table of lengths and their counts; Spark counts the
lengths and deals the pieces to the places that the search has laid out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import documents, numbered, stored, tokenizer_file
from vitrine.llm.token_ids import id_encoder

#: Lengths in one sequence as ((length, how many), ...), and how many sequences are filled like that.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]
_ENCODED_ROWS = 250


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over counted lengths: the longest first, each into the fullest sequence that has room."""
    open_: dict[int, list[list]] = {}  # room left -> [filling, copies]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length), default=capacity)
            group = open_[room].pop() if room in open_ else [(), left]
            if not open_.get(room, True):
                del open_[room]
            each = min(left, room // length)
            copies = min(group[1], left // each)
            if copies < group[1] and group[0]:
                open_.setdefault(room, []).append([group[0], group[1] - copies])
            left -= each * copies
            open_.setdefault(room - each * length, []).append([(*group[0], (length, each)), copies])
    return [(filling, copies) for groups in open_.values() for filling, copies in groups]


def least_waste(counts: dict[int, int], capacity: int) -> int:
    """Room that must stay empty: what shorter pieces can't fill beside each long one."""
    waste = carried = 0
    shorter = sorted(counts)
    at = 0
    for length in sorted((x for x in counts if 2 * x > capacity), reverse=True):
        room = capacity - length
        while at < len(shorter) and shorter[at] <= room:
            carried += shorter[at] * counts[shorter[at]]
            at += 1
        used = min(carried, room * counts[length])
        waste += room * counts[length] - used
        carried -= used
    return waste


def fewest(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no packing goes below."""
    return -(-(sum(k * n for k, n in counts.items()) + least_waste(counts, capacity)) // capacity)


def _dominated(chosen: list[int], room: int, available: int) -> bool:
    """Whether one unused piece could replace some of ``chosen`` and fill at least as much.

    ``available`` and the sums are bit sets of lengths. Swapping a piece for an equal one doesn't count.
    """
    several, single, sums = 0, 0, 1
    for x in chosen:
        several |= (sums & ~1) << x
        single |= 1 << x
        sums |= sums << x

    def up_to(bits: int, reach: int) -> int:
        done = 0
        while done < reach:
            step = min(done + 1, reach - done)
            bits |= bits << step
            done += step
        return bits

    return bool(available & (up_to(several, room) | (up_to(single << 1, room - 1) if room else 0)))


def fillings(counts: dict[int, int], room: int) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from ``counts``, long pieces first. One exact fit dominates all others."""
    if counts.get(room):
        yield (room,)
        return
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)

    def extend(at: int, left: int, chosen: list[int]) -> Iterator[tuple[int, ...]]:
        if all(x > left or chosen.count(x) >= counts[x] for x in lengths):
            available = sum(1 << x for x in lengths if chosen.count(x) < counts[x])
            if not _dominated(chosen, left, available):
                yield tuple(chosen)
            return
        for i in range(at, len(lengths)):
            x = lengths[i]
            if x <= left and chosen.count(x) < counts[x]:
                yield from extend(i, left - x, [*chosen, x])

    yield from extend(0, room, [])


def complete_bins(counts: dict[int, int], capacity: int, effort: int = 100) -> Plan:
    """Pack ``counts`` (pieces by length) into few sequences of ``capacity``.

    Branch and bound: the longest piece left is completed with each undominated filling, used as often as the
    counts allow, then once. A branch ends when its empty room so far and the room it must still waste exceed what the
    best packing so far allows. Best-fit decreasing gives the first packing and finishes each branch.
    ``effort`` limits the branches tried; every piece is packed whatever it is, and the search
    ends at once when a packing meets the lower bound.
    """
    counts = {k: n for k, n in counts.items() if n}
    size = lambda plan: sum(copies for _, copies in plan)
    best, bound = best_fit(counts, capacity), fewest(counts, capacity)
    total = sum(k * n for k, n in counts.items())

    def branches(counts: dict[int, int]) -> Iterator[tuple[Filling, int, dict[int, int]]]:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        for chosen in fillings(rest, capacity - longest):
            filling = {longest: 1}
            for x in chosen:
                filling[x] = filling.get(x, 0) + 1
            most = min(counts[x] // n for x, n in filling.items())
            for copies in dict.fromkeys((most, 1)):
                left = {x: n - copies * filling.get(x, 0) for x, n in counts.items()}
                yield tuple(filling.items()), copies, {x: n for x, n in left.items() if n}

    path: Plan = []
    stack = [branches(counts)] if counts else []
    while stack and effort and size(best) > bound:
        step = next(stack[-1], None)
        if step is None:
            stack.pop()
            if path:
                path.pop()
            continue
        effort -= 1
        filling, copies, left = step
        so_far = [*path, (filling, copies)]
        empty = sum(n * (capacity - sum(x * k for x, k in f)) for f, n in so_far)
        if empty + least_waste(left, capacity) > (size(best) - 1) * capacity - total:
            continue
        finished = [*so_far, *best_fit(left, capacity)]
        if size(finished) < size(best):
            best = finished
        if left:
            path.append((filling, copies))
            stack.append(branches(left))
    return best


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Cut each document's ids, and ``end_id`` after them, into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers). Only documents longer than ``capacity`` are cut.
    A null or empty text is one piece that holds ``end_id``.
    """

    def cut(batches):
        encoder = id_encoder(tokenizer, memo=200_000)
        for batch in (b.slice(i, _ENCODED_ROWS) for b in batches for i in range(0, b.num_rows, _ENCODED_ROWS)):
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )
        encoder.forget()  # workers keep the encoder for as long as they live, also beside the work that follows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack(pieces: DataFrame, capacity: int, effort: int = 100) -> DataFrame:
    """Give each piece its ``sequence_id`` and ``offset``; a sequence holds at most ``capacity`` ids without gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity``. Its other columns are kept,
    except for two with the names of the results. Repeated rows are packed as often as they occur.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, copies in complete_bins(counts, capacity, effort):
        offset = 0
        for length, each in filling:
            places.append((length, used[length], used[length] + each * copies, each, sequence, offset))
            used[length] += each * copies
            offset += each * length
        sequence += copies
    layout = pieces.sparkSession.createDataFrame(
        places, "length long, _first long, _end long, _each long, _sequence long, _offset long"
    )
    turn = F.col("_turn") - F.col("_first")
    return (
        numbered(pieces, "length", ["doc_id", "piece"], "_turn")
        .join(F.broadcast(layout), "length")  # as many rows as there are kinds of fillings
        .where((F.col("_turn") >= F.col("_first")) & (F.col("_turn") < F.col("_end")))
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(turn / F.col("_each"))).alias("sequence_id"),
            (F.col("_offset") + turn % F.col("_each") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with their places in sequences of ``capacity`` tokens."""
    return pack(token_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lay all documents out in as few sequences of 2,048 tokens as the search finds."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
