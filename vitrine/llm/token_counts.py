"""Token counts of whole texts, with overlapping chunks for huge ones."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import documents, tokenizer_file


@lru_cache(maxsize=2)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _spans(processor, text: str, at: int) -> list[tuple[int, int, int]]:
    """(begin, end, id) of each token of ``text``, which starts at code point ``at`` of its document."""
    spans = []
    for piece in processor.encode(text, return_type="proto").pieces:
        spans.append((at, at := at + len(piece.surface), piece.id))
    return spans


def count_spliced(processor, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded in chunks that overlap and are spliced where both agree.

    A byte-pair encoding is determined by its neighbouring tokens: a sequence is the encoding of a text
    exactly if each adjacent pair is the encoding of its own piece. So where two overlapping chunks hold the
    same token at the same place, the first chunk's tokens before it and the second one's from it on
    form the encoding of the whole. The first token of a later chunk carries the marker that the library
    puts in front of any text, and a character spelled in bytes has no place of its own; neither is a splice.
    If two chunks share no token, the overlap is doubled, up to the whole of what precedes.
    """
    if len(text) <= chunk:
        return len(processor.encode(text))
    start, end = 0, chunk
    left, first, total = _spans(processor, text[:chunk], 0), 0, 0  # left[first:] isn't counted yet
    while end < len(text):
        reach = overlap
        while True:
            begin = max(start, end - reach)
            stop = min(len(text), begin + max(chunk, 2 * reach))
            if begin == start:  # no agreement in all of the left chunk: encode it again together with what follows
                stop = min(len(text), end + chunk)
            right = _spans(processor, text[begin:stop], begin)
            if begin == start:
                # The same start gives the same tokens up to the last splice, which stays valid.
                anchor = left[first] if first else None
                at = next((i for i, t in enumerate(right) if t == anchor), None) if first else 0
                if at is not None:
                    left, first = right, at
                    break
                return len(processor.encode(text))
            places = {t: i for i, t in enumerate(left[first:], first) if t[1] > t[0] and not processor.is_byte(t[2])}
            at = next((i for i, t in enumerate(right[1:], 1) if t in places), None)
            if at is not None:
                total += places[right[at]] - first
                left, first, start = right, at, begin
                break
            reach *= 2
        end = stop
    return total + len(left) - first


def with_token_counts(
    docs: DataFrame, model: str, text: str = "text", limit: int = 4096, chunk: int = 16_384, overlap: int = 256,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``model`` is a ``sentencepiece`` file found at the same path on every node. No begin, end or other
    special token is counted. Texts of more than ``chunk`` code points are encoded in chunks. A null text
    counts as empty: no bytes, no tokens. Rows are neither joined nor moved, so repeated rows and ids
    give repeated results. Columns with the three names are replaced.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        processor = _processor(model)
        return pa.array([count_spliced(processor, t, chunk, overlap) for t in texts.to_pylist()], pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumn("n_tokens", tokens(whole))
    return counted.withColumns({
        "n_bytes": F.octet_length(whole).cast("long"),
        "over_limit": F.col("n_tokens") > F.lit(limit),
    })


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    docs = documents(spark, folder).select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
