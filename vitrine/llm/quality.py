"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Fixed base rules reject what can't be prose. Beyond them, each rule compares one measure with a cutoff that is chosen
per stratum on labelled documents, so that the share of good documents it rejects is limited with stated confidence.
"""

from __future__ import annotations

from functools import reduce
from math import comb, exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.llm.common import documents, stored
from vitrine.llm.ngrams import window_keys, word_hashes

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SPACE = b" \t\n\r\x0b\x0c"
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters"]

#: Each measure is rejected above its cutoff; cutoffs are tried from the loosest to the strictest.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(n_letters, 1)",
}
CUTOFFS = [1.0, 0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02]


def _repeated_words(words: list[bytes], window: int) -> int:
    """Words inside windows that occur twice or more, first occurrences included."""
    if len(words) <= window:
        return 0
    h = word_hashes(words)
    keys = window_keys(h, window)
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
    if not len(same):
        return 0
    edges = np.zeros(len(h) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _measure(text: bytes) -> tuple[int, ...]:
    words = text.split()  # of bytes: splits at the six ASCII white-space characters only
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper = len(text) - len(text.translate(None, _UPPER))
    return (
        len(words),
        len(text.translate(None, _CONTINUATION + _SPACE)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words, 5),
        upper,
        upper + len(text) - len(text.translate(None, _LOWER)),
    )


@F.arrow_udf(StructType([StructField(c, LongType()) for c in _COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of each whole text, given as UTF-8 binary."""
    rows = np.array([_measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(_COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(_COUNTS))], names=_COUNTS)


BASE_FAILED = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    if n <= 1000:
        return sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    whole = lgamma(n + 1)
    return sum(exp(whole - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p)) for i in range(k + 1))


def certified(rejected: list[int], good: int, risk: float, error: float) -> int:
    """How many cutoffs, from the loosest on, are proven to reject at most a share ``risk`` of good documents.

    ``rejected`` has the good documents that each cutoff rejects, out of ``good``. A cutoff passes if so few
    rejections had a probability of at most ``error`` at a true share of ``risk``: the exact one-sided binomial
    test. Testing stops at the first failure, so ``error`` holds for all cutoffs of the sequence together.
    """
    passed = 0
    for k in rejected:
        if k > risk * good or at_most(k, good, risk) > error:
            break
        passed += 1
    return passed


def choose_cutoffs(labelled: DataFrame, risk: float = 0.02, error: float = 0.05) -> dict[tuple[str, str], float]:
    """Cutoffs by (stratum, measure), from rows with ``stratum``, ``quality`` (1 is good) and the counts.

    All measures together reject at most a share ``risk`` of a stratum's good documents, with probability of at least
    1 - ``error`` over all strata: both are split evenly over the tests. Of the certified cutoffs, the loosest
    one that rejects the most bad documents is taken; a measure that rejects none gets no cutoff, and nor does a
    stratum with too few labels for any proof. Rows without a label are left out.
    """
    tests = [(m, i) for m in MEASURES for i in range(len(CUTOFFS))]
    above = lambda m, i, q: F.expr(f"count_if({MEASURES[m]} > {CUTOFFS[i]} and quality = {q})").alias(f"{m}_{i}_{q}")
    rows = (
        labelled.where("quality is not null").groupBy("stratum")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), *[above(m, i, q) for m, i in tests for q in (0, 1)])
        .collect()  # one row per language
    )
    cutoffs = {}
    for r in rows:
        for m in MEASURES:
            good = [r[f"{m}_{i}_1"] for i in range(len(CUTOFFS))]
            bad = [r[f"{m}_{i}_0"] for i in range(len(CUTOFFS))]
            n = certified(good, r["good"], risk / len(MEASURES), error / len(MEASURES) / len(rows))
            if n and max(bad[:n]):
                cutoffs[r["stratum"], m] = CUTOFFS[bad.index(max(bad[:n]))]
    return cutoffs


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05, whole_rows: bool = False) -> DataFrame:
    """Add the counts of each text, ``base_failed`` and ``kept`` to ``doc_id`` and ``lang`` of each row.

    Strata are languages; a null language is one of its own. A null text counts as empty, and fails the base
    rules as any text of under ten words. Labels that contradict each other count as bad. Repeated rows are
    judged each. Documents that fail the base rules take no part in choosing the cutoffs. With ``whole_rows``, the
    struct ``row`` holds all columns of ``docs``, so that a filter needn't join the verdicts to the texts.
    """
    carried = ["doc_id", "stratum", *(["row"] if whole_rows else [])]
    measured = stored(
        docs.select(
            "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), F.coalesce("text", F.lit("")).cast("binary").alias("t"),
            *([F.struct("*").alias("row")] if whole_rows else []),
        )
        .select(*carried, text_counts("t").alias("c")).select(*carried, "c.*")
        .withColumn("base_failed", F.expr(BASE_FAILED))
    )
    verdicts = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = choose_cutoffs(measured.where("not base_failed").join(verdicts, "doc_id"), risk, error)
    too_high = [(F.col("stratum") == s) & F.expr(f"{MEASURES[m]} > {c}") for (s, m), c in cutoffs.items()]
    return measured.withColumn("kept", ~reduce(lambda a, b: a | b, too_high, F.col("base_failed")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for each document, with cutoffs proven on the labelled ones."""
    judged = judge(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", *_COUNTS[:5], "base_failed", "kept")
