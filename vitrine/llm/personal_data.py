"""Finds personal data with patterns and boosted trees, all in Spark's own expressions.

Strict patterns give the spans that always count. Looser generators propose further, overlapping ones, and boosted trees
score these by their format and surroundings. The trees are trained on a sample in which checksums, number ranges, domains
and the words before a span tell real data from lookalikes, and are then written out as one expression, so
scoring needs no join and no second pass.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import documents, stored

#: Leftmost, non-overlapping patterns. The start conditions let a search skip the rest of a run of characters that failed
#: at its start, and possessive repeats never step back; neither changes what is found.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators without a strict form of their own.
LOOSE = {
    "secret": r"(?:\G|(?<![A-Za-z0-9_]))(?=[A-Za-z_]{0,80}[0-9])[A-Za-z0-9_]{20,}+",
    "address": r"(?:\G|(?<![A-Za-z0-9._]))[A-Za-z0-9._]{2,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    "local_phone": r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: A text without any of these characters has no match.
_NEEDS = {"email": "@", "ip": ".", "phone": "+", "address": "(["}
_ASSIGNED = r"(?i)(token|key|secret|password)\W{1,5}$"
_DOMAIN = r"[)\]] ?(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$"
#: Area codes and exchanges start with 2 to 9. Numbers set apart by spaces alone need a word such as "call" before them.
_DIALLED = r"^(?:\([2-9][0-9]{2}\)[ .-]|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}$"
_CONTACT = r"(?i)\b(?:phone|telephone|telefon|tel|call|fax|mobile|cell|dial|contact|reach)\b[^0-9+]{0,16}$"
_NOT_DIALLED = r"(?i)(?:\+[0-9 ().-]*|[0-9]{2}[.-]|[02-9][.-]|\b(?:order|invoice|part|sku|ref|ticket|item|serial|isbn|id)\b[^0-9+]{0,8})$"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their places in code points: the gaps between matches are what a split returns."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    placed = F.aggregate(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>").alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
            F.when(x["match"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
                F.lit(kind).alias("kind"), (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), x["match"].alias("match"),
            )))).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    possible = reduce(or_, [F.contains(text, F.lit(c)) for c in _NEEDS[kind]]) if kind in _NEEDS else text.rlike("[0-9]")
    return F.when(possible & text.rlike(pattern), placed).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>"))


def _luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(places, F.lit(0), lambda s, i: s + F.element_at(
        F.when(i % 2 == 0, F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))).otherwise(F.array(*map(F.lit, range(10)))),
        F.substring(F.reverse(digits), i, F.lit(1)).cast("int") + 1,
    ))
    return total % 10 == 0


def _strict(span: Column) -> Column:
    """Whether a match of a base pattern meets the rules of its kind; false for the loose generators."""
    kind, digits = span["kind"], F.regexp_replace(span["match"], "[^0-9]", "")
    parts = F.transform(F.split(span["match"], r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255")))
        .when(kind == "card", F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(False)
    )


def _real(span: Column, text: Column) -> Column:
    """Whether a span is surely personal data: by the strict rules, or for a loose generator by its form and the words before it."""
    kind, match = span["kind"], span["match"]
    before = F.substring(text, F.greatest(F.lit(1), span["start"] - 31), F.least(F.lit(32), span["start"]))
    return (
        F.when(kind == "secret", before.rlike(_ASSIGNED))
        .when(kind == "address", match.rlike(_DOMAIN))
        .when(kind == "local_phone", (match.rlike(_DIALLED) | before.rlike(_CONTACT)) & ~before.rlike(_NOT_DIALLED)
              & ~F.substring(text, span["end"] + 1, F.lit(2)).rlike("^[.-][0-9]"))
        .otherwise(span["strict"])
    )


def _features(span: Column, text: Column) -> Column:
    """Format and surroundings of a span as numbers."""
    match, size = span["match"], F.length(span["match"])
    without = lambda chars: (size - F.length(F.regexp_replace(match, chars, ""))).cast("double")
    before = F.substring(text, span["start"], F.lit(1))  # counted from 1: the character before the span
    after = F.substring(text, span["end"] + 1, F.lit(1))
    return F.array(
        size.cast("double"), without("[0-9]"), without("[A-Za-z]"), without(r"\."), without("[ ()-]"), without("@"),
        F.length(F.regexp_extract(match, "^[^0-9]*([0-9]*)", 1)).cast("double"),
        F.length(F.regexp_extract(match, "([0-9]*)$", 1)).cast("double"),
        before.rlike(r"[\s\"'(<]").cast("double"), (span["start"] == 0).cast("double"),
        after.rlike(r"[\s\"'),.>]").cast("double"), (after == "").cast("double"),
    )


def candidates(text: Column) -> Column:
    """Every match of every generator in ``text``, each with ``strict``."""
    spans = F.concat(*[_matches(text, kind, pattern) for kind, pattern in (BASE | LOOSE).items()])
    return F.transform(spans, lambda s: s.withField("strict", _strict(s)))


#: A leaf's value, or (number of a feature, threshold, tree up to it, tree above it).
Tree = float | tuple[int, float, "Tree", "Tree"]


def _tree(node) -> Tree:
    """A trained decision tree as plain values."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _score(tree: Tree, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, low, high = tree
    return F.when(features[feature] <= threshold, _score(low, features)).otherwise(_score(high, features))


class Model(NamedTuple):
    """Weighted trees, and the score from which spans of each kind are taken."""

    trees: list[tuple[float, Tree]]
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        return reduce(add, [F.lit(w) * _score(t, features) for w, t in self.trees])


def train(docs: DataFrame, sample: int = 20_000, precision: float = 0.98, rounds: int = 10) -> Model | None:
    """Boosted trees with a threshold for each kind of span.

    Two thirds of the candidates in about ``sample`` documents fit the trees. On all others in ``docs``, each kind gets the
    lowest threshold above which a share ``precision`` of the candidates is real. A kind that never reaches it
    gets none. Labels follow the rules for spans that are surely real, which the trees don't see. None if the sample lacks real or false candidates.
    """
    share = min(1.0, sample / max(1, docs.count()))
    text = F.coalesce("text", F.lit(""))
    found = stored(
        docs.select(text.alias("text"), (F.rand(1) < share).alias("sampled"))
        .select("text", "sampled", F.explode(candidates(F.col("text"))).alias("s"))
        .select(
            "s.kind", _features(F.col("s"), F.col("text")).alias("f"),
            (F.col("sampled") & (F.pmod(F.xxhash64("s.match"), F.lit(3)) < 2)).alias("fitted"),
            _real(F.col("s"), F.col("text")).cast("double").alias("label"),
        )
    )
    if found.where("fitted").select("label").distinct().count() < 2:
        return None
    rows = found.where("fitted").select("label", array_to_vector("f").alias("features"))
    fit = GBTClassifier(maxIter=rounds, maxDepth=3, seed=1).fit(rows)
    model = Model([(float(w), _tree(t._java_obj.rootNode())) for w, t in zip(fit.treeWeights, fit.trees, strict=True)], {})
    scored = (
        found.where("not fitted").withColumn("score", F.round(model.score(F.col("f")), 2)).groupBy("kind", "score")
        .agg(F.sum("label").alias("real"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("score")).collect()  # rounded scores
    )
    sums: dict[str, tuple[float, int]] = {}
    for r in scored:
        real, n = sums.get(r["kind"], (0, 0))
        sums[r["kind"]] = real, n = real + r["real"], n + r["all"]
        if n >= 20 and real >= precision * n:
            model.thresholds[r["kind"]] = r["score"]
    return model


def with_personal_data(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``personal``: spans with ``start``, ``end`` (code points, end exclusive), ``kind`` and ``strict``, by start.

    Spans that are surely real by the rules of their kind always count; ``model`` selects among the others, and without one
    none of them counts.
    Spans of different kinds may overlap. Null and empty texts have no spans. Rows aren't joined or moved, so repeated rows
    and ids are harmless; a column with the name of the result is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def chosen(span: Column) -> Column:
        if not model or not model.thresholds:
            return _real(span, text)
        least = F.create_map(*[F.lit(x) for item in model.thresholds.items() for x in item])
        score = F.transform(F.array(_features(span, text)), model.score)[0]  # computes the features once
        return _real(span, text) | F.coalesce(score >= F.try_element_at(least, span["kind"]), F.lit(False))

    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(BASE | LOOSE) for x in (kind, i)])
    return docs.withColumn("personal", F.array_sort(F.transform(F.filter(candidates(text), chosen), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"), s["strict"].alias("strict")
    ))))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first one names all."""
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda d, s: F.struct(
            F.greatest(d["at"], s["end"]).alias("at"),
            F.when(s["start"] < d["at"], d["parts"]).otherwise(F.concat(d["parts"], F.array(
                F.substring(text, d["at"] + 1, s["start"] - d["at"]), F.concat(F.lit("["), s["kind"], F.lit("]"))
            ))).alias("parts"),
        ),
        lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts and digest of the strict spans, and all spans."""
    docs = documents(spark, folder).select("doc_id", "text")
    found = with_personal_data(docs, train(docs)).select("doc_id", "personal")
    strict = F.filter("personal", lambda s: s["strict"])
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )
