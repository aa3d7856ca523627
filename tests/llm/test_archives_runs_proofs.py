"""Web archives, periodic runs and Merkle proofs against plain restatements, on small rows that include odd ones."""

import datetime as dt
import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import common, merkle, periodic_runs, warc


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("archive_bytes", [64 << 20, 20_000])
def test_archives_hold_every_page_once(spark, archive_bytes):
    rnd = random.Random(4)
    texts = ["<p>" + " ".join(rnd.choices(["river", "été", "stone", "🦄", "\r\n\r\n"], k=rnd.randrange(20, 90))) for _ in range(60)]
    rows = [(i, f"http://a.example/{i}\n é", rnd.choice(texts), "x") for i in range(300)]
    rows += [(900, None, None, None), (901, "", "", None), (902, "u", "short copy", None), (903, "u", "short copy", None)]
    rows += [rows[0], (None, "no id", rows[1][2], None), (None, "a", "z" * 200, None), (None, "b", "z" * 200, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    path = common.new_folder(spark)
    warc.write_warc(pages, path, dt.datetime(2020, 1, 2), archive_bytes=archive_bytes)
    got = warc.read_warc(spark, path).collect()

    first = {}
    for i, _, html, _ in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    want = Counter()
    for i, url, html, _ in rows:
        html = html or ""
        again = html in first and first[html] != i
        want[i, url and url.replace("\n", "%0A"), "revisit" if again else "response", first[html] if again else None,
             len(html.encode()), sha(html), None if again else html] += 1
    assert Counter(tuple(r) for r in got) == want
    assert sum(r["record_type"] == "revisit" for r in got) > 200


def test_archive_begins_with_its_dictionary():
    records = [warc._record({"WARC-Type": "response", "Page-ID": i}, f"some text, number {i * 7919} ".encode() * 20) for i in range(500)]
    frames = list(warc.compressed_archive(records, 10_000, 3))
    assert frames[0][:4] == bytes.fromhex("5d2a4d18")
    assert len(frames) == len(records) + 1
    found = list(warc._records(pa.BufferReader(b"".join(frames))))
    assert [h["Page-ID"] for h, _ in found] == [str(i) for i in range(500)]


def runs_by_comparison(words, shortest=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(shortest, 3 * period):
                found.setdefault((i, end + period), period)
            i = max(end, i + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive_words(rnd):
    size, letters = rnd.choice([0, 1, 40, 90, 400, 900]), rnd.choice([1, 2, 3, 60])
    words = [str(rnd.randrange(letters)) for _ in range(size)]
    for _ in range(rnd.randrange(4) if size else 0):
        period = rnd.randint(1, max(1, size // 4))
        # Some units are themselves almost periodic, where synchronising positions are rare.
        unit = rnd.choice([words[:period], (["a"] * period + ["b"])[1:], ([*"ab"] * period)[: period - 1] + ["c"]])
        at, length = rnd.randrange(size), rnd.randint(period, 5 * period)
        words[at : at + length] = (unit * 6)[:length]
    return words


def test_periodic_runs_are_those_found_by_comparing_all_words(spark):
    rnd = random.Random(11)
    texts = [repetitive_words(rnd) for _ in range(400)]
    rows = [(i, rnd.choice(["", "\n "]) + rnd.choice([" ", "\t\n"]).join(w) + rnd.choice(["", " "]), "old") for i, w in enumerate(texts)]
    rows += [(1000, None, None), (1001, " \n", None), (None, "é\x1c b\x85 " * 40, None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    many_long = 0
    for r in periodic_runs.with_periodic_runs(docs).collect():
        words = (r["text"] or "").encode().split()
        want = runs_by_comparison(words)
        assert [tuple(x) for x in r["runs"]] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r["n_words"] == len(words)
        many_long += sum(p > 11 for _, _, p in want)
    assert many_long > 50


def test_strongest_run_is_the_first_with_the_greatest_exponent(spark):
    rows = [(1, [(0, 30, 10), (50, 61, 20), (200, 62, 20), (300, 31, 10)]), (2, [])]
    found = spark.createDataFrame(rows, "id int, runs array<struct<start:long,length:long,period:long>>")
    best = {r["id"]: r["s"] for r in found.select("id", periodic_runs.strongest(F.col("runs")).alias("s")).collect()}
    assert tuple(best[1]) == (200, 62, 20)
    assert best[2] is None


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(levels_, i):
    out = []
    for nodes in levels_[:-1]:
        begin = i // 16 * 16
        out.append(("".join(nodes[begin:i]), "".join(nodes[i + 1 : begin + 16])))
        i //= 16
    return out


@pytest.mark.parametrize("sizes", [{"only": 1}, {"a": 16, "b": 17, "": 1, None: 3}, {"big": 4500, "é": 257, "z": 256, None: 2, **{f"s{i}": 1 for i in range(300)}}])
def test_proofs_are_those_of_the_whole_tree(spark, sizes):
    rows = [(i if i else None, name, sha(f"{name} {i}"), "extra") for name, n in sizes.items() for i in range(n)]
    rows += [rows[0]] * 2  # repeated rows are leaves of their own
    random.Random(2).shuffle(rows)
    got = merkle.with_proofs(spark.createDataFrame(rows, "id long, name string, leaf string, root string").repartition(3), "name", "id")
    groups = defaultdict(list)
    for i, name, leaf, _ in rows:
        groups[name].append((i is not None, i or 0, leaf))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: levels([leaf for *_, leaf in sorted(groups[n])]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    want = Counter(
        (leaf, trees[n][-1][0], top[-1][0], tuple(siblings(trees[n], i) + siblings(top, k)))
        for k, n in enumerate(names) for i, leaf in enumerate(trees[n][0])
    )
    assert Counter((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["siblings"]))) for r in got.collect()) == want
    wrong = got.where(merkle.fold(F.col("leaf"), F.col("siblings")) != F.col("root")).count()
    forged = got.where(merkle.fold(F.sha2("leaf", 256), F.col("siblings")) == F.col("root")).count()
    assert (wrong, forged) == (0, 0)


def test_row_digest_tells_rows_apart(spark):
    rows = [(1, "23", None), (12, "3", None), (1, "23", ""), (1, None, "23"), (None, None, "-")]
    table = spark.createDataFrame(rows, "a long, b string, c string")
    digests = {r[0] for r in table.select(merkle.row_digest(*map(F.col, table.columns))).collect()}
    assert len(digests) == len(rows)
    assert sha("1:12:23-") in digests


def test_empty_tables(spark):
    path = common.new_folder(spark)
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), path)
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    for found in (
        warc.read_warc(spark, path), periodic_runs.with_periodic_runs(docs),
        merkle.with_proofs(docs.withColumn("leaf", merkle.row_digest(F.col("text"))), "source", "doc_id"),
    ):
        assert found.count() == 0
