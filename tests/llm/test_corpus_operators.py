"""Corpus operators against plain restatements of what they compute, on small rows that include odd ones."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.llm import chat, common, decontamination, language_model, packing, personal_data, quality, sharding, simhash, token_counts, token_files
from vitrine.llm.token_ids import IdEncoder

SCHEMA = "doc_id long, text string, lang string, key string"  # a column with a name that operators use themselves
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def path(name):
    return os.path.join(TOKENIZERS, name)


def prose(n, seed):
    words = ["river", "stone", "Étude", "cloud", "amber", "the", "of", "quiet", "and", "lantern", "seven", "Haus", "marble", "x²"]
    rnd = random.Random(seed)
    return " ".join(rnd.choice(words) + rnd.choice(["", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(5 + 7 * i, i), "en", "k") for i in range(30)]
    rows += [(100, None, None, None), (101, "", "en", None), (102, "\n \t", "en", None), (103, "one", "de", None), (None, "no id here", "en", None)]
    rows += [(200, rows[9][1], "en", None), rows[5], (201, "a  b\x1cc <|endoftext|> 🦄 d", "en", None), (202, prose(4000, 7), "en", None)]
    return common.stored(spark.createDataFrame(rows, SCHEMA))


def texts(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    folder = common.new_folder(spark)
    token_files.write_token_files(none, path("byte_bpe_50k.json"), folder)
    for found in (
        token_counts.with_token_counts(none, path("piece_bpe_32k.model")), packing.pack_documents(none, path("word_bpe_49k.json")),
        decontamination.contaminated(none, items), personal_data.with_personal_data(none, personal_data.train(none)),
        token_files.read_token_files(spark, folder), sharding.shard_documents(none, 4), quality.judge(none, labels),
        simhash.near_duplicates(none, 3, 2), language_model.score_documents(none, F.lit(False)),
    ):
        assert found.count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(docs, name):
    encoder = IdEncoder(path(name), memo=50)
    odd = ["a  b\n\n  c", "x\t y   z", "é́ ́e", "It's a'll\r\n ok ", "İI ΑΣ ς", "µª ÀÉÞ", "näive Ä", "<|endoftext|> <|startoftext|>x"]
    whole = [t for _, t in texts(docs)] + odd
    assert [x.tolist() for x in encoder.encode(whole)] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in whole]


def test_token_counts(docs):
    model = path("piece_bpe_32k.model")
    library = token_counts._processor(model)
    got = token_counts.with_token_counts(docs, model, limit=50, chunk=300, overlap=3).collect()
    for r in got:
        text = r["text"] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text)))
        assert r["over_limit"] == (r["n_tokens"] > 50)
    for text in ("🦄" * 400, "a" * 2000, " " * 900, "x y" * 500):
        assert token_counts.count_spliced(library, text, 100, 2) == len(library.encode(text))


def test_packing_is_whole_and_dense(docs):
    capacity = 256
    tokenizer = IdEncoder(path("word_bpe_49k.json"))
    got = packing.pack_documents(docs, path("word_bpe_49k.json"), capacity).collect()
    ids = [(i, [*tokenizer.tokenizer.encode(t, add_special_tokens=False).ids, 0]) for i, t in texts(docs)]
    want = Counter((i, n, s, len(x[s : s + capacity])) for i, x in ids for n, s in enumerate(range(0, len(x), capacity)))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == -(-sum(len(x) for _, x in ids) // capacity)


def fewest_bins(items, capacity):
    best = len(items)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] >= items[i] and bins[b] not in bins[:b]:
                go(i + 1, [*bins[:b], bins[b] - items[i], *bins[b + 1 :]])
        go(i + 1, [*bins, capacity - items[i]])

    go(0, [])
    return best


def test_bin_completion_finds_the_optimum():
    rnd = random.Random(3)
    for _ in range(150):
        capacity = rnd.choice([10, 20, 37])
        items = sorted((rnd.randint(capacity // 5, capacity // 2 + 2) for _ in range(rnd.randint(1, 10))), reverse=True)
        plan = packing.complete_bins(Counter(items), capacity, effort=3000)
        used = Counter()
        for filling, copies in plan:
            assert sum(x * n for x, n in filling) <= capacity
            for x, n in filling:
                used[x] += n * copies
        assert used == Counter(items)
        assert sum(c for _, c in plan) == fewest_bins(items, capacity)


def test_token_files_round_trip(spark, docs):
    folder = common.new_folder(spark)
    token_files.write_token_files(docs, path("byte_bpe_50k.json"), folder, end_id=50256, files=3)
    rows = token_files.read_token_files(spark, folder).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    tokenizer = IdEncoder(path("byte_bpe_50k.json")).tokenizer
    start = 0
    for r, (doc_id, text) in zip(rows, sorted(texts(docs), key=lambda x: (x[0] is not None, x[0] or 0, x[1])), strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 50256]
        assert (r["doc_id"], r["start"], r["n_tokens"], r["ids"]) == (doc_id, start, len(ids), ids)
        assert r["crc"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)
    found = token_files.read_token_files(spark, folder).where("doc_id = 7")
    assert "EqualTo(doc_id,7)" in found._jdf.queryExecution().executedPlan().toString() and found.count() == 1


def test_contamination_finds_edited_copies_only(spark):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(30)] for _ in range(6)]
    edited = [w if i % 11 != 5 else word() for i, w in enumerate(items[1])]
    filler = lambda: [word() for _ in range(60)]
    rows = [
        (1, " ".join(filler() + items[0] + filler())), (2, " ".join(filler() + edited + filler()).upper()), (3, " ".join(filler())),
        (4, " ".join(filler() + items[2][:12] + filler())), (5, None), (6, ""), (7, " ".join([*items[3], *filler(), *items[3], *items[4]])), (None, " ".join(items[0])),
    ] + [(100 + i, " ".join(filler() + items[5])) for i in range(40)]
    table = spark.createDataFrame([*enumerate(map(" ".join, items)), (50, None), (51, ""), (None, "x")], "item_id long, text string")
    for width in (256, 1):
        got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), table, width=width).collect()}
        assert got == {(1, 0), (2, 1), (7, 3), (7, 4)} | {(100 + i, 5) for i in range(40)}


def test_contamination_finds_copies_with_changes_anywhere(spark):
    # Made-up items; each document holds an item with every fifth or sixth word changed, or with a word added after every fourth.
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(n)] for n in (25, 15, 19, 38, 7)]
    changed = [{4, 9, 14, 20}, {5, 10}, {4, 9, 14}, {5, 10, 16, 21, 27, 32}, {3}]
    copies = [[word() if i in at else w for i, w in enumerate(item)] for item, at in zip(items, changed, strict=True)]
    copies.append([x for i, w in enumerate(items[0]) for x in ([w, word()] if i % 4 == 3 else [w])])
    rows = [(i, " ".join([word() for _ in range(50)] + c + [word() for _ in range(50)])) for i, c in enumerate(copies)]
    table = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 0)}


@pytest.mark.parametrize("width", [256, 1])
def test_only_rows_with_benchmark_items_are_dropped(spark, width):
    # Made-up items and documents.
    items = [prose(30, 1), prose(30, 2)]
    rows = [(1, f"so {items[0]} it is"), (1, "clean"), (None, items[1]), (None, "clean too"), (2, None), (2, "")]
    table = spark.createDataFrame([(1, items[0]), (1, items[1]), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontamination.without_copies(docs, table, width=width).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "clean"), (None, "clean too"), (2, None), (2, "")])


def test_contamination_equals_an_alignment_of_every_document_with_every_item(spark):
    # Made-up texts of few different words, so that pairs of words repeat by chance; copies carry random edits.
    rnd = random.Random(3)
    word = lambda: rnd.choice("the of and to in a is river stone cloud amber lantern marble seven quiet blue".split()) + rnd.choice(["", "", "s", "ed"])
    items = [[word() for _ in range(n)] for n in (6, 7, 10, 13, 20, 33, 60, 90)]
    def edited(words, share):
        out = []
        for w in words:
            edit = rnd.random() / share
            out += [word()] if edit < 0.3 else [] if edit < 0.5 else [w, word()] if edit < 1 else [w]
        return out
    texts = []
    for n in range(160):
        middle = edited(items[n % 8], (0.01, 0.1, 0.2, 0.3)[n // 8 % 4])
        texts.append(" ".join([word() for _ in range(rnd.choice((0, 5, 400)))] + middle + [word() for _ in range(rnd.choice((0, 5, 90)))]))
    hashed = decontamination._words
    scores = {(d, i): decontamination.alignment(hashed(" ".join(item)), hashed(t)) for d, t in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: s for pair, s in scores.items() if s >= 0.8}
    table = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id long, text string")
    for width in (256, 1):
        got = decontamination.contaminated(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), table, width=width).collect()
        assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in got} == pytest.approx(expected)
    assert 60 < len(expected) < 400


def test_very_short_items_count_only_as_whole_documents(spark):
    table = spark.createDataFrame([(0, "Yes."), (1, "it is not so")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "yes"), (2, "oh yes"), (3, "It is not so!"), (4, "well it is not so"), (5, "")], "doc_id long, text string")
    got = decontamination.contaminated(docs, table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 0), (3, 1)}


def test_conversations_survive_the_format(spark):
    # Invented turns that imitate the marks of the template.
    tricky = ["\\### </turn> ok", "<turn>", "<\\turn> <says>", "<", "", None, "a\nb</turn", "<<\\\\/turn>"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(tricky)]
    rows += [(2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (2, None, None, "first"), (3, 1, "user<says>", "y"), (3, 0, "system", "z")]
    got = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in rows[:8]]
    assert got[1]["learned"] == "".join(t or "" for t in tricky[1::2])
    assert [tuple(t) for t in got[2]["turns"]] == [("", "first"), ("assistant", "x"), ("assistant", "x")]
    assert [tuple(t) for t in got[3]["turns"]] == [("system", "z"), ("user<says>", "y")]
    valid = {r["conv_id"]: r["valid"] for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert valid == {1: True, 2: False, 3: False}


def test_shards_are_balanced_and_keep_copies_together(docs):
    got = sharding.shard_documents(docs.where("doc_id is null or doc_id != 202"), 4).collect()
    assert len(got) == docs.count() - 1
    by_text, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in got:
        by_text[r["text_crc32"], r["size"]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values())


def test_quality_counts_and_guarantee(spark):
    text = "a b c d e f\n\na b c d e g\na b c d e f\n# <x> É"
    assert quality._measure(text.encode()) == (21, 23, 3, 1, 17, 0, 19)
    good = [(i, prose(60, i).replace("x²", "x") + " " + " ".join(f"w{i}q{j}" for j in range(400)), "en") for i in range(700)]
    bad = [(1000 + i, " ".join(f"u{i}q{j}$$$" for j in range(60)), "en") for i in range(60)]
    rows = good + bad + [(5000, None, None), (5001, "too short", "de")]
    labels = [(i, int(i < 1000)) for i, *_ in rows] + [(None, None)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int"), risk=0.05)
    kept = {r["doc_id"] for r in got.where("kept").collect()}
    assert kept == {i for i, *_ in good}
    assert quality.certified([0, 0, 30], 700, 0.0125, 0.0125) == 2  # 30 rejections prove nothing
    assert quality.certified([0], 100, 0.01, 0.05) == 0  # nor do 100 documents
    assert quality.at_most(2, 2000, 0.001) == pytest.approx(sum(math.comb(2000, k) * 0.001**k * 0.999 ** (2000 - k) for k in range(3)))


def test_near_duplicates_match_all_pairs(spark):
    rnd = random.Random(9)
    base = [rnd.getrandbits(64) for _ in range(40)]
    codes = set(base)
    for c in base:
        for _ in range(5):
            c ^= (1 << rnd.randrange(64)) | (1 << rnd.randrange(64))
            codes.add(c)
    codes |= {0, 3, 1 << 63}
    parent = {c: c for c in codes}

    def root(c):
        while parent[c] != c:
            c = parent[c]
        return c

    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= 2:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    found = simhash.components(simhash.near_links(spark.createDataFrame([(signed(c),) for c in codes], "code long"), 2))
    got = {r["node"]: r["root"] for r in found.collect()}
    groups = defaultdict(set)
    for c in codes:
        groups[got.get(signed(c), signed(c))].add(root(c))
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len({root(c) for c in codes})


def test_fingerprints_of_odd_texts(docs):
    from xxhash import xxh64_intdigest

    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs, 3, 2).collect()}
    assert {rows[i]["fingerprint"] for i in (100, 101, 102)} == {0}
    assert rows[103]["fingerprint"] & (2**64 - 1) == xxh64_intdigest(b"one", 42)
    assert rows[200]["component_id"] == 9 and rows[102]["component_id"] == 100
    words = texts(docs.where("doc_id = 4"))[0][1].encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert rows[4]["fingerprint"] & (2**64 - 1) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_personal_data_base_spans(spark):
    # Invented addresses and numbers.
    tricky = [
        "a@b.cd%x@y.z, é me@host.example.org", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255", "4111 1111-1111 1111 and 4111111111111112",
        "+1 (017) 555-7713 +12 +1-2-3-4-5-6-7-8-9-0-1-2-3-4-5-6", "1" * 5000, "a" * 5000 + "@", "a.b" * 2000, "x@y" + ".z" * 4000, None, "",
    ]
    got = personal_data.with_personal_data(spark.createDataFrame(list(enumerate(tricky)), "doc_id long, text string"), None)
    spans = {r["doc_id"]: [(s["kind"], (tricky[r["doc_id"]] or "")[s["start"] : s["end"]]) for s in r["personal"]] for r in got.collect()}
    assert spans[0] == [("email", "a@b.cd"), ("email", "%x@y.z"), ("email", "me@host.example.org")]
    assert spans[1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "010.0.0.255")]
    assert spans[2] == [("card", "4111 1111-1111 1111")]
    assert spans[3] == [("phone", "+1 (017) 555-7713")]
    assert spans[4] == spans[5] == spans[6] == spans[8] == spans[9] == [] and len(spans[7]) == 1
    clean = got.select("doc_id", personal_data.redacted(F.col("text"), F.col("personal")).alias("t")).collect()
    assert clean[0]["t"] == "[email][email], é [email]" and clean[8]["t"] is None


@pytest.mark.parametrize("trained", [False, True])
def test_disguised_addresses_and_local_numbers_are_found(spark, trained):
    # Invented addresses, numbers and credentials, with lookalikes.
    cases = {
        "write to jane (at) example.org.": ["jane (at) example.org"], "or jane[at]mail.example.org now": ["jane[at]mail.example.org"],
        "ring 415-555-0199 today": ["415-555-0199"], "(415) 555-0199": ["(415) 555-0199"], "call me on 415 555 0199": ["415 555 0199"],
        "we met (at) noon": [], "rows 250 300 4000": [], "order 415-555-0199": [], "115-055-0199": [], "415-555-0199-22": [],
        "token = abcdefghij0123456789": ["abcdefghij0123456789"],
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    model = personal_data.train(docs) if trained else None
    for r, (text, spans) in zip(personal_data.with_personal_data(docs, model).orderBy("doc_id").collect(), cases.items(), strict=True):
        assert [text[s["start"] : s["end"]] for s in r["personal"]] == spans


def test_trained_trees_find_unlisted_secrets(spark):
    # Invented credentials; lookalikes are long words.
    code = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(i, f'word token = "{code(i)}" more 10.0.0.{i % 250} and 4111 1111 1111 {i:04} end') for i in range(900)]
    rows += [(5000, f"left {code(5000)} alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.train(docs)
    found = personal_data.with_personal_data(docs.where("doc_id = 3"), model).first()["personal"]
    assert "secret" in {s["kind"] for s in found} and "secret" in model.thresholds


def test_rare_kinds_are_counted_over_all_documents(spark):
    # Invented credentials, in one of twenty texts; the numbers are made up too.
    code = lambda i: f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}"' if i % 20 == 0 else ""
    rows = [(i, f"word {code(i)} more 10.0.0.{i % 250} and 4111 1111 1111 {i:04} end") for i in range(2000)]
    assert "secret" in personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"), sample=300).thresholds


def test_language_model_scores(docs):
    got = {(r["doc_id"], r["n_tokens"]): r for r in language_model.score_documents(docs, F.col("doc_id") % 5 == 0, shards=3).collect()}
    rows = [(i, i is None or i % 5 == 0, [*t.encode().lower().split(), None]) for i, t in texts(docs)]
    pairs = lambda w: list(zip([0, *w], w, strict=False))
    trained = [w for _, out, w in rows if not out]
    words, both = Counter(x for w in trained for x in w), Counter(p for w in trained for p in pairs(w))
    ends, total, few = Counter(w for _, w in both), Counter(), defaultdict(lambda: [0, 0, 0])
    for (h, _), n in both.items():
        total[h] += n
        few[h][min(n, 3) - 1] += 1
    times = lambda counts: [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    off, low = language_model.discounts(times(both)), language_model.discounts(times(ends))
    spare = sum(low[min(n, 3)] for n in ends.values()) / (len(words) + 1)
    below = lambda w: (max(0, ends[w] - low[min(ends[w], 3)]) + spare) / len(both)
    p = lambda h, w: (both[h, w] - off[min(both[h, w], 3)] + sum(a * b for a, b in zip(off[1:], few[h], strict=True)) * below(w)) / total[h] if total[h] else below(w)
    assert sum(p(b"the", w) for w in words) + p(b"the", b"unseen") == pytest.approx(1)
    n = sum(words.values())
    for i, out, w in rows:
        r = got[i, len(w)]
        assert (r["held_out"], r["n_known"], r["train_tokens"]) == (out, sum(words[x] > 0 for x in w), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((words[x] + 0.1) / (n + 0.1 * (len(words) + 1))) for x in w))
        assert r["score"] == pytest.approx(sum(math.log10(p(h, x)) for h, x in pairs(w)))


def test_lists_of_documents_are_spread(spark):
    rows = spark.range(40, numPartitions=4).select("id", F.lit(False), F.lit("a b").cast("binary"))
    dealt = rows.mapInArrow(lambda batches: language_model._blocks(batches, 4, language_model.word_hashes([])), language_model._DEALT)
    assert {r["shard"] for r in dealt.where("ids is not null").collect()} == {4, 5, 6, 7}


def test_one_text_of_each_group_stays(spark):
    import corpus_pipeline

    a, b, c = (prose(80, seed) for seed in (1, 2, 3))
    rows = [(1, a), (2, a), (3, b), (3, b), (4, a), (4, c), (5, b), (6, c), (7, None), (7, ""), (8, " "), (None, a)]
    docs = common.stored(spark.createDataFrame([(i, t, "en", "k") for i, t in rows], SCHEMA))
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"] or "") for r in kept.collect()) == Counter([(1, a), (3, b), (4, c), (7, ""), (None, a)])


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES:
        before, docs = docs, common.stored(step(spark, docs, folder))
        if name != "packing":
            assert docs.columns == before.columns
            assert docs.count() > 0.85 * before.count()
    assert docs.select("doc_id").distinct().count() > 500


def test_plain_words_share_the_model_of_the_file():
    encoder = IdEncoder(path("word_bpe_49k.json"))
    encoder.tokenizer.model.unk_token = "a"
    assert encoder.plain.model.unk_token == "a"
    word = "çaßÿ" + "".join(map(chr, range(0xDF, 0xF7)))
    assert encoder.encode([word])[0].tolist() == encoder.tokenizer.encode(word, add_special_tokens=False).ids
    encoder.forget()
    assert not encoder.known


def test_the_library_gets_few_words_at_once():
    sizes = []

    class Counted:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = IdEncoder(path("word_bpe_49k.json"))
    text = " ".join(f"word{i}" for i in range(10_000))
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer, encoder.plain = Counted(encoder.tokenizer), encoder.plain and Counted(encoder.plain)
    assert encoder.encode([text])[0].tolist() == expected
    assert max(sizes) <= 4096
