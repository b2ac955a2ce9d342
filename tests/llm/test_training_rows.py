"""Mixing, decontamination, packing and fingerprints: exact totals and round trips."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from offerlens.llm import decontamination, fingerprints, mixing, packing
from pyspark.sql import functions as F

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts(seed, count, most=400):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(most))) for _ in range(count)]


def test_targets():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 1.5, 2, 0).tolist() == [200, 250 / 3, 500 / 3]
    assert mixing.share_out([10, 1000], [3, 1], 1.5, 2, 0).tolist() == [20, 1495]
    assert mixing.share_out([100, 300], [1, 1], 1.5, 2, 1).tolist() == [200, 400]
    assert mixing.share_out([0, 0], [3, 1], 1.5, 2, 0).tolist() == [0, 0]


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, text, rng.choice(("a", "a", "a", "é", None)), 1) for i, text in enumerate(texts(3, 300))]
    rows += [(900, None, "a", 1), (901, "", "b", 1), (902, "one two three", "tiny", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    schedule, documents, sources = mixing.mix_sources(docs)
    sizes = {r.doc_id: r for r in documents.collect()}
    taken, slots = defaultdict(int), defaultdict(set)
    for row in schedule.collect():
        assert 0 <= row.first_word < row.first_word + row.words <= sizes[row.doc_id].size
        taken[row.doc_id] += row.words
        slots[row.slot].add(sizes[row.doc_id].place)
    assert len(sizes) == len(rows) and all(len(places) == 1 for places in slots.values())
    assert all(taken[i] <= 2 * row.size for i, row in sizes.items())
    for source in sources.collect():
        own = [i for i, row in sizes.items() if row.place == source.place]
        assert sum(sizes[i].size for i in own) == source.source_size
        assert sum(taken[i] for i in own) == int(source.target)


def test_mixed_documents_keep_every_document(spark):
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts(4, 60))] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert set(counts) == {row[0] for row in rows} and set(counts.values()) <= {1, 2} and 2 in counts.values()
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_mixed_documents_with_repeated_and_null_ids(spark):
    rows = [(i, text, "a") for i, text in enumerate(texts(14, 40))]
    rows += [(7, "one two three", "a")] * 3 + [(None, "four five", "a"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = {tuple(r)[:3]: r["count"] for r in mixing.mixed_documents(docs).groupBy(*docs.columns).count().collect()}
    assert set(counts) == set(rows)
    assert all(rows.count(row) <= count <= 2 * rows.count(row) for row, count in counts.items())


def test_best_fit_matches_a_plain_search():
    rng = random.Random(6)
    sizes = [rng.randrange(1, 65) for _ in range(500)]
    rows, room = [], []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [free for free in room if free >= sizes[piece]]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else 64) - sizes[piece])
    rows = packing.best_fit(sizes, 64)
    assert sorted(i for row in rows for i in row) == list(range(500))
    assert sorted(64 - sum(sizes[i] for i in row) for row in rows) == sorted(room)


@pytest.mark.parametrize("row_tokens", [16, 2048])
def test_packed_rows_give_every_text_back(spark, row_tokens):
    known = dict(enumerate([None, "", "<|endoftext|> é 漢字", *texts(5, 40)]))
    docs = spark.createDataFrame([(i, text, 0) for i, text in known.items()], "doc_id long, text string, n_tokens int")
    pieces = defaultdict(list)
    for row in packing.pack_tokens(docs, RANKS, row_tokens).collect():
        ids = np.frombuffer(row.tokens, np.uint16)
        assert len(ids) == row_tokens and row.segment_ends[-1] == row.n_tokens <= row_tokens
        assert (ids[row.n_tokens :] == 50256).all()
        cut = list(zip(row.segment_ends, row.segment_ends[1:]))
        assert row.position_resets == [a for (a, _), offset in zip(cut, row.doc_offsets) if not offset]
        for (a, b), doc, offset in zip(cut, row.doc_ids, row.doc_offsets, strict=True):
            pieces[doc].append((offset, ids[a:b].tolist()))
    encoder = packing.encoding(open(RANKS, "rb").read())
    assert set(pieces) == set(known)
    for doc, parts in pieces.items():
        ids = [x for _, part in sorted(parts) for x in part]
        assert ids[-1] == 50256 and encoder.decode(ids[:-1]) == (known[doc] or "")


def test_leaks(spark):
    item = "A train leaves Lyon with 120 passengers and at the next stop 35 of them get off before it goes on for 40 km"
    changed = item.replace("120", "300").replace("35", "77").replace("Lyon", "Oslo")
    mixed_up = item.replace("leaves", "quits").replace("stop", "place").replace("goes", "rolls")
    around = texts(8, 2, 100)
    docs = {1: f"{around[0]} {item} {around[1]}", 2: f"{around[0]} {changed}", 3: mixed_up, 4: around[1], 5: None, 6: ""}
    docs = spark.createDataFrame([(i, text, 0) for i, text in docs.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "Short one")], "item_id long, text string")
    found = decontamination.find_leaks(docs.drop("item_id"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (2, 7)]
    assert decontamination.find_leaks(docs.drop("item_id"), benchmark.limit(0)).count() == 0
    # One value of the question became two in the document, so it only looks alike.
    twice = "Ann has 5 apples and gives Bob all 5 apples so that he can bake 5 pies for Ann today"
    other = twice.replace("5", "6", 1).replace("5", "7", 1).replace("Ann", "Eve", 1)
    pair = spark.createDataFrame([(1, other), (2, twice)], "doc_id long, text string")
    held = decontamination.find_leaks(pair, spark.createDataFrame([(1, twice)], "item_id long, text string"))
    assert [r.doc_id for r in held.collect()] == [2]


def test_leaks_of_changed_questions(spark):
    item = "During a hike Tom counts 900 steps to the first hut and Eve needs half as many to reach the old bridge by noon"
    words = item.split()
    held = [
        " ".join([*words[:at], "other", *words[at + 1 :]]) for at in range(len(words))
    ] + [item.lower(), item.upper(), item.replace("900", "1,200").replace("Tom", "Mary Ann"), item.replace("first", "very first")]
    clean = [" ".join(words[::-1]), " ".join(words[:12]), item.replace("steps", "coins").replace("hut", "row").replace("half", "twice").replace("bridge", "wall")]
    around = texts(12, 1, 60)[0]
    rows = [(i, f"{around} {text} {around}") for i, text in enumerate(held + clean)]
    rows += rows[:1]  # a repeated row counts as the same document
    found = decontamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert sorted(r.doc_id for r in found.collect()) == list(range(len(held)))


def test_leaks_beside_variants(spark):
    item = "A train leaves Lyon with 120 passengers and at the next stop 35 of them get off before it goes on for 40 km"
    variants = [item.replace("120", a).replace("35", b).replace("Lyon", c) for a, b, c in (("300", "77", "Oslo"), ("90", "12", "Rome"))]
    docs = spark.createDataFrame([(1, " ".join([variants[0], item, variants[1]])), (2, " ".join(variants))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.consistent) for r in found) == [(1, 1.0), (2, 1.0)]


def test_leaks_of_short_questions_and_of_numbers(spark):
    short, numbers = "what is the boiling point", "Add 12 34 56 78 90 11 22 33 44 and 55"
    around = texts(8, 2, 100)
    rows = [(1, f"{around[0]} {short} {around[1]}"), (2, f"{around[0]} {numbers} {around[1]}"), (3, numbers.replace("56", "57")), (4, around[0])]
    benchmark = spark.createDataFrame([(1, short), (2, numbers)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2)]


def test_fingerprints(spark):
    words = texts(9, 1, 800)[0].split() + [f"x{i}" for i in range(400)]
    half = " ".join(words[: len(words) // 2] + [f"y{i}" for i in range(len(words) - len(words) // 2)])
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, half), (4, None), (5, ""), (6, "one")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {r.doc_id: r.p for r in df.select("doc_id", fingerprints.fingerprint("text").alias("p")).collect()}
    assert prints[1] == prints[2] and prints[4] == prints[5] and len({*prints.values()}) == 4
    pair = spark.createDataFrame([(prints[1], prints[3], prints[6])], "a string, b string, c string")
    near, far = pair.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c"))).first()
    assert abs(near - 1 / 3) < 0.15 and far < 0.05
    assert [tuple(r) for r in fingerprints.similar_documents(df).collect()] == [(1, 2)]


def test_long_white_space_comes_back(spark):
    texts_ = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 1_200_000, 3: "x \t" + " " * 150_000 + "é " + " " * 100_000}
    packed = packing.pack_tokens(spark.createDataFrame([*texts_.items()], "doc_id long, text string"), RANKS)
    with open(RANKS, "rb") as file:
        encoder = packing.encoding(file.read())
    pieces = defaultdict(dict)
    for row in packed.collect():
        ids = np.frombuffer(row.tokens, np.uint16)
        for i, (doc_id, offset) in enumerate(zip(row.doc_ids, row.doc_offsets, strict=True)):
            pieces[doc_id][offset] = ids[row.segment_ends[i] : row.segment_ends[i + 1]]
    for doc_id, text in texts_.items():
        ids = np.concatenate([pieces[doc_id][offset] for offset in sorted(pieces[doc_id])])
        assert ids[-1] == encoder.n_vocab and encoder.decode(ids[:-1].tolist()) == text


def test_white_space_is_split_as_in_one_piece(monkeypatch):
    with open(RANKS, "rb") as file:
        encoder = packing.encoding(file.read())
    text = "one" + " " * 40 + "two\n\n\n\n\n\n" + " " * 9 + "!" + " " * 8
    monkeypatch.setattr(packing, "LONG_SPACE", 5)
    monkeypatch.setattr(packing, "LONG_SPACES", packing.regex.compile(r"\p{White_Space}{5,}"))
    assert list(packing.encoded(encoder, text)) == encoder.encode_ordinary(text)
