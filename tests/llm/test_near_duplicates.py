"""Near duplicates against all pairs compared by brute force."""

import random
import re
from itertools import combinations

import numpy as np
from offerlens.llm import near_duplicates as module
from offerlens.llm import words
from offerlens.llm.near_duplicates import components, near_duplicates
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    sets = {i: shingles(text, size) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(rng, words, share):
    return [rng.choice("stu") * 3 + str(rng.random()) if rng.random() < share else word for word in words]


def test_matches_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two", "Été a b c", "été a b c", "a b c d e f g h", "a b c d e f g h i"]
    for _ in range(12):
        original = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 300))]
        texts += [" ".join(edited(rng, original, rng.choice((0, 0.01, 0.03, 0.1)))) for _ in range(6)]
    hub = [f"h{i}" for i in range(200)]
    texts += [" ".join(hub)] * 30 + [" ".join(edited(rng, hub, 0.015)) for _ in range(40)]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component long")
    for size, percent in ((3, 85), (5, 80)):
        rows = near_duplicates(df, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows) and len(rows) == len(texts)


def test_letters_without_an_original(spark):
    # Made-up letters: a common text and a choice of optional paragraphs, so none is like all others.
    rng = random.Random(11)
    common = " ".join(f"c{i}" for i in range(200))
    paragraphs = [" ".join(f"p{k}x{i}" for i in range(14)) for k in range(10)]
    texts = {i: " ".join([common, *(p for p in paragraphs if rng.random() < 0.5)]) for i in range(150)}
    rows = near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 3, 85)


def test_components_of_a_long_chain(spark):
    ids = list(range(40))
    random.Random(3).shuffle(ids)
    links = [(min(x), max(x)) for x in zip(ids, ids[1:])] + [(100, 101)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in ids} | {100: 100, 101: 100}


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_large_group_is_compared_in_proportion(spark, monkeypatch):
    # Made-up near copies of one text, most of them too different from each other to be linked.
    compared = {}
    real = module.star_candidates

    def counting(members, hubs, percent):
        pairs = real(members, hubs, percent)
        compared[size] = compared.get(size, 0) + pairs.count()
        return pairs

    monkeypatch.setattr(module, "star_candidates", counting)
    original = [f"o{i}" for i in range(300)]
    for size in (100, 400):
        rng = random.Random(size)
        texts = {i: " ".join(edited(rng, original, 0.05)) for i in range(size)}
        module.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 3, 85).count()
    assert compared[400] <= 8 * max(compared[100], 50)


def test_linked_members_are_not_compared_again(spark, monkeypatch):
    # Made-up near copies of one text: 40 have 3 of its 300 words changed, and 4 have 14, too many to be linked,
    # but each of these changes stands in two of them.
    rounds = []
    real = module.star_candidates

    def listing(members, hubs, percent):
        rounds.append({r.doc_id for r in hubs.select("doc_id").distinct().collect()})
        return real(members, hubs, percent)

    monkeypatch.setattr(module, "star_candidates", listing)
    texts = {0: " ".join(f"o{k}" for k in range(300))}
    for i in range(1, 41):
        texts[i] = " ".join(f"o{k}x{i}" if k % 100 == 2 * i else f"o{k}" for k in range(300))
    for i in range(4):
        texts[41 + i] = " ".join(f"o{k}y" if k < 280 and k % 10 == 0 and k // 10 % 4 in (i, (i + 1) % 4) else f"o{k}" for k in range(300))
    rows = near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, 3, 85)
    assert len(rounds) > 1 and set().union(*rounds[1:]) <= {41, 42, 43, 44}


def test_pairs_that_differ_too_much_are_no_candidates(spark):
    # Made-up copies of one text, with 3 or 20 of its 300 words changed.
    words = [f"o{i}" for i in range(300)]
    changed = {1: 3, 2: 3, 3: 20, 4: 20, 5: 20}
    texts = {0: " ".join(words)} | {i: " ".join(f"{w}x{i}" if k % (300 // n) == i else w for k, w in enumerate(words)) for i, n in changed.items()}
    found = module.sketches(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 3)
    parities = F.when(F.col("doc_id") != 5, F.col("parities")).alias("parities")
    members = found.selectExpr("1L AS band", "doc_id", "n_shingles", "6L AS count", "doc_id AS component", "n_shingles AS common", "parities")
    members = members.select("band", "doc_id", "n_shingles", "count", "component", "common", parities)
    pairs = module.star_candidates(members, members.where("doc_id = 0"), 85).collect()
    assert {(r.a, r.b) for r in pairs} == {(0, 1), (0, 2), (0, 5)}  # without parities, 5 is compared in full


def test_long_texts_are_hashed_like_short_ones(monkeypatch):
    data = np.frombuffer(" ".join(["Word", "é", "x" * 90, "a"] * 50).encode(), np.uint8)
    at = np.array([0, 0, 1000, len(data)])
    whole = words.words_of(data, at)
    monkeypatch.setattr(words, "BLOCK_BYTES", 64)
    cut = words.words_of(data, at)
    assert (whole.hashes == cut.hashes).all() and (whole.counts == cut.counts).all()
