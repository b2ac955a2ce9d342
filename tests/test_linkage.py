"""Repost clusters and near-duplicate pairs against brute force on rows built by the test."""

import itertools
import random
import re

from offerlens.operators.linkage import near_duplicate_descriptions, repost_clusters

CLEAN = "id string, description string, company_name string, title string, city string"


def brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows if r[0] is not None}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for oid, desc, company, title, city in rows:
        if oid is None:
            continue
        if desc is not None and desc.strip():
            groups.setdefault(("d", desc.strip()), []).append(oid)
        if company and title is not None and city:
            groups.setdefault(("p", company, title, city), []).append(oid)
    for members in groups.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = {}
    for oid in parent:
        comp.setdefault(find(oid), []).append(oid)
    out = {}
    for members in comp.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_repost_clusters(spark):
    rows = [
        ("a1", "Same text", "Acme", "Dev", "Paris"),
        ("a2", "  Same text\t", "Other", "Dev", "Lyon"),       # same stripped text as a1
        ("a3", "different", "Other", "Dev", "Lyon"),           # same post as a2: chains to a1
        ("a4", "", "", "Dev", "Paris"),                       # empty text and blank employer: alone
        ("a5", "   ", "", "Dev", "Paris"),                    # blank text: alone
        ("a6", None, "Acme", None, "Paris"),                  # null title: no post link
        ("a7", "x", "Acme", "Dev", ""),                       # blank city: no post link
        ("a8", "chain end", "Zed", "Ops", "Nice"),
        ("a9", "chain end", "Zed", "Ops", "Nice"),
        (None, "Same text", "Acme", "Dev", "Paris"),          # null id: left out
    ]
    got = {r.id: (r.cluster_id, r.cluster_size) for r in repost_clusters(spark.createDataFrame(rows, CLEAN)).collect()}
    assert got == brute_clusters(rows)
    assert got["a3"] == ("a1", 3)


def test_repost_clusters_random(spark):
    rnd = random.Random(5)
    rows = [(f"o{i:03d}", rnd.choice(["t1", "t2", "t3", " ", None] + [f"u{i}"] * 5),
             rnd.choice(["A", "B", ""]), rnd.choice(["x", "y", None]), rnd.choice(["P", "L", ""])) for i in range(120)]
    got = {r.id: (r.cluster_id, r.cluster_size) for r in repost_clusters(spark.createDataFrame(rows, CLEAN)).collect()}
    assert got == brute_clusters(rows)


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if len(words) < width:
        return None
    return {" ".join(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_near_duplicates_against_brute_force(spark):
    rnd = random.Random(11)
    vocab = [f"mot{i}" for i in range(300)]
    base = [" ".join(rnd.choice(vocab) for _ in range(80)) for _ in range(6)]
    rows = []
    for i, text in enumerate(base):
        words = text.split()
        rows.append((f"b{i}a", text))
        rows.append((f"b{i}b", text.upper() + " !"))                      # same words, other case
        changed = list(words)
        changed[40] = "autre"
        rows.append((f"b{i}c", " ".join(changed)))                       # one word changed
        rows.append((f"b{i}d", " ".join(words[:60])))                    # a shorter prefix
    rows += [("s1", "trop court"), ("s2", None), ("s3", "")]
    df = spark.createDataFrame(
        [(oid, d, "", None, "") for oid, d in rows], CLEAN)
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicate_descriptions(df).collect()}
    sets = {oid: shingles(d) for oid, d in rows if shingles(d) is not None}
    for a, b in itertools.combinations(sorted(sets), 2):
        true = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if true >= 0.9:
            assert (a, b) in got, (a, b, true)
        if (a, b) in got:
            assert true >= 0.7
            assert abs(got[(a, b)] - true) <= 0.1
    assert all(a < b for a, b in got)
