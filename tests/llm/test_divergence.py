"""Differences between sources against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

from offerlens.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, term string, times int"


def plain(rows):
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = Counter(TERM.findall((text or "").translate(LOWER)))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        groups[lang or ""].add(source or "")
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (found[term] + 1) // total for term in kept}

        apart = lambda p, q: (p - q) ** 2 // q
        usual = shares(sum((counts[lang, source] for source in sources), Counter()))
        own = {source: shares(counts[lang, source]) for source in sources}
        for source in sources:
            pairs = [(-sum(apart(own[source][t], own[x][t]) for t in kept), x) for x in sources if x != source]
            above = [t for t in kept if counts[lang, source][t] and own[source][t] > usual[t]]
            terms = [(-apart(own[source][t], usual[t]), t) for t in above]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                yield from ((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1))


def test_matches_a_plain_count(spark):
    rng = random.Random(4)
    words = ["d'eau", "L'Eau", "eau,", "(eau)", "Été", "été", "a-b-a", "x y", "日本 語", "2024", "--", "ÀB", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = []
    for i in range(160):
        text = rng.choice((" ", "\t", "\n ", "\x0b")).join(rng.choice(words) for _ in range(rng.randrange(12)))
        rows.append((text, rng.choice(("fr", "fr", "en", None)), rng.choice(("a", "a", "a", "b", "é", None))))
    rows += [(None, "fr", "empty"), ("123 !", "fr", "signs"), ("rare", "xx", "one"), ("rare", "xx", "two"), ("Twice twice, (twice)", "fr", "b")]
    rows += [("in two, two", "yy", "s"), ("two. in", "yy", "t"), ("w" * 300_000 + " hot" * 5000, "fr", "a")] + [("copy text", "fr", "a")] * 4
    df = spark.createDataFrame([(1, *row, "x", 0) for row in rows], SCHEMA)
    got = [tuple(row) for row in source_divergence(df).collect()]
    assert sorted(got) == sorted(plain(rows))


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
