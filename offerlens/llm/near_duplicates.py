"""Near-duplicate documents: groups of texts linked by the Jaccard similarity of their shingles.

Documents with the same shingles form one class. The least member stands for its class in
everything that follows. One-permutation hashing splits the range of hash values into bins and
keeps the least shingle of each; empty bins borrow from others by a fixed sequence of bins (an
optimal densification). Representatives that agree on a band of bins share a bucket. Members that
share too few shingles with all others together have no partner and leave. A bucket is first
searched as stars around the few members that share most buckets with others, which in a group of
edited copies is the original, so candidates grow with the members and not with their pairs. Members
that are still outside the largest group of their bucket become hubs in turn, until every pair of a
bucket is linked, directly or through others, or ruled out. Every candidate is confirmed on
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import read_table, stored
from offerlens.llm.words import BASE, Words, blocks, distinct, mixed, shingles_of, words_of

BINS, BANDS, ROWS = 256, 42, 6
#: Hubs of a bucket in the first round, how many times more each later round has, and the most in any round.
HUBS, MORE_HUBS, MOST_HUBS = 2, 8, 999
#: Members of a bucket that one task compares with the hubs at a time, about.
BLOCK_MEMBERS = 512
#: 64-bit numbers in the parities of a text's shingles.
PARITY_WORDS = 16


def bin_minima(sets: Words) -> np.ndarray:
    """The least hash of each bin, one row per text; ``sets`` holds sorted distinct hashes."""
    bins = (sets.hashes >> np.uint64(56)).astype(np.int64)
    keys = sets.owners * BINS + bins
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    minima = np.zeros(len(sets.counts) * BINS, np.uint64)
    filled = np.zeros(len(minima), bool)
    minima[keys[first]], filled[keys[first]] = sets.hashes[first], True
    empty = np.flatnonzero(~filled & np.repeat(sets.counts > 0, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        probe = mixed((empty % BINS).astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        source = empty // BINS * BINS + probe.astype(np.int64)
        found = filled[source]
        minima[empty[found]] = minima[source[found]]
        empty = empty[~found]
    return minima.reshape(-1, BINS)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each text and band; texts with the same minima in a band have the same key."""
    banded = minima[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    factors = mixed(np.arange(1, ROWS + 1, dtype=np.uint64))
    return mixed((banded * factors).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(BASE))


def parities(sets: Words) -> np.ndarray:
    """For each text and each of PARITY_WORDS * 64 groups of shingles one bit: whether the text has an odd number of them.

    A shingle that only one of two texts has changes one bit, so they differ in at least as many shingles as bits.
    """
    bits = np.zeros(len(sets.counts) * PARITY_WORDS, np.uint64)
    groups = sets.hashes % np.uint64(PARITY_WORDS * 64)
    np.bitwise_xor.at(bits, sets.owners * PARITY_WORDS + (groups >> np.uint64(6)).astype(np.int64), np.uint64(1) << (groups & np.uint64(63)))
    return bits.reshape(-1, PARITY_WORDS)


def set_sums(sets: Words, salt: int) -> np.ndarray:
    sums = np.zeros(len(sets.hashes) + 1, np.uint64)
    np.cumsum(mixed(sets.hashes + np.uint64(salt)), out=sums[1:])
    return (sums[sets.ends] - sums[sets.ends - sets.counts]).view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the key of the shingle set in two halves, the keys of its bands, and its parities."""

    def lists(rows: np.ndarray) -> pa.Array:
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.view(np.int64).ravel()))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data, at in blocks(batch["text"]):
                sets = distinct(shingles_of(words_of(data, at), words))
                ids = batch["doc_id"].slice(place.start, len(sets.counts))
                columns = [ids, pa.array(sets.counts), pa.array(set_sums(sets, 1)), pa.array(set_sums(sets, 2))]
                columns += [lists(band_keys(bin_minima(sets))), lists(parities(sets))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "key2", "bands", "parities"])

    schema = "doc_id long, n_shingles long, key long, key2 long, bands array<long>, parities array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def star_candidates(members: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of a hub and a member of its bucket that are in different components.

    Pairs are left out if one has too few shingles to share ``percent`` percent with the other, or too
    few in ``common`` with all others, or if their parities show that they differ in too many.
    """
    parts = F.ceil(F.col("count") / BLOCK_MEMBERS)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
    spread = hubs.select(
        "band", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
        F.col("doc_id").alias("hub"), F.col("component").alias("hub_component"), F.col("n_shingles").alias("hub_shingles"),
        F.col("common").alias("hub_common"), F.col("parities").alias("hub_parities"),
    )
    fewer, more = F.least("n_shingles", "hub_shingles"), F.greatest("n_shingles", "hub_shingles")
    enough = (100 + percent) * F.least("common", "hub_common") >= percent * (fewer + more)
    changed = (F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("hub_parities")[i])) for i in range(PARITY_WORDS))
    alike = F.coalesce((100 + percent) * sum(changed, F.lit(0)) <= (100 - percent) * (fewer + more), F.lit(True))
    apart = F.col("component") != F.col("hub_component")
    pairs = dealt.join(spread, ["band", "part"]).where(apart & (100 * fewer >= percent * more) & enough & alike)
    return pairs.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def linked(docs: DataFrame, representatives: DataFrame, words: int, percent: int) -> DataFrame:
    """``id`` and ``component`` of the representatives that are linked with others.

    In each round the hubs of a bucket are compared with all its other members. The members of its
    largest component are linked already, so only those outside it become hubs, and a bucket is
    done when each of them has been one. Members stay one row each, with the list of their buckets.
    """
    banded = representatives.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("count"), F.min("n_shingles").alias("smallest")).where("count > 1")
    sizes = banded.join(stored(shared, "buckets"), "band").groupBy("doc_id", "n_shingles").agg(
        F.min("smallest").alias("smallest"), (-F.sum("count")).alias("turn")
    )
    partners = with_partner(docs, stored(sizes, "sharing"), words, percent)
    known = representatives.select("doc_id", "parities").join(partners, "doc_id").groupBy("doc_id").agg(
        F.max("common").alias("common"), F.min("turn").alias("turn"), F.min("parities").alias("parities"), F.max("parities").alias("last")
    )
    # Parities of an id that stands for several texts rule nothing out.
    known = known.withColumn("parities", F.when(F.col("parities") == F.col("last"), F.col("parities"))).drop("last")
    members = stored(representatives.select("doc_id", "n_shingles", "bands").join(known, "doc_id"), "members")
    labelled = members.withColumn("component", F.col("doc_id"))
    most, compared, done, found = HUBS, None, None, None
    by_turn = Window.partitionBy("band").orderBy("turn", "doc_id")
    while True:
        placed = labelled.withColumn("band", F.explode("bands")).drop("bands")
        outside = outside_largest(placed)
        if done is not None:
            outside = outside.join(done, ["band", "doc_id"], "left_anti")
        hubs = outside.withColumn("rank", F.rank().over(by_turn)).where(F.col("rank") <= most)
        hubs = stored(hubs.select("band", "doc_id", "count", "component", "n_shingles", "common", "parities"), "hubs")
        if found is not None and hubs.isEmpty():
            return found
        done = hubs.select("band", "doc_id") if done is None else done.union(hubs.select("band", "doc_id"))
        candidates = star_candidates(placed.join(hubs.select("band", "count").distinct(), "band"), hubs, percent)
        if compared is not None:
            candidates = candidates.join(compared, ["a", "b"], "left_anti")
        candidates = stored(candidates, "candidates")
        compared = candidates if compared is None else compared.union(candidates)
        links = stored(confirmed(docs, candidates, words, percent), "links")
        if found is None:
            found = components(links)
        elif not links.isEmpty():
            found = components(links.union(found.where("id != component").select("component", "id").toDF("a", "b")))
        # Small components go first: once they have been compared, only one large component is left.
        sizes = found.groupBy("component").agg(F.count("*").alias("turn"))
        labels = found.join(sizes, "component").select(F.col("id").alias("doc_id"), "component", "turn")
        labelled = members.drop("turn").join(labels, "doc_id", "left").withColumns(
            {"component": F.coalesce("component", "doc_id"), "turn": F.coalesce("turn", F.lit(1))}
        )
        labelled = stored(labelled, "labelled")
        most = min(most * MORE_HUBS, MOST_HUBS)


def outside_largest(placed: DataFrame) -> DataFrame:
    """The members outside the largest component of their bucket, with the number of its members in ``count``."""
    largest = F.max(F.struct("turn", "component"))["component"].alias("largest")
    buckets = placed.groupBy("band").agg(
        F.count("*").alias("count"), F.min("component").alias("least"), F.max("component").alias("last"), largest
    )
    buckets = buckets.where("least < last").select("band", "count", "largest")
    return placed.join(buckets, (placed["band"] == buckets["band"]) & (F.col("component") != F.col("largest"))).drop(buckets["band"], "largest")


def with_partner(docs: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``sizes`` whose ``doc_id`` may share ``percent`` percent of all shingles with another one.

    ``smallest`` is the least number of shingles in the buckets of a member, and ``common``, which is
    added, the number of its shingles that stand in any other member.

    Sets of x and y shingles need percent / (100 + percent) * (x + y) in common. A member has no more in
    common with another than the shingles that stand in any other member, and y is at least ``percent``
    percent of x and the size of the smallest member of its buckets. So every shingle is counted
    once, whatever the number of pairs.
    """

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data, at in blocks(batch["text"]):
                sets = distinct(shingles_of(words_of(data, at), words))
                owners = batch["doc_id"].slice(place.start, len(sets.counts)).take(pa.array(sets.owners))
                yield pa.RecordBatch.from_arrays([owners, pa.array(sets.hashes.view(np.int64))], ["doc_id", "shingle"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(sizes.select("doc_id"), "doc_id", "left_semi")
    holders = texts.mapInArrow(list_shingles, "doc_id long, shingle long").groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    own = holders.where("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("own"))
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    partner = F.greatest(percent * F.col("n_shingles"), 100 * F.col("smallest"))
    enough = 100 * (100 + percent) * common >= percent * (100 * F.col("n_shingles") + partner)
    return stored(sizes.join(own, "doc_id", "left").where(enough).select("doc_id", "turn", common.alias("common")), "with-partner")


def confirmed(docs: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """The candidates whose full shingle sets share at least ``percent`` percent of their union."""

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data, at in blocks(batch["text"]):
                sets = distinct(shingles_of(words_of(data, at), words))
                each = np.split(sets.hashes, sets.ends[:-1])
                ids = batch["doc_id"].slice(place.start, len(each))
                yield pa.RecordBatch.from_arrays([ids, pa.array([x.tobytes() for x in each])], ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    wanted = stored(candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    sets = stored(texts.mapInArrow(shingle_sets, "doc_id long, shingles binary"), "shingles")
    paired = candidates.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")
    return paired.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id that can be reached from it, for all ids in ``links``.

    In each round every node joins its least neighbour, and that one's least neighbour, until no
    links between different nodes are left; the number of rounds grows with the logarithm of the
    longest chain.
    """
    edges = stored(links.toDF("u", "v").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct(), "labels")
    while not edges.isEmpty():
        step = stored(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("to")), "steps")
        jump = step.join(step.toDF("to", "least"), "to").select("u", "least")
        jump = stored(jump, "jumps")
        moved = edges.join(jump, "u").select(F.col("least").alias("from"), "v")
        moved = moved.join(jump.toDF("v", "to"), "v").where(F.col("from") != F.col("to"))
        edges = stored(moved.select(F.col("from").alias("u"), F.col("to").alias("v")).distinct(), "edges")
        renamed = labels.join(jump.toDF("component", "least"), "component", "left")
        labels = stored(renamed.select("id", F.coalesce("least", "component").alias("component")), "labels")
    return labels


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of ``words``-word shingles share ``percent`` percent of
    their union; a text with fewer words is one shingle. ``component_id`` is the least id that
    links lead to, and ``kept`` marks that document. Texts without words, null ones included,
    are linked with nothing. ``doc_id`` is a whole number; repeated rows belong together.
    """
    sketched = stored(sketches(docs, words), "sketches")
    classes = sketched.where("n_shingles > 0").groupBy("key", "key2", "n_shingles").agg(F.min("doc_id").alias("first"))
    classes = stored(classes, "classes")
    representatives = sketched.select("doc_id", "n_shingles", "bands", "parities").join(
        classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"
    )
    found = linked(docs, representatives, words, percent)
    reached = stored(
        classes.join(found.withColumnRenamed("id", "first"), "first", "left").select(
            "key", "key2", "n_shingles", F.coalesce("component", "first").alias("component")
        ),
        "reached",
    )
    joined = sketched.drop("bands", "parities").join(reached, ["key", "key2", "n_shingles"], "left")
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)
