"""Linking offers that are reposts or near copies of one another.

Neither report ever emits all pairs of a group to find its links. Reposts link each offer
to the groups it belongs to (a bipartite offer-group graph, one edge per offer and key) and
find connected components by repeated min-label propagation. Near copies are found with
MinHash locality-sensitive hashing over distinct shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.session import work_dir

from offerlens.functions.text import ustrip


def _memberships(clean: DataFrame) -> DataFrame:
    """(id, group) edges: identical non-empty stripped descriptions, and equal
    (non-blank employer, non-null title, non-blank city)."""
    offers = clean.filter(F.col("id").isNotNull())
    desc = ustrip(F.col("description"))
    by_text = offers.filter(desc != "").select(
        "id", F.concat(F.lit("d"), F.sha2(desc, 256)).alias("grp")
    )
    same_post = offers.filter(
        (F.col("company_name") != "") & F.col("title").isNotNull() & (F.col("city") != "")
    ).select(
        "id",
        F.concat(F.lit("p"), F.sha2(F.to_json(F.array("company_name", "title", "city")), 256)).alias("grp"),
    )
    return by_text.unionByName(same_post)


def repost_clusters(clean: DataFrame) -> DataFrame:
    """Connected components of offers linked by identical description or by equal
    employer, title and city. ``cluster_id`` is the smallest id of the component.

    Each round gives every group the smallest label of its members, then every offer the
    smallest label of its groups; labels only decrease, so the loop ends, after about as many
    rounds as the longest chain of links, when no label changed. The labels are checkpointed
    every round to cut the growing lineage. A group holding a large share of offers is
    aggregated map-side; its label is checkpointed too, because adaptive execution splits the
    hot side of a join only if neither side is an aggregate.
    """
    work_dir(clean.sparkSession)
    offers = clean.filter(F.col("id").isNotNull()).select("id").distinct()
    edges = _memberships(clean).checkpoint(eager=True)
    labels = offers.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        group_label = edges.join(labels, "id").groupBy("grp").agg(F.min("label").alias("glabel")).checkpoint(eager=True)
        offer_best = edges.join(group_label, "grp").groupBy("id").agg(F.min("glabel").alias("best"))
        updated = (
            labels.join(offer_best, "id", "left")
            .select("id", F.least(F.col("label"), F.coalesce("best", "label")).alias("label"),
                    (F.col("best") < F.col("label")).alias("_changed"))
            .checkpoint(eager=True)
        )
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.select("id", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")


def words_of(text):
    """Maximal runs of Unicode letters and digits in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def shingle_hashes(words, width: int = 5):
    """Sorted distinct 64-bit hashes of the runs of ``width`` consecutive words.

    ``words`` must be a column of an earlier projection (see :func:`words_of`): expressions
    inside an array lambda are evaluated once per element, so an inlined tokenizer would be
    re-run for every shingle. Each shingle is hashed from its words directly (no shingle
    strings are built). Fewer than ``width`` words give null.
    """
    n = F.size(words)
    starts = F.sequence(F.lit(0), F.greatest(n - F.lit(width), F.lit(0)))
    hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + F.lit(j)) for j in range(width)]))
    return F.when(n >= width, F.array_sort(F.array_distinct(hashed)))


def near_duplicate_descriptions(
    clean: DataFrame,
    width: int = 5,
    min_similarity: float = 0.8,
    bands: int = 20,
    rows_per_band: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Pairs of offers (id_a < id_b) whose description shingle sets have a Jaccard
    similarity of at least ``min_similarity``, with that similarity.

    Offers with identical shingle sets are collapsed first, so the hashing works on distinct
    texts; pairs inside such a set have similarity 1. MinHash signatures
    (``bands * rows_per_band`` salted hash functions) are cut into bands; two
    texts become candidates when all min-hashes of some band agree, which happens with
    probability ``1 - (1 - s ** rows_per_band) ** bands`` at similarity ``s`` (a pair at 0.9 is
    missed with probability about 2e-8 by default, a pair at 0.3 becomes a candidate with
    probability about 0.05). Candidates are confirmed with the exact Jaccard similarity of
    their shingle-hash sets.
    """
    work_dir(clean.sparkSession)
    offers = (
        clean.filter(F.col("id").isNotNull())
        .select("id", words_of(F.col("description")).alias("words"))
        .select("id", shingle_hashes(F.col("words"), width).alias("sh"))
        .filter(F.col("sh").isNotNull())
        .withColumn("set_key", F.sha2(F.col("sh").cast("string"), 256))
        .checkpoint(eager=True)
    )
    sets = offers.groupBy("set_key").agg(F.first("sh").alias("sh"))
    k = bands * rows_per_band
    # Min-hash j of a text is the smallest of its shingle hashes rehashed with salt j: one
    # grouped aggregation of fixed-width minima, combined on the map side.
    exploded = sets.select("set_key", F.explode("sh").alias("_h"))
    signed = exploded.groupBy("set_key").agg(
        *[F.min(F.xxhash64(F.lit(seed * 1000 + j), F.col("_h"))).alias(f"_m{j}") for j in range(k)]
    )
    band_keys = F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows_per_band + j}") for j in range(rows_per_band)])
        for b in range(bands)
    ])
    buckets = signed.select("set_key", F.explode(band_keys).alias("bucket")).distinct()
    a = buckets.select(F.col("set_key").alias("ka"), "bucket")
    b = buckets.select(F.col("set_key").alias("kb"), "bucket")
    candidates = a.join(b, "bucket").filter(F.col("ka") < F.col("kb")).select("ka", "kb").distinct()
    sa = sets.select(F.col("set_key").alias("ka"), F.col("sh").alias("sa"))
    sb = sets.select(F.col("set_key").alias("kb"), F.col("sh").alias("sb"))
    sim = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    near = (
        candidates.join(sa, "ka").join(sb, "kb")
        .select("ka", "kb", sim.cast("double").alias("similarity"))
        .filter(F.col("similarity") >= F.lit(min_similarity))
    )
    members = offers.select("id", "set_key")
    ma = members.select(F.col("id").alias("ia"), F.col("set_key").alias("ka"))
    mb = members.select(F.col("id").alias("ib"), F.col("set_key").alias("kb"))
    across = near.join(ma, "ka").join(mb, "kb").select("ia", "ib", "similarity")
    within = ma.join(mb, F.col("ka") == F.col("kb")).filter(F.col("ia") < F.col("ib")).select(
        "ia", "ib", F.lit(1.0).alias("similarity")
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity"
    )
