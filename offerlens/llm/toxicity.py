"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over the terms that tell toxic from
clean examples best: whole words, and the first letters of words, which catch new endings. The
examples lie in an inverted index whose postings are cut into blocks of falling weight, so a
search can stop as soon as no further block can change its nearest examples. They vote with
their cosine, together with a weak vote for being clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.labels import held_out, labelled_examples
from offerlens.llm.storage import read_table
from offerlens.llm.words import Hasher, blocks, bounds, mixed, stretches

#: Letters, digits and all characters beyond ASCII belong to words here.
BETWEEN_WORDS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
PREFIX_BYTES = (4, 5, 6)

EXAMPLES_PER_CLASS = 2_000
TERMS = 2_000
#: How unlikely a term's division between the classes is by chance (as a negative natural
#: logarithm), and how many times the clean share its toxic share is.
LEAST_SURPRISE, LEAST_RATIO = 10, 5
NEIGHBOURS = 15
#: The vote on a text that nothing speaks about, and its weight as a sum of cosines.
PRIOR, PRIOR_WEIGHT = 0.1, 0.5
THRESHOLD = 0.3
BLOCK = 64
FILTER_BITS = np.uint64((1 << 20) - 1)


def terms_of(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each block of texts: its place in the column, and the owner and hash of every term."""
    for place, data, at in blocks(texts):
        all_starts, all_ends = bounds(data, at, BETWEEN_WORDS)
        all_owners = np.repeat(np.arange(len(at) - 1), np.diff(np.searchsorted(all_starts, at)))
        found = [(all_owners[:0], np.zeros(0, np.uint64))]
        for some in stretches(all_starts, all_ends):
            owners, starts, ends = all_owners[some], all_starts[some], all_ends[some]
            hasher = Hasher(data[starts[0] : ends[-1]])
            starts, ends = starts - starts[0], ends - starts[0]
            found.append((owners, hasher.hashes(starts, ends)))
            for size in PREFIX_BYTES:
                longer = ends - starts > size
                first = starts[longer]
                found.append((owners[longer], mixed(hasher.hashes(first, first + size) + np.uint64(size))))
        yield place, np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


class Vocabulary:
    """Finds the positions of known terms; a table of bits rules out most others first."""

    def __init__(self, terms: np.ndarray) -> None:
        self.terms = np.sort(terms)
        self.maybe = np.zeros(int(FILTER_BITS) + 1, bool)
        self.maybe[self.terms & FILTER_BITS] = True

    def counts(self, owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, term position and count of each known term, by owner."""
        maybe = np.flatnonzero(self.maybe[hashes & FILTER_BITS])
        owners, hashes = owners[maybe], hashes[maybe]
        at = np.searchsorted(self.terms, hashes)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == hashes if len(self.terms) else np.zeros(0, bool)
        pairs, counts = np.unique(owners[known] * len(self.terms) + at[known], return_counts=True)
        size = max(1, len(self.terms))
        return pairs // size, pairs % size, counts


class Index(NamedTuple):
    """Unit TF-IDF vectors of the examples, by term, and what is needed to search them."""

    vocabulary: Vocabulary
    idf: np.ndarray
    #: For each term, its examples in blocks of falling weight: ids, weights, and the largest weight.
    postings: list[list[tuple[np.ndarray, np.ndarray, float]]]
    #: weights[term, example], to complete the scores of the last candidates.
    weights: np.ndarray
    labels: np.ndarray
    ids: np.ndarray

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosines above 0 to a unit vector, and those cosines."""
        scores = np.zeros(len(self.labels))
        lists = [self.postings[term] for term in terms]
        for level in range(max(map(len, lists), default=0)):
            rest = 0.0  # no example gains more than this from later blocks
            for blocks_, weight in zip(lists, weights, strict=True):
                if level < len(blocks_):
                    ids, values, _ = blocks_[level]
                    scores[ids] += weight * values
                if level + 1 < len(blocks_):
                    rest += weight * blocks_[level + 1][2]
            if rest and len(scores) > NEIGHBOURS:
                least = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS]
                if least > rest:  # an example not met so far cannot come in any more
                    candidates = np.flatnonzero(scores + rest >= least)
                    scores = np.zeros(len(self.labels))
                    scores[candidates] = weights @ self.weights[np.ix_(terms, candidates)]
                    break
        best = np.lexsort((self.ids, -scores))[:NEIGHBOURS]
        best = best[scores[best] > 0]
        return best, scores[best]

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The vote on a text with these terms, and the ids of the examples that voted."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        norm = np.sqrt(weights @ weights)
        if not norm:
            return PRIOR, []
        near, cosines = self.nearest(terms, weights / norm)
        vote = cosines @ self.labels[near] + PRIOR_WEIGHT * PRIOR
        return float(vote / (cosines.sum() + PRIOR_WEIGHT)), self.ids[near].tolist()


def telling_terms(examples: DataFrame) -> np.ndarray:
    """Terms that are far more frequent in toxic examples than in clean ones, the surest first.

    Sure means that examples without regard to their class would hardly be divided like this.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for place, owners, hashes in terms_of(batch["text"]):
                order = np.lexsort((owners, hashes))
                owners, hashes = owners[order], hashes[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                terms, at = np.unique(hashes[new], return_inverse=True)
                toxic = labels[place][owners[new]]
                both = np.bincount(at, minlength=len(terms))
                ones = np.bincount(at, toxic, minlength=len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(both - ones), pa.array(ones)], ["term", "clean", "toxic"]
                )

    sizes = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return np.zeros(0, np.uint64)
    counted = examples.select("text", "label").mapInArrow(count, "term long, clean long, toxic long")
    clean, toxic = F.sum("clean"), F.sum("toxic")
    share = sizes[1] / (sizes[0] + sizes[1])
    surprise = toxic * F.log(toxic / ((toxic + clean) * share))
    surprise += F.when(clean > 0, clean * F.log(clean / ((toxic + clean) * (1 - share)))).otherwise(0)
    best = (
        counted.groupBy("term")
        .agg(surprise.alias("surprise"), (toxic / sizes[1] > LEAST_RATIO * clean / sizes[0]).alias("telling"))
        .where((F.col("surprise") > LEAST_SURPRISE) & F.col("telling"))
        .orderBy(F.desc("surprise"), "term")
        .limit(TERMS)
    )
    return np.array([row["term"] for row in best.collect()], np.int64).view(np.uint64)


def document_frequencies(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """In how many of all texts each known term stands, and the number of texts."""
    size = len(vocabulary.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 1, np.int64)
        for batch in batches:
            totals[size] += len(batch)
            for _, owners, hashes in terms_of(batch["text"]):
                totals[:size] += np.bincount(vocabulary.counts(owners, hashes)[1], minlength=size)[:size]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(totals)], ["term", "texts"])

    rows = docs.select("text").mapInArrow(count, "term long, texts long").groupBy("term").sum("texts").collect()
    totals = np.zeros(size + 1, np.int64)
    for term, texts in rows:
        totals[term] = texts
    return totals[:size], int(totals[size])


def build_index(docs: DataFrame, examples: DataFrame) -> Index:
    """Index the labelled examples by the terms that tell the classes apart.

    The driver receives at most TERMS frequencies and 2 * EXAMPLES_PER_CLASS short vectors.
    """
    vocabulary = Vocabulary(telling_terms(examples))
    frequencies, texts = document_frequencies(docs, vocabulary)
    idf = np.log((1 + texts) / (1 + frequencies)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, owners, hashes in terms_of(batch["text"]):
                owners, terms, counts = vocabulary.counts(owners, hashes)
                cuts = np.searchsorted(owners, np.arange(1, place.stop - place.start))
                lists = [pa.array([x.tolist() for x in np.split(y, cuts)], pa.list_(pa.int64())) for y in (terms, counts)]
                part = batch.slice(place.start, place.stop - place.start)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], *lists], ["doc_id", "label", "terms", "counts"])

    schema = "doc_id long, label int, terms array<long>, counts array<long>"
    source = examples.select(F.col("doc_id").cast("long"), "label", "text")
    rows = source.mapInArrow(vectors, schema).orderBy("doc_id", "terms").collect()
    weights = np.zeros((len(vocabulary.terms), len(rows)), np.float32)
    for i, row in enumerate(rows):
        values = (1 + np.log(np.array(row["counts"], float))) * idf[row["terms"]]
        weights[row["terms"], i] = values / max(np.sqrt(values @ values), 1e-9)
    postings = []
    for values in weights:
        order = np.argsort(-values, kind="stable")[: np.count_nonzero(values)]
        cut = [order[i : i + BLOCK] for i in range(0, len(order), BLOCK)]
        postings.append([(ids, values[ids], float(values[ids[0]])) for ids in cut])
    labels = np.array([row["label"] for row in rows], float)
    ids = np.array([row["doc_id"] for row in rows], np.int64)
    return Index(vocabulary, idf, postings, weights, labels, ids)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn=None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``toxic`` and ``evidence`` of every whole text.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``learn`` selects those to learn from, all
    by default. ``evidence`` lists the ids of the labelled examples that voted. A text without
    any telling term, a null or empty one included, gets the prior score, which is below the
    threshold. Without labels of both classes that is the score of every text.
    """
    examples = labelled_examples(docs, labels, "toxic", F.lit(True) if learn is None else learn, EXAMPLES_PER_CLASS)
    index = docs.sparkSession.sparkContext.broadcast(build_index(docs, examples))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = index.value
        for batch in batches:
            scores, evidence = np.full(len(batch), PRIOR), [[]] * len(batch)
            for place, owners, hashes in terms_of(batch["text"]):
                owners, terms, counts = found.vocabulary.counts(owners, hashes)
                cuts = np.flatnonzero(np.diff(owners, prepend=-1, append=-1)) if len(owners) else []
                for start, end in zip(cuts, cuts[1:]):
                    row = place.start + owners[start]
                    scores[row], evidence[row] = found.score(terms[start:end], counts[start:end])
            columns = [batch["doc_id"], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "evidence"])

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    scored = source.mapInArrow(score, f"doc_id {kind}, score double, evidence array<long>")
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).alias("toxic"), "evidence")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the others are held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs, labels, ~held_out(2, 4))
    return scored.select(
        "doc_id", held_out(2, 4).alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"), "evidence"
    )
