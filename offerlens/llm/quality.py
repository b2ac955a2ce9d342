"""Text quality from the nearest labelled examples in a latent semantic space.

What marks a poor text is how it is written and not what it is about, so its terms are the
shapes of words (``THE!!`` and ``AND!!`` have the same one), words that repeat the one before,
and phrases that the text has said already. Their TF-IDF vectors are projected onto the main
directions of the labelled examples; the examples most similar there vote with their cosine.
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
from offerlens.llm.words import SEPARATOR, blocks, shingles_of, words_of

EXAMPLES_PER_CLASS = 2_000
TERMS = 1_024
DIRECTIONS = 24
NEIGHBOURS = 15
THRESHOLD = 0.3
#: Terms with a place of their own; word shapes are hashed into the others.
SAME_WORD, SAID_BEFORE, FIRST_SHAPE = 0, 1, 2

#: Lower-case letters and all characters beyond ASCII look alike, as do capitals and digits.
SHAPE = np.array(
    [
        ord(" ") if SEPARATOR[byte] else ord("a") if byte >= 128 or chr(byte).islower()
        else ord("A") if chr(byte).isupper() else ord("0") if chr(byte).isdigit() else byte
        for byte in range(256)
    ],
    np.uint8,
)


def term_counts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each term occurs per word of each text."""
    texts = len(at) - 1
    shapes = SHAPE[data]
    kept = np.ones(len(data) + 1, bool)
    kept[1:-1] = shapes[1:] != shapes[:-1]
    kept[at] = True
    shaped = words_of(shapes[kept[:-1]], np.append(0, np.cumsum(kept[:-1]))[at])
    keys = [shaped.owners * TERMS + FIRST_SHAPE + (shaped.hashes % np.uint64(TERMS - FIRST_SHAPE)).astype(np.int64)]
    words = words_of(data, at)
    same = (words.hashes[1:] == words.hashes[:-1]) & (words.owners[1:] == words.owners[:-1])
    keys.append(words.owners[1:][same] * TERMS + SAME_WORD)
    phrases = shingles_of(words, 3)
    order = np.lexsort((phrases.hashes, phrases.owners))
    hashes, owners = phrases.hashes[order], phrases.owners[order]
    again = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    keys.append(owners[1:][again] * TERMS + SAID_BEFORE)
    counts = np.bincount(np.concatenate(keys), minlength=texts * TERMS).reshape(texts, TERMS)
    return counts / np.maximum(words.counts, 1)[:, None]


def weighted(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return np.log1p(100 * frequencies) * idf


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class Model(NamedTuple):
    idf: np.ndarray
    directions: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(self, frequencies: np.ndarray) -> np.ndarray:
        """Shares of label 1 among the nearest examples, weighted by similarity; 0 if there are none."""
        if not len(self.labels):
            return np.zeros(len(frequencies))
        cosines = unit(weighted(frequencies, self.idf) @ self.directions) @ self.examples.T
        count = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0)
        return (votes * self.labels[near]).sum(axis=1) / np.maximum(votes.sum(axis=1), 1e-12)


def fit(docs: DataFrame, examples: DataFrame) -> Model:
    """Weigh terms by their frequency in all texts and find the examples' main directions.

    The driver receives TERMS numbers for each of at most 2 * EXAMPLES_PER_CLASS examples.
    """

    def texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            totals[TERMS] += len(batch)
            for _, data, at in blocks(batch["text"]):
                totals[:TERMS] += (term_counts(data, at) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(totals)], ["term", "texts"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data, at in blocks(batch["text"]):
                part = batch.slice(place.start, place.stop - place.start)
                rows = pa.array([x.astype(np.float32).tobytes() for x in term_counts(data, at)])
                yield pa.RecordBatch.from_arrays([part["label"], rows], ["label", "terms"])

    counted = docs.select("text").mapInArrow(texts_with, "term long, texts long").groupBy("term").sum("texts")
    totals = np.zeros(TERMS + 1)
    for term, texts in counted.collect():
        totals[term] = texts
    idf = np.log((1 + totals[TERMS]) / (1 + totals[:TERMS])) + 1
    rows = examples.select("label", "text").mapInArrow(vectors, "label int, terms binary").orderBy("label", "terms")
    rows = rows.collect()
    labels = np.array([row["label"] for row in rows], float)
    frequencies = np.array([np.frombuffer(row["terms"], np.float32) for row in rows], float).reshape(-1, TERMS)
    matrix = unit(weighted(frequencies, idf))
    directions = np.linalg.eigh(matrix.T @ matrix)[1][:, -DIRECTIONS:]
    return Model(idf, directions.astype(np.float32), unit(matrix @ directions).astype(np.float32), labels)


def score_quality(docs: DataFrame, labels: DataFrame, learn=None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher for better texts) and ``good`` of every whole text.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); ``learn`` selects those to learn from, all
    by default. A null or empty text has no terms, resembles nothing and gets 0, as does every
    text if there are no labels.
    """
    examples = labelled_examples(docs, labels, "quality", F.lit(True) if learn is None else learn, EXAMPLES_PER_CLASS)
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, examples))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data, at in blocks(batch["text"]):
                scores = model.value.scores(term_counts(data, at))
                ids = batch["doc_id"].slice(place.start, len(scores))
                yield pa.RecordBatch.from_arrays([ids, pa.array(scores, pa.float64())], ["doc_id", "score"])

    source = docs.select("doc_id", "text")
    scored = source.mapInArrow(score, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", "score", (F.col("score") >= THRESHOLD).alias("good"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; the others are held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = score_quality(docs, labels, ~held_out(0, 5))
    return scored.select("doc_id", held_out(0, 5).alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))
