"""Benchmark questions in a corpus, also with other numbers, names and units put in.

Texts are read as templates: numbers, capitalised words and units count as placeholders, and a
run of numbers or names as one. A second reading takes names as they are, in any case, so that
lower-cased copies are found too. A document holds a question if most of the question's words
stand in shared windows in one place of the document, and if each value of the question always
became the same value there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.storage import read_table, stored
from offerlens.llm.words import Words, blocks, bounds, mixed, shingles_of, word_hashes

#: Letters, digits and all characters beyond ASCII belong to words here.
BETWEEN_WORDS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams pound pounds ounce ounces ton tons ml l "
    "litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros percent degrees mph kmh watt watts volt volts"
).split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))

#: How texts are read: names as placeholders or as words, or numbers and units as words, too.
TEMPLATE, NAMED, EXACT = range(3)
WINDOW_WORDS = 5
#: Windows with fewer words besides placeholders say too little.
PLAIN_WORDS = 3
#: Shorter questions are common speech once their names are left out.
TEMPLATE_WORDS = 8
LEAST_COVERED, LEAST_CONSISTENT = 0.7, 0.8
#: Words that may be added to a question or left out of it.
SHIFTED_WORDS = 8
#: Size of the table of bits that rules out most windows of documents, whatever the benchmark's size.
FILTER_SIZE = 1 << 24


def hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return word_hashes(data, *bounds(data, np.array([0, len(data)]), BETWEEN_WORDS))


UNIT_HASHES = np.sort(hashes_of(UNITS))


class Reading(NamedTuple):
    """Words with placeholders among them; ``values`` are the hashes of what stands in the text."""

    words: Words
    values: np.ndarray
    placeholder: np.ndarray


def readings(data: np.ndarray, at: np.ndarray) -> list[Reading]:
    """The texts as TEMPLATE, NAMED and EXACT."""
    starts, ends = bounds(data, at, BETWEEN_WORDS)
    hashes = word_hashes(data, starts, ends)
    exact = Words(hashes, np.diff(np.searchsorted(starts, at)))
    first = data[starts]
    number = (first >= 48) & (first <= 57)
    name = (first >= 65) & (first <= 90)
    place = np.minimum(np.searchsorted(UNIT_HASHES, hashes), len(UNIT_HASHES) - 1)
    unit = (UNIT_HASHES[place] == hashes) & np.append(False, number[:-1])[: len(hashes)]

    def read(names: np.ndarray) -> Reading:
        template = np.select([number, names, unit], [NUMBER, NAME, UNIT], hashes)
        placeholder, owners = number | names | unit, exact.owners
        goes_on = placeholder[1:] & (template[1:] == template[:-1]) & (owners[1:] == owners[:-1])
        begin = np.flatnonzero(~np.append(False, goes_on)[: len(hashes)])
        values = np.add.reduceat(hashes, begin) if len(begin) else hashes
        return Reading(Words(template[begin], np.bincount(owners[begin], minlength=len(exact.counts))), values, placeholder[begin])

    nothing = np.zeros(len(hashes), bool)
    return [read(name), read(nothing), Reading(exact, hashes, nothing)]


def windows_in(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first word and hash of each run of ``length`` words; shorter texts have none."""
    windows = shingles_of(words, length)
    offsets = np.arange(len(windows.hashes)) - np.repeat(windows.ends - windows.counts, windows.counts)
    begin = np.repeat(words.ends - words.counts, windows.counts) + offsets
    whole = words.counts[windows.owners] >= length
    return windows.owners[whole], begin[whole], windows.hashes[whole]


def windows_of(texts: DataFrame, key: str, shapes: Sequence[tuple[int, int]] | None = None, known=None) -> DataFrame:
    """``key``, ``window``, its ``length`` and ``reading``, the word where it is ``at``, and the hashes of its ``slots`` values.

    ``shapes`` are the lengths and readings of windows to cut from every text, and only those that
    ``known`` may hold are kept. Without ``shapes``, the texts are questions: one with fewer than
    WINDOW_WORDS words is one window; it is read as a template only if it is long enough, and by its
    exact words only if its other windows mostly say too little.
    """
    wanted = shapes or [(length, reading) for reading in (TEMPLATE, NAMED, EXACT) for length in range(1, WINDOW_WORDS + 1)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data, at in blocks(batch["text"]):
                read = readings(data, at)
                told = np.zeros(len(at) - 1, bool)
                for length, reading in wanted:
                    words, values, placeholder = read[reading]
                    owners, begin, windows = windows_in(words, length)
                    windows = mixed(windows + np.uint64(reading))
                    if known is not None:
                        maybe = np.flatnonzero(known.value[windows & np.uint64(FILTER_SIZE - 1)])
                        owners, begin, windows = owners[maybe], begin[maybe], windows[maybe]
                    plain = np.append(0, np.cumsum(~placeholder))
                    keep = plain[begin + length] - plain[begin] >= min(PLAIN_WORDS, length)
                    if shapes is None:
                        fitting = np.minimum(words.counts, WINDOW_WORDS) == length
                        if reading == TEMPLATE:
                            fitting &= words.counts >= TEMPLATE_WORDS
                        if reading == EXACT:
                            fitting &= ~told
                        total, telling = (np.bincount(x, minlength=len(told)) for x in (owners, owners[keep]))
                        fitting &= 2 * telling > total
                        if reading == NAMED:
                            told |= fitting
                        keep &= fitting[owners]
                    owners, begin, windows = owners[keep], begin[keep], windows[keep]
                    slots = [values[i : i + length][placeholder[i : i + length]].view(np.int64) for i in begin]
                    ids = batch[key].take(pa.array(owners + place.start))
                    kinds = [pa.array(np.full(len(begin), x)) for x in (length, reading)]
                    offsets = pa.array(begin - (words.ends - words.counts)[owners])
                    columns = [ids, pa.array(windows.view(np.int64)), *kinds, offsets, pa.array(slots, pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, [key, "window", "length", "reading", "at", "slots"])

    source = texts.select(key, "text")
    kind = source.schema[key].dataType.simpleString()
    return source.mapInArrow(cut, f"{key} {kind}, window long, length long, reading long, at long, slots array<long>")


def consistency(matches: list[dict]) -> float:
    """The share of an item's values that became one value each, in the occurrence where it is highest.

    An occurrence of the item has its windows equally far from where the item has them. Where words
    were added or left out, the nearest match of a window counts.
    """
    windows = defaultdict(list)
    for match in sorted(matches, key=lambda match: match["shift"]):
        windows[match["window"]].append((match["shift"], list(zip(match["values"], match["slots"], strict=True))))
    best = 0.0
    for shift in {match["shift"] for match in matches}:
        pairs = set()
        for places in windows.values():
            after = bisect_left(places, shift, key=lambda place: place[0])
            nearest = min(places[max(after - 1, 0) : after + 1], key=lambda place: abs(place[0] - shift))
            pairs.update(nearest[1])
        best = max(best, len({value for value, _ in pairs}) / len(pairs) if pairs else 1.0)
        if best == 1:
            break
    return best


@F.arrow_udf(T.DoubleType())
def most_consistent(matches: pa.Array) -> pa.Array:
    return pa.array([consistency(each.as_py()) for each in matches], pa.float64())


def words_within(windows: Column) -> Column:
    """How many words of an item its ``windows`` cover."""
    words = F.transform(windows, lambda window: F.sequence(window["item_at"], window["item_at"] + window["length"] - 1))
    return F.size(F.array_distinct(F.flatten(words)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id``, ``item_id``, ``covered``, ``consistent``.

    ``covered`` is the share of the item's words that stand in windows found in one place of the
    document, and ``consistent`` the share of its values that became one value each there. Null and
    empty texts hold nothing and are held by nothing; items with the same text are all reported.
    Rows that repeat a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    first = F.min(F.struct(F.col("at").alias("item_at"), "length", F.col("slots").alias("values"))).alias("first")
    items = stored(
        windows_of(benchmark, "item_id").groupBy("item_id", "reading", "window").agg(first).select("item_id", "reading", "window", "first.*"),
        "benchmark",
    )

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(batch["window"].to_numpy().view(np.uint64) % np.uint64(FILTER_SIZE)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places)], ["place"])

    table = np.zeros(FILTER_SIZE, bool)
    # At most FILTER_SIZE distinct places.
    for batch in items.select("window").mapInArrow(bits, "place long").distinct().toArrow().to_batches():
        table[batch["place"].to_numpy()] = True
    # At most three readings of each length up to WINDOW_WORDS.
    shapes = [tuple(row) for row in items.select("length", "reading").distinct().collect()] or [(WINDOW_WORDS, EXACT)]
    found = windows_of(docs, "doc_id", shapes, spark.sparkContext.broadcast(table)).select("doc_id", "window", "at", "slots")
    whole = items.groupBy("item_id", "reading").agg(words_within(F.collect_list(F.struct("item_at", "length"))).alias("words"))
    shift = F.col("at") - F.col("item_at")
    # Each occurrence lies whole in one of two overlapping stretches, which hold a bounded number of matches.
    stretch = F.floor(shift / SHIFTED_WORDS)
    matches = found.join(items, "window").select(
        "doc_id", "item_id", "reading", F.explode(F.array(stretch, stretch + 1)).alias("stretch"),
        F.struct("window", "item_at", "length", shift.alias("shift"), "values", "slots").alias("match"),
    )
    places = matches.groupBy("doc_id", "item_id", "reading", "stretch").agg(F.collect_list("match").alias("matches"))
    held = places.join(stored(whole, "benchmark-sizes"), ["item_id", "reading"])
    return (
        held.withColumn("covered", words_within(F.col("matches")) / F.col("words"))
        .where(F.col("covered") >= LEAST_COVERED)
        .select("doc_id", "item_id", "covered", most_consistent("matches").alias("consistent"))
        .where(F.col("consistent") >= LEAST_CONSISTENT)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("covered", "consistent")).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions."""
    return find_leaks(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
