"""How far the vocabularies of a language's sources differ from each other and from the language.

Texts are counted as chunks between white space, without the signs around them. The counts of equal
chunks meet in one shuffle, where each distinct chunk is cut into terms once and its terms take over
the chunk's counts. So the work on terms grows with the vocabulary and not with the corpus. All
numbers are whole and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import read_table, stored

#: All of ASCII but letters lies between terms.
BETWEEN_TERMS = "".join(chr(code) for code in range(128) if not chr(code).isalpha())
BETWEEN_TERMS_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: A language keeps the terms that stand in this many of its documents. With fewer than three, the
#: first and last document of a chunk are all it has, which ``terms_by_source`` relies on.
LEAST_DOCUMENTS = 3
#: Shares are parts of a billion.
WHOLE = 1_000_000_000
TOP_TERMS = 200
#: Bytes of text that a task counts at a time; a longer text is counted alone.
COUNTED_BYTES = 16_000_000

CHUNKS = "lang string, source string, chunk string, times long, documents long, first long, last long"


def chunk_counts(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each chunk in parts of a language's source, and the first and last document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < len(batch):
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + COUNTED_BYTES, "right")))
                yield from counted(batch.slice(start, end - start))
                start = end

    def counted(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        split = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
        words = pa.table({
            "document": pc.list_parent_indices(split), "chunk": pc.ascii_trim(split.flatten(), characters=BETWEEN_TERMS)
        })
        words = words.filter(pc.not_equal(words["chunk"], ""))
        each = words.group_by(["document", "chunk"], use_threads=False).aggregate([([], "count_all")])
        places = each["document"].combine_chunks()
        named = pa.table({
            "lang": docs["lang"].take(places), "source": docs["source"].take(places),
            "chunk": each["chunk"], "times": each["count_all"], "row": docs["row"].take(places),
        })
        groups = named.group_by(["lang", "source", "chunk"], use_threads=False).aggregate(
            [("times", "sum"), ("row", "count"), ("row", "min"), ("row", "max")]
        )
        yield from groups.rename_columns([field.split(" ")[0] for field in CHUNKS.split(", ")]).to_batches()

    numbered = docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.mapInArrow(count, CHUNKS)


def with_terms(chunks: DataFrame) -> DataFrame:
    """The counts of each chunk for each of its terms; a term that a chunk repeats has as many rows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = pa.table(batch).group_by(["lang", "source", "chunk"], use_threads=False).aggregate(
                [("times", "sum"), ("documents", "sum"), ("first", "min"), ("last", "max")]
            )
            chunk = merged["chunk"].combine_chunks().dictionary_encode()
            terms = pc.split_pattern_regex(chunk.dictionary, BETWEEN_TERMS_PATTERN)
            sizes = pc.list_value_length(terms).to_numpy()
            of_row = chunk.indices.to_numpy()
            counts = sizes[of_row]
            rows = np.repeat(np.arange(len(of_row)), counts)
            within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            places = np.repeat((np.cumsum(sizes) - sizes)[of_row], counts) + within
            columns = [merged[name].combine_chunks().take(pa.array(rows)) for name in merged.column_names]
            columns[2] = terms.flatten().take(pa.array(places))
            yield pa.RecordBatch.from_arrays(columns, [field.split(" ")[0] for field in TERMS.split(", ")])

    return chunks.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(cut, TERMS)


TERMS = CHUNKS.replace("chunk", "term")


def terms_by_source(counted: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``sources``, a list of sources and occurrences, of the terms that a language keeps.

    A chunk in LEAST_DOCUMENTS documents is enough for its terms. All other chunks name each of their
    documents, so a third document shows as one that is neither the first nor the last of a term.
    """
    all_rows = Window.partitionBy("lang", "term")
    ends = counted.withColumns({"least": F.min("first").over(all_rows), "most": F.max("last").over(all_rows)})
    between = [~F.col(name).isin(F.col("least"), F.col("most")) for name in ("first", "last")]
    enough = (F.col("documents") >= LEAST_DOCUMENTS) | between[0] | between[1]
    by_source = ends.groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.max(enough).alias("enough"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "times")).alias("sources"), F.sum("times").alias("usual"), F.max("enough").alias("enough")
    )
    return by_term.where("enough").drop("enough")


def share(count: Column | int, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in a group's text, in parts of WHOLE; 1 at least."""
    more = (F.lit(count) if isinstance(count, int) else count) + 1
    wide = F.call_function("div", more.cast("decimal(20,0)") * WHOLE, (total + terms).cast("decimal(20,0)"))
    return 1 + F.when(more < 2**63 // WHOLE, F.call_function("div", more * WHOLE, total + terms)).otherwise(wide)


def difference(one: Column, other: Column) -> Column:
    """The squared difference of two shares, relative to the second and rounded down."""
    return F.call_function("div", (one - other) * (one - other), other)


def source_differences(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item``, ``value``: the summed differences of each source to every other one.

    Most terms stand in few sources, and all absent terms of a source have the same share. So the sum
    starts from absent terms only, is corrected for the occurrences in either source, which are counted
    first, and then for the terms that both have.
    """
    one = sizes.where("terms > 0").withColumn("absent", share(0, F.col("total"), F.col("terms")))
    one = one.select("lang", "source", "total", "terms", "absent")
    other = one.drop("terms").toDF("lang", "item", "item_total", "item_absent")
    listed = terms.select("lang", "sources", F.inline("sources"))
    alike = stored(listed.groupBy("lang", "source", "times").count(), "alike")

    pairs = one.join(other, "lang").where(F.col("source") != F.col("item"))
    mine = share(F.col("times"), F.col("total"), F.col("terms")).alias("mine")
    theirs = share(F.col("item_times"), F.col("item_total"), F.col("terms")).alias("theirs")
    absent, item_absent = F.col("absent"), F.col("item_absent")
    nowhere = difference(absent, item_absent)
    in_one = pairs.join(alike, ["lang", "source"]).select("*", mine)
    in_other = pairs.join(alike.toDF("lang", "item", "item_times", "count"), ["lang", "item"]).select("*", theirs)
    both = listed.select("lang", "source", "times", F.inline("sources").alias("item", "item_times"))
    both = both.where(F.col("source") != F.col("item")).join(one, ["lang", "source"]).join(other, ["lang", "item"])
    both = both.select("lang", "source", "item", "absent", "item_absent", mine, theirs)

    keys = ["lang", "source", "item"]
    only_one, only_other = difference(F.col("mine"), item_absent), difference(absent, F.col("theirs"))
    without_terms = sizes.where("terms = 0").select("lang", "source")
    values = [
        without_terms.join(without_terms.toDF("lang", "item"), "lang").where("source != item").select(*keys, F.lit(0).cast("long").alias("value")),
        pairs.select(*keys, (F.col("terms") * nowhere).alias("value")),
        in_one.select(*keys, (F.col("count") * (only_one - nowhere)).alias("value")),
        in_other.select(*keys, (F.col("count") * (only_other - nowhere)).alias("value")),
        both.select(*keys, (difference(F.col("mine"), F.col("theirs")) - only_one - only_other + nowhere).alias("value")),
    ]
    return reduce(DataFrame.union, values).groupBy(*keys).agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """How each source's vocabulary differs from that of the language's other sources, and by which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty, and every row is a document of
    its own. Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1; ties go to
    the smaller item). Part ``pair`` has every other source of the language, the most different first.
    Part ``term`` has the TOP_TERMS terms that are most over-represented in the source, compared with
    the whole language. Without documents there are no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")))
    terms = stored(terms_by_source(with_terms(chunk_counts(docs))), "terms")
    listed = terms.select("lang", "term", "usual", F.inline("sources"))
    totals = listed.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    languages = terms.groupBy("lang").agg(F.sum("usual").alias("all"), F.count("*").alias("terms"))
    sizes = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sizes = stored(sizes.na.fill(0, ["total", "all", "terms"]), "sizes")

    mine = share(F.col("times"), F.col("total"), F.col("terms"))
    usual = share(F.col("usual"), F.col("all"), F.col("terms"))
    shares = listed.join(sizes, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), mine.alias("mine"), usual.alias("usual"))
    telling = shares.where("mine > usual").withColumn("value", difference(F.col("mine"), F.col("usual")))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = source_differences(terms, sizes).withColumns({"part": F.lit("pair"), "rank": F.row_number().over(order)})
    top = telling.withColumns({"part": F.lit("term"), "rank": F.row_number().over(order)}).where(F.col("rank") <= TOP_TERMS)
    return pairs.select(columns).union(top.select(columns))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the sources of all documents."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
