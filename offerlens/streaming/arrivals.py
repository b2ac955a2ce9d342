"""Streams of received offers and landed pages, deduplicated by id, exactly once.

Files landed in a folder are read as a file stream with a declared schema. Each micro-batch
goes to a ``foreachBatch`` handler that

1. keeps the first arrival of each id within the batch (partial ``WindowGroupLimit`` before
   the shuffle, so a hot id costs one row per task),
2. drops rows whose id the sink already holds from an earlier arrival (no time limit; all null
   ids form one key), and
3. writes the others to ``<sink>/batch_id=<n>``, replacing that folder.

Files may land in any order. An offer that lands later but arrived earlier is written too, and
``read_sink`` gives the earliest arrival of each id, so the result doesn't depend on the order. Pages
land in the order of their retrieval; there, an id that is held is never written again.

Spark records the batch's input offsets in the checkpoint before running it and marks it
committed after the handler returns. A batch interrupted by a stop or a lost executor is
re-run with the same id and the same input after a restart, and step 3 replaces its
partial output, so no row is lost or written twice.

Derived running results (counts per skill or per week) are written the same way, as one
partial aggregate per batch, and read as the sum over batches; the counts of a row that is replaced
are subtracted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from offerlens.operators.dedup import first_per_key
from offerlens.operators.pages import flatten_pages
from offerlens.schemas import OFFER_FIELDS, OFFER_PAGES, RAW

BATCH = "batch_id"
#: The column that holds the counts of a derived result.
COUNT = "nb_offres"


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass
class FirstArrivalWriter:
    """``foreachBatch`` handler appending first arrivals per key to a Parquet table."""

    sink: str
    schema: T.StructType
    order: Sequence[str]
    key: str = "id"
    prepare: Callable[[DataFrame], DataFrame] | None = None
    derived: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = field(default_factory=dict)

    @property
    def replaces(self) -> bool:
        """Whether the sink tells when its rows arrived, so that an earlier arrival can replace one."""
        return set(self.order) <= set(self.schema.fieldNames())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.prepare(batch) if self.prepare is not None else batch
        new = first_arrivals(rows, self.key, self.order)
        held = _read_batches(spark, self.sink, self.schema)
        if held is not None:
            held = held.filter(F.col(BATCH) != F.lit(batch_id))
            known = new[self.key].eqNullSafe(F.col("_held"))
            if self.replaces:
                turn = F.struct(*self.order)
                held_keys = held.groupBy(F.col(self.key).alias("_held")).agg(F.min(turn).alias("_turn"))
                known &= F.col("_turn") <= turn
            else:
                held_keys = held.select(F.col(self.key).alias("_held"))
            new = new.join(held_keys, known, "left_anti")
        new.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.sink}/{BATCH}={batch_id}")
        if self.derived:
            written = spark.read.schema(self.schema).parquet(f"{self.sink}/{BATCH}={batch_id}")
            for path, derive in self.derived.values():
                counts = derive(written)
                if held is not None and self.replaces:
                    ids = written.select(F.col(self.key).alias("_new"))
                    replaced = held.join(ids, held[self.key].eqNullSafe(F.col("_new")), "left_semi")
                    gone = derive(first_arrivals(replaced, self.key, self.order))
                    counts = counts.unionByName(gone.withColumn(COUNT, -F.col(COUNT)))
                counts.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def first_arrivals(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    return first_per_key(rows, [key], [F.col(c).asc() for c in order])


def _file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str | None,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_offer_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    derived: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start deduplicating raw offer files landed in ``source_dir`` into ``sink``.

    Arrival order is ``ingest_seq``. With ``available_now`` the stream processes what has
    landed and stops; otherwise it keeps running and picks up new files.
    """
    writer = FirstArrivalWriter(sink, RAW, ["ingest_seq"], derived=derived or {})
    stream = _file_stream(spark, source_dir, RAW, file_glob, max_files_per_trigger)
    out = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    out = out.trigger(availableNow=True) if available_now else out
    return out.start()


PAGE_OFFER_SCHEMA = T.StructType(
    [f for f in RAW.fields if f.name in OFFER_FIELDS]
    + [T.StructField("source_file", T.StringType()), T.StructField("position", T.LongType())]
)


def start_page_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting landed page files into a raw offer table, each id once.

    Unusable pages yield nothing; arrival order is ``fetched_at``, ``source_file``, position.
    """
    writer = FirstArrivalWriter(
        sink, PAGE_OFFER_SCHEMA, ["fetched_at", "source_file", "position"], prepare=flatten_pages
    )
    stream = _file_stream(spark, source_dir, OFFER_PAGES, file_glob, max_files_per_trigger)
    out = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    out = out.trigger(availableNow=True) if available_now else out
    return out.start()


def read_sink(spark: SparkSession, sink: str, schema: T.StructType, order: Sequence[str] = (), key: str = "id") -> DataFrame:
    """The rows a stream has written so far (without the batch column).

    With ``order``, only the first arrival of each key: others have been replaced since.
    """
    rows = _read_batches(spark, sink, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    rows = rows.select(*schema.fieldNames())
    return first_arrivals(rows, key, order) if order else rows


def running_totals(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Sum of the per-batch partial counts written by a stream, per key."""
    parts = _read_batches(spark, path, schema)
    if parts is None:
        return spark.createDataFrame([], schema)
    return parts.groupBy(*keys).agg(F.sum(COUNT).cast("long").alias(COUNT)).filter(F.col(COUNT) != 0)
