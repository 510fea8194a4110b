"""Stored tables: plain appends, batch-keyed idempotent stores and the serving tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("req_count", T.LongType()),
        T.StructField("region_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def sink_table_append(df: DataFrame, target: str) -> None:
    """Append every row of ``df`` to the stored table at ``target``."""
    df.write.mode("append").parquet(target)


def sink_jdbc_append(df: DataFrame, url: str, table: str, num_partitions: int = 8, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table over up to ``num_partitions`` parallel connections."""
    df.write.option("numPartitions", str(num_partitions)).jdbc(url, table, mode="append", properties=properties or {})


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of a SQL query run by the store."""
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def store_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store one micro-batch under its batch id, replacing any earlier copy of that batch.

    A batch replayed after a failure therefore overwrites itself instead of adding
    rows, which makes the sink idempotent.
    """
    batch.drop("batch_id").write.mode("overwrite").parquet(f"{target}/batch_id={int(batch_id)}")


def store_batches(batches: DataFrame, target: str) -> None:
    """Store many batches at once, keyed by their ``batch_id`` column; a replayed batch keeps one copy.

    Each call adds one folder, named by the time of the call, and touches nothing
    stored before.  :func:`read_stored_batches` takes every batch from the latest
    folder that has it, so storing a batch again replaces that batch alone.
    """
    batches.distinct().write.parquet(f"{target}/stored_at={time.time_ns()}")


def read_stored_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """What :func:`store_batches` stored: each batch as it was stored last."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("stored_at", T.LongType())])).parquet(target)
    latest = stored.groupBy("batch_id").agg(F.max("stored_at").alias("stored_at"))
    return stored.join(latest, ["batch_id", "stored_at"], "left_semi").select(*schema.fieldNames())


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a store of single batches back, with ``batch_id`` typed by ``schema``.

    A store that no batch has reached yet is empty: a stream without messages stores none.
    """
    try:
        return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def compact_batches(
    spark: SparkSession, target: str, schema: T.StructType, latest: Callable[[DataFrame], DataFrame], below: int
) -> int | None:
    """Gather the batches of a live store in one table, so that readers need not open a folder for each.

    ``latest`` reduces stored rows to the last of each key.  The table holds all batches up to the last
    but one with an id under ``below``; the last may still be written.  It lies beside the store, in a
    folder for each day of column ``start``, and counts once it is listed as complete, so a failed run
    changes nothing.  The store itself stays as it is.  Returns the last batch gathered, null if none is new.
    """
    done = last_compacted(spark, target)
    after = -1 if done is None else done["upto"]
    ids = read_batches(spark, target, schema).where((F.col("batch_id") < below) & (F.col("batch_id") > after)).select("batch_id")
    newest = [r["batch_id"] for r in ids.distinct().orderBy(F.desc("batch_id")).limit(2).collect()]
    if len(newest) < 2:
        return None
    rows = latest(read_compacted_batches(spark, target, schema).where(F.col("batch_id") <= newest[1]))
    folder = f"{target}-compacted/rows-{uuid.uuid4().hex[:12]}"
    # Rebalanced, so that days have few files each and a large day is split over tasks.
    by_day = rows.select(*schema.fieldNames(), F.to_date("start").alias("day")).hint("rebalance", "day")
    by_day.write.partitionBy("day").parquet(folder)
    listed = spark.range(1).select(F.lit(newest[1]).cast("long").alias("upto"), F.lit(folder).alias("folder"))
    listed.write.mode("append").parquet(f"{target}-compacted/complete")
    return newest[1]


def last_compacted(spark: SparkSession, target: str) -> Row | None:
    """The newest complete table of gathered batches: upto, folder."""
    try:
        return spark.read.schema("upto long, folder string").parquet(f"{target}-compacted/complete").orderBy(F.desc("upto")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_compacted_batches(spark: SparkSession, target: str, schema: T.StructType, since: date | None = None) -> DataFrame:
    """A store of single batches, with gathered batches read from their table; from day ``since`` on, if given."""
    batches = read_batches(spark, target, schema)
    done = last_compacted(spark, target)
    if done is not None:
        gathered = spark.read.schema(T.StructType([*schema.fields, T.StructField("day", T.DateType())])).parquet(done["folder"])
        if since is not None:
            gathered = gathered.where(F.col("day") >= F.lit(since))
        batches = batches.where(F.col("batch_id") > done["upto"]).unionByName(gathered.drop("day"))
    return batches if since is None else batches.where(F.to_date("start") >= F.lit(since))


def write_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a stored table with ``df``'s columns and types."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def load_serving_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Create or replace each serving table under ``root`` and report rows stored per table.

    The counts are read back from what was stored.  Columns: table, n_rows.
    """
    counts = []
    for name, df in tables.items():
        target = f"{root}/{name}"
        write_table(df, target)
        stored = spark.read.schema(df.schema).parquet(target)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
