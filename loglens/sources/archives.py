"""Zipped daily log archives: unpacking on the executors and landing rows by date."""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions import archive_member_name
from loglens.session import broadcast_if_small
from loglens.sources.tables import LOG_COLUMNS

ROWS_SCHEMA = T.StructType(
    [T.StructField("url", T.StringType())] + [T.StructField(c, T.StringType()) for c in LOG_COLUMNS]
)
REPORT_SCHEMA = T.StructType(
    [T.StructField("url", T.StringType()), T.StructField("member", T.StringType()), T.StructField("problem", T.StringType())]
)
# Lines emitted per Arrow batch while unpacking one archive.
CHUNK_LINES = 50_000
MAX_BROADCAST_ARCHIVES = 1_000_000

# The unpacking functions below run in Python workers; ship them with the job so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def one_per_url(archives: DataFrame) -> DataFrame:
    """Keep one listing per url (the smallest path), so an archive listed twice is read once.

    Only (url, path) pairs are shuffled; the archive bytes stay where they were read.
    """
    return _chosen(archives, F.min("path"))


def newest_per_url(archives: DataFrame) -> DataFrame:
    """Keep the listing of each url that was changed last (of several, the one with the greatest path)."""
    return _chosen(archives, F.max(F.struct("modification_time", "path"))["path"])


def _chosen(archives: DataFrame, path: Column) -> DataFrame:
    chosen = archives.groupBy("url").agg(path.alias("path")).select("path")
    return archives.join(broadcast_if_small(chosen, MAX_BROADCAST_ARCHIVES), "path", "left_semi")


def _split(line: str) -> list[str | None]:
    fields: list[str | None] = [f if f != "" else None for f in line.split(",")]
    fields = fields[: len(LOG_COLUMNS)]
    return fields + [None] * (len(LOG_COLUMNS) - len(fields))


def _member_lines(content: bytes, member: str) -> tuple[Iterator[str] | None, str | None]:
    """The member's data lines (header and copies of it skipped), read lazily; or the problem."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if member not in archive.namelist():
            return None, "missing_member"
        with archive.open(member) as whole:  # to the end, where the checksum is tested: damage must not show half-way
            while whole.read(1 << 20):
                pass
        stream = io.TextIOWrapper(archive.open(member), encoding="utf-8", errors="replace", newline="")
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, zipfile.LargeZipFile):
        return None, "unreadable_archive"

    def lines() -> Iterator[str]:
        with archive, stream:
            header = None
            for raw_line in stream:
                line = raw_line.rstrip("\r\n")
                if header is None:
                    header = line
                elif line != header:
                    yield line

    return lines(), None


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for url, member, content in zip(batch["url"], batch["member"], batch["content"]):
            lines, _ = _member_lines(content, member)
            chunk: list[list[str | None]] = []
            for line in lines or []:
                chunk.append([url, *_split(line)])
                if len(chunk) >= CHUNK_LINES:
                    yield pd.DataFrame(chunk, columns=["url", *LOG_COLUMNS])
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=["url", *LOG_COLUMNS])


def _problems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for url, member, content in zip(batch["url"], batch["member"], batch["content"]):
            _, problem = _member_lines(content, member)
            if problem:
                out.append((url, member, problem))
        yield pd.DataFrame(out, columns=["url", "member", "problem"])


def _with_member(archives: DataFrame) -> DataFrame:
    return one_per_url(archives).select("url", archive_member_name("url").alias("member"), "content")


@contextmanager
def one_archive_per_batch(spark: SparkSession) -> Iterator[None]:
    """Within the block, Arrow batches sent to Python workers hold a single archive each.

    An archive may be large, so unpacking jobs should run inside this block; the
    session's previous setting is restored afterwards.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "1")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def unpack_log_archives(archives: DataFrame) -> DataFrame:
    """Raw log rows from zipped archives (a binary-file listing: url, path, content).

    Each archive's member ``<stem>.csv`` is read as comma-separated lines (no
    quoting); its header line and copies of it are skipped, empty fields become
    null.  Unreadable archives and missing members give no rows (see
    :func:`archive_problems`).  Unzipping happens inside the tasks, one archive
    at a time, streamed out in chunks; run the job inside
    :func:`one_archive_per_batch` so no Arrow batch holds several archives.
    """
    return _with_member(archives).mapInPandas(_unpack, ROWS_SCHEMA)


def archive_problems(archives: DataFrame) -> DataFrame:
    """Archives that yielded nothing: 'unreadable_archive' or 'missing_member'."""
    return _with_member(archives).mapInPandas(_problems, REPORT_SCHEMA)


def land_log_rows(rows: DataFrame, target: str) -> None:
    """Write raw rows partitioned by archive and date; landing an archive again replaces its rows alone."""
    (
        rows.withColumn("archive", F.md5("url"))
        .withColumn("day", F.col("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive", "day")
        .parquet(target)
    )
