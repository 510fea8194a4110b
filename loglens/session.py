"""Session helpers: time zone, working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app_name: str = "loglens", **conf: str) -> SparkSession:
    """Create a session with the settings the jobs assume (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All instants in the logs are UTC; dates of timestamps are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Text that Spark hands to a Python worker at a time.
TEXT_BATCH_BYTES = 4 << 20


def hand_over_few_texts(spark: SparkSession) -> None:
    """From now on, Arrow batches of this session hold a few megabytes (or one longer row).

    Spark allows 64 MB, which each task of an executor holds several times over: as
    buffers in the JVM, in its Python worker, and as what the worker makes of it.
    Batches of narrow rows stay as they are, and so does a size that was set before.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(TEXT_BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  Only a local-mode session without one gets a private folder; on a
    cluster the jobs refuse to fall back to machine-local storage, which would
    lose data with the executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; a private folder serves.
        root = tempfile.mkdtemp(prefix="loglens-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running loglens jobs"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/loglens-runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read again: cuts the lineage of wide rows compactly."""
    folder = f"{new_run_folder(df.sparkSession, job)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


#: A lookup whose rows take more than this as text is not broadcast, however few they are.
MAX_BROADCAST_BYTES = 256 << 20


def _is_small(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes; stops counting beyond the rows."""
    sizes = df.select(F.octet_length(F.struct("*").cast("string")).alias("size")).limit(max_rows + 1)
    rows, size = sizes.agg(F.count(F.lit(1)), F.sum("size")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when ``df`` provably holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    Above either bound the join falls back to a shuffle join, which adaptive
    execution can still split when a key is skewed.
    """
    return F.broadcast(df) if _is_small(df, max_rows, max_bytes) else df


@dataclass(frozen=True)
class Lookup:
    """A derived lookup kept in memory: ``frame`` to join with, ``cached`` to release."""

    frame: DataFrame
    cached: DataFrame

    def release(self) -> None:
        """Drop the cached blocks; the lookup is rebuilt from its tables if used again."""
        self.cached.unpersist()


def cached_lookup(df: DataFrame, max_broadcast_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> Lookup:
    """Materialise a derived lookup in memory once, and hint a broadcast if its exact size allows.

    Lookups built here (range indexes, deduplicated names) have short lineage, a
    scan of one reference table, so a lost cached block is simply rebuilt.
    Callers release the lookup when done with it.
    """
    cached = df.cache()
    return Lookup(broadcast_if_small(cached, max_broadcast_rows, max_bytes), cached)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
