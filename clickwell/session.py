"""Session set-up and the shared scratch location.

Jobs that write intermediate tables (bucketed tables, compaction output,
partition overwrites, streaming checkpoints) put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared storage
so that a lost executor or a restarted driver finds the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def partitions_for(input_bytes: int, partition_bytes: int = 256 << 20, least: int = 8) -> int:
    """Shuffle partitions for an input of a size; adaptive execution joins those that turn out small."""
    return max(least, -(-input_bytes // partition_bytes))


def build_session(master: str = "local[*]", app: str = "clickwell", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC clock, AQE with skew
    splitting, Arrow transfer for pandas functions and no web UI. The default number of
    shuffle partitions suits a single machine; ``partitions_for`` gives one for larger inputs."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session. Only a local-mode session without the setting gets a
    fresh temporary folder; a cluster session must name shared storage.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to point at; use a fresh local folder.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="clickwell-"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        spark.conf.set(CHECKPOINT_KEY, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the checkpoint root; ``fresh`` appends a unique run id."""
    pieces = [checkpoint_root(spark), "clickwell", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(pieces)


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it back (eager, lineage cut).

    Used where one intermediate result is read more than once and every read must
    see the same rows in the same partitions (positions, prefix scans), and where
    a shared input would otherwise be recomputed by several branches. The shuffle
    files behind it go as soon as it is stored, so that a job of many steps needs
    disk for one step at a time.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(CLEANUP_KEY, "false")
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a query takes the setting as it is built
    finally:
        spark.conf.set(CLEANUP_KEY, before)
