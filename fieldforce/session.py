"""Session-level helpers: the shared checkpoint folder and what is kept there."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The driver-side SparkContext, or None under Spark Connect (which has none)."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions raise here
        return None


def tasks_at_once(spark: SparkSession) -> int | None:
    """How many tasks the cluster runs at once now; None under Spark Connect, which does not tell."""
    context = _context(spark)
    return None if context is None else context.defaultParallelism


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` dealt out by ``columns`` over as many parts as ``spark.sql.shuffle.partitions`` says.

    For steps that keep a large table of groups in memory. Left to itself, Spark joins parts
    by their compressed size, and a task's groups can take thirty times as much memory.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the operator (a folder every executor can read).
    Only a local-mode session without one gets a private temporary folder.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    context = _context(spark)
    if configured:
        if context is not None and context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured
    if context is not None and context.getCheckpointDir() is not None:
        return context.getCheckpointDir()
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    if context is None or not (master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="fieldforce-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    context.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/fieldforce-{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later pass must see exactly the rows and partition layout of an
    earlier one, and so that a lost executor does not force a recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later passes read the same rows, only the columns they need, and a lost executor
    costs no recomputation of what came before. The folder is new for each call and
    stays until the user clears the shared folder, as results are read from it lazily.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
