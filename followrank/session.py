"""Session-level helpers: the shared checkpoint folder and table loading."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage, as the session names it.

    ``spark.checkpoint.dir`` (or a folder set on the SparkContext) must be a
    folder every executor can reach.  Only a local-mode session without one gets
    a fresh temporary folder; on a cluster a missing setting is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="followrank-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame``, computed now and kept in the checkpoint folder, which cuts its lineage and leaves no cache behind."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/followrank-{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame) -> DataFrame:
    """``frame``, computed now and kept as a Parquet table, which takes much less room than ``checkpointed`` rows."""
    folder = work_dir(frame.sparkSession, "stored")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
