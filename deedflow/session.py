"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or streaming checkpoints put them under the folder
named by ``spark.checkpoint.dir``.  On a cluster that setting must point at
shared storage; :func:`work_root` never falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "deedflow") -> SparkSession:
    """A local-mode session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # A checkpoint folder named by the environment wins; ``checkpoint_dir`` only fills a gap.
    if checkpoint_dir and not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh temporary folder of its own (the local machine is then
    the whole cluster); a cluster session without it is an error.
    """
    root = _configured_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="deedflow-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result as Parquet under the shared checkpoint folder and read it back.

    Used where a plan reads the same intermediate more than once: it is
    computed once, stored columnar and compressed, and the lineage back to the
    sources is cut, so a lost executor does not send the job back to them.
    """
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/deedflow-{purpose}-{uuid.uuid4().hex[:12]}"
