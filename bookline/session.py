"""Where jobs keep what they write, and a session for running the jobs from the command line.

Outputs (landed tables, quarantines, stream checkpoints) live under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors. A session without that setting is an
error rather than a silent fallback to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return base.rstrip("/")


def work_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Output folder of a job under the shared folder; ``fresh`` adds a unique run folder."""
    path = f"{shared_dir(spark)}/bookline/{job}"
    return f"{path}/run-{uuid.uuid4().hex[:12]}" if fresh else path


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage: an expensive upstream (deduplication, a replay) runs once even when
    several branches read the result, a lost executor re-reads files instead of recomputing, and
    each branch scans only the columns it uses.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, '_materialized', fresh=True)}-{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def local_session(cores: int = 8, app: str = "bookline") -> SparkSession:
    """A session for running jobs on one machine: UTC, adaptive execution, Arrow, no UI."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(cores))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())
