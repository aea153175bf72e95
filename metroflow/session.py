"""Session settings every job relies on, and where jobs keep their files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_wall_clock(spark: SparkSession) -> None:
    """Timestamps in the tables are local wall-clock values; pin the session zone so that bucket arithmetic on
    epoch seconds equals arithmetic on the wall clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a private temporary folder is created and registered, as a test session
    would; on a cluster the setting is required, since a machine-local folder would be lost with its executor."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running metroflow jobs")
        found = tempfile.mkdtemp(prefix="metroflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/metroflow-runs/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps read it instead of computing it again,
    survive lost executors, and the planner knows its size."""
    path = run_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def prepare(spark: SparkSession) -> None:
    use_wall_clock(spark)
    checkpoint_root(spark)
