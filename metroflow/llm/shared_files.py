"""Files that tasks read or write themselves."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame


def share_file(df: DataFrame, path: str) -> str:
    """Send a small file, such as a vocabulary, to every executor; returns the name for ``SparkFiles.get`` there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder given as a path or as an address such as ``hdfs://...``."""
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
