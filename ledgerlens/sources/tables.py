"""Table scans: one Parquet file or folder per table under a data directory,
by path or by name once registered, and stored tables that stand in for
temporary tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema.

    The scan is lazy: Catalyst prunes the columns and pushes the filters of
    whatever query is built on top of it into the Parquet reader.
    """
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, in any file system Spark reaches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back.

    The stored copy replaces a temporary table: later steps read the files
    instead of re-running the lineage that produced them, and a lost
    executor only costs the current stage.  The path must not exist yet.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_tables(spark: SparkSession, data_dir: str, names: Sequence[str] | None = None) -> list[str]:
    """Make the tables under ``data_dir`` addressable by name, in SQL and
    through ``spark.table(name)``, as session views over their lazy scans.

    ``names`` defaults to every known table that exists under ``data_dir``.
    Returns the names registered.
    """
    wanted = list(names) if names is not None else [n for n in TABLES if path_exists(spark, table_path(data_dir, n))]
    for name in wanted:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return wanted


def replace_temp_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop the session table ``name`` if present, store ``df`` at ``path``
    and register the stored copy under ``name``.

    The stored copy is what later statements read by name, so they never
    re-run the query that filled it.
    """
    df.sparkSession.catalog.dropTempView(name)
    stored = store_table(df, path)
    stored.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
