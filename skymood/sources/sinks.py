"""Writers for tables, exports and collected lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a table written by ``write_parquet``."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads. Other errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def numbered_parts(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the subfolders ``<prefix><number>``, ascending. Only names are listed."""
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    names = [status.getPath().getName() for status in found]
    return sorted(int(name[len(prefix):]) for name in names if re.fullmatch(f"{re.escape(prefix)}-?[0-9]+", name))


def complete_parts(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers of the subfolders ``<prefix><number>`` that were written to the end, ascending."""
    return [number for number in numbered_parts(spark, path, prefix) if path_exists(spark, f"{path}/{prefix}{number}/_SUCCESS")]


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace earlier output with headerless comma-separated rows.

    ``single_file`` funnels the export through one task; use it only for
    exports known to be small.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", "false").csv(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Replace the folder at ``path`` with one text line per row."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
