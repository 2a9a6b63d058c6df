"""Readers for the operational source tables and the forecast files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.sources.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table (``<source_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    name: str,
    query_or_table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a source table from a database over JDBC, cast to its declared schema.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that executors run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query_or_table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    raw = reader.load()
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields])


FORECAST_FILE_SCHEMA = "date date, actual double, forecast double"


def read_forecast_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read forecast-versus-actual CSV files; ``series`` is named by each file.

    A path may be a single CSV file (``shipment_count.csv``) or a folder of part
    files written by Spark (``shipment_count.csv/part-...``); the series is the
    file's or the folder's base name without ``.csv``.
    """
    df = spark.read.schema(FORECAST_FILE_SCHEMA).option("header", True).csv(list(paths))
    path = F.col("_metadata.file_path")
    folder_name = F.regexp_extract(path, r"/([^/]+)/part-[^/]*$", 1)
    file_name = F.regexp_extract(path, r"/([^/]+)$", 1)
    base = F.when(folder_name != "", folder_name).otherwise(file_name)
    series = F.regexp_replace(base, r"\.csv$", "")
    return df.select(series.alias("series"), "date", "actual", "forecast")


def write_forecast_files(df: DataFrame, folder: str, series_names: Sequence[str]) -> list[str]:
    """Write one CSV (with header) per series of ``(series, date, actual, forecast)``; return the paths."""
    paths = []
    for name in series_names:
        path = f"{folder.rstrip('/')}/{name}.csv"
        (
            df.where(F.col("series") == name)
            .select("date", "actual", "forecast")
            .orderBy("date")
            .coalesce(1)
            .write.mode("overwrite")
            .option("header", True)
            .csv(path)
        )
        paths.append(path)
    return paths
