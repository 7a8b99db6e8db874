"""Read and write tables stored as ``<name>.parquet`` or ``<name>.csv`` under a base directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.model import TABLES
from tallyhouse.sources.csv_files import WRITE_OPTIONS


def table_path(base_dir: str, name: str, file_format: str = "parquet") -> str:
    """Return the path of a table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.{file_format}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, using its declared schema if the model has one."""
    reader = spark.read.schema(TABLES[name].schema) if name in TABLES else spark.read
    return reader.parquet(table_path(base_dir, name))


def read_tables(
    spark: SparkSession, base_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several Parquet tables, keyed by name."""
    return {name: read_table(spark, base_dir, name) for name in names}


def save_parquet(df: DataFrame, base_dir: str, name: str) -> str:
    """Overwrite a Parquet table and return its path. The schema is preserved even with no rows."""
    path = table_path(base_dir, name)
    df.write.mode("overwrite").parquet(path)
    return path


def save_csv(df: DataFrame, base_dir: str, name: str) -> str:
    """Overwrite a CSV table and return its path. Every file has a header, even with no rows."""
    path = table_path(base_dir, name, "csv")
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path
