"""Reading the pipeline tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.session import prepare
from rosterline.sources.schemas import SCHEMAS

TABLES = tuple(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Read a Parquet table (one folder or several) and project it onto its declared
    schema.

    Missing columns come back as typed NULLs, extra columns are dropped, and column
    order follows the declaration, so later unions by name line up.
    """
    prepare(spark)
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    if name not in SCHEMAS:
        return df
    schema = SCHEMAS[name]
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(folder, name), name)
