"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.schemas import INPUT_SCHEMAS


def table_path(root: str, name: str) -> str:
    """``<root>/<name>.parquet``: a Parquet file or folder (partitioned or not)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table with its declared schema (no inference, no full-file scan)."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def table_scan(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Named columns of a catalog table; Spark prunes the scan to them."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def conform(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None,
            casts: dict[str, str] | None = None) -> DataFrame:
    """Select, rename (``{source: output}``), cast and order columns into a declared layout."""
    casts = casts or {}
    source = {out: src for src, out in (renames or {}).items()}
    out = []
    for name in columns:
        col = F.col(source.get(name, name))
        out.append((col.cast(casts[name]) if name in casts else col).alias(name))
    return df.select(*out)
