"""Extract a table or query from a relational database with Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 100_000


def jdbc_options(url: str, table: str | None = None, query: str | None = None,
                 fetch_size: int = DEFAULT_FETCH_SIZE, partition_column: str | None = None,
                 lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                 properties: dict | None = None) -> dict[str, str]:
    """Reader options for a full-table or query extract.

    A query is wrapped as a derived table (``dbtable="(query) q"``), because
    Spark's ``query`` option cannot be combined with ``partitionColumn``. With a
    numeric or date ``partition_column`` and bounds, ``num_partitions`` executors
    read disjoint key ranges in parallel, ``fetch_size`` rows per round trip.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query.strip().rstrip(';')}) q"
    options = {"url": url, "dbtable": source, "fetchsize": str(fetch_size)}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        options.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    options.update({k: str(v) for k, v in (properties or {}).items()})
    return options


def jdbc_extract(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                 **kwargs) -> DataFrame:
    """Read a table (default: every row) or a query; the schema comes from JDBC metadata."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, query, **kwargs)).load()
