"""Daily shards of the web-analytics export.

The export is one table per day, ``events_YYYYMMDD``, plus ``events_intraday_YYYYMMDD``
for the unfinished day. Here the shard name is the ``shard`` column of the event
table: stored as a Hive-style partition column (``shard=events_20250310/``) the
range filter prunes whole folders; stored as a plain column it becomes a pushed
Parquet filter that skips row groups by their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelcast.schemas import RAW_EVENTS

SHARD_PREFIX = "events_"
INTRADAY_PREFIX = "events_intraday_"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All export rows (intraday shards included) with the declared nested schema."""
    return spark.read.schema(RAW_EVENTS).parquet(path)


def daily_shards(raw: DataFrame) -> DataFrame:
    """Rows of daily shards only; intraday shards copy rows of a daily one."""
    shard = F.col("shard")
    return raw.where(shard.startswith(SHARD_PREFIX) & ~shard.startswith(INTRADAY_PREFIX))


def shard_range(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of shards whose suffix (text after 'events_') lies in [start, end] as text.

    The text comparison leaves intraday shards out ('intraday_...' sorts after any
    digits) and a missing day is no error. Because every qualifying name starts with
    'events_', comparing whole names with the prefixed bounds is the same test and
    can be pushed to the scan.
    """
    shard = F.col("shard")
    return raw.where(
        shard.startswith(SHARD_PREFIX)
        & (shard >= F.lit(SHARD_PREFIX + start))
        & (shard <= F.lit(SHARD_PREFIX + end))
    )


def sharded_scan(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Read only the shards in the suffix range, with the declared nested schema."""
    return shard_range(read_events(spark, path), start, end)


def shard_folders(spark: SparkSession, root: str, start: str, end: str) -> dict[str, str]:
    """Name and path of the folders ``events_<suffix>`` under ``root`` whose suffix lies in [start, end] as text."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {f.getPath().getName(): f.getPath().toString() for f in files.listStatus(place) if f.isDirectory()}
    return {name: path for name, path in sorted(found.items())
            if name.startswith(SHARD_PREFIX) and start <= name.removeprefix(SHARD_PREFIX) <= end}


def scan_shard_folders(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    """The export rows of the daily shard folders in the range; the folder's name is the ``shard`` column.

    Only the folders in the range are opened. A missing day is no error, and without any
    folder the result is empty. Intraday folders lie outside every range of dates.
    """
    stored = StructType([f for f in RAW_EVENTS.fields if f.name != "shard"])
    shards = shard_folders(spark, root, start, end)
    if not shards:
        return spark.createDataFrame([], RAW_EVENTS)
    rows = spark.read.schema(stored).parquet(*shards.values())
    shard = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return rows.withColumn("shard", shard).select(*RAW_EVENTS.names)


def shard_date(shard_col: str = "shard"):
    """The yyyyMMdd suffix of a daily shard name as a date (NULL if it is not one)."""
    return F.try_to_date(F.substring(F.col(shard_col), len(SHARD_PREFIX) + 1, 8), "yyyyMMdd")
