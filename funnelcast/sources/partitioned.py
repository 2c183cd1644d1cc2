"""Date-partitioned catalog tables refreshed over a trailing window of dates.

A refresh replaces every date of a window ``[start, end]`` with new rows. It is
idempotent (a rerun leaves the same table), older dates are untouched, and a
window date that gets no new rows ends up empty.

Each date has up to three folders, its versions. New rows go to a version that neither
readers nor an undo of the last run need; then the date is pointed there, one
date after the other, and only at the end are window dates without new rows
dropped. A reader finds either the old or the new rows of a date, never none, and a read
that began before the refresh can finish. The next refresh but one writes over the
old version, so storage stays bounded however often a date is refreshed. A run that is
stopped leaves some dates old, and a rerun finishes the work.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelcast.sources.runs import Run

# Table storage option that makes INSERT OVERWRITE replace only the partitions it writes.
DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}
VERSION = "_version"  # the folder level that tells a date's versions apart
VERSIONS = ("a", "b", "c")
LOADING = "funnelcast.loading"  # set while the first history of a table is being stored


@dataclass
class WindowWrite:
    """What one window refresh wrote."""

    table: str
    rows: int
    dates: list = field(default_factory=list)
    dropped: list = field(default_factory=list)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_empty_partitioned_table(spark: SparkSession, table: str, schema, date_col: str,
                                   properties: str = "") -> None:
    """Declare an empty Parquet table partitioned by ``date_col`` (DDL only, no job).

    The table names its own folder, so rows outlive the entries of the catalog and
    what a stopped run left in the folder does no harm.
    """
    database, _, name = table.rpartition(".")
    place = spark.sql(f"DESCRIBE DATABASE {database or 'default'}").where("info_name = 'Location'").first()["info_value"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = ", ".join(f"'{k}' '{v}'" for k, v in DYNAMIC_OVERWRITE.items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet OPTIONS ({options}) "
              f"PARTITIONED BY (`{date_col}`) LOCATION '{place.rstrip('/')}/{name}' {properties}")


def adopt_history(spark: SparkSession, df: DataFrame, table: str, date_col: str) -> bool:
    """Start a stored table from existing history if it does not exist yet.

    Returns True when the history was stored. A load that was stopped is done again.
    """
    if table_exists(spark, table) and not table_property(spark, table, LOADING) == "yes":
        return False
    fields = [f for f in df.schema.fields if f.name != date_col] + [df.schema[date_col]]
    create_empty_partitioned_table(spark, table, StructType(fields), date_col, f"TBLPROPERTIES ('{LOADING}' = 'yes')")
    observation = Observation(f"history_{table}")
    _write_versions(df.observe(observation, F.collect_set(date_col).alias("dates")), table_location(spark, table),
                    date_col, F.lit(VERSIONS[0]))
    stored = _stored_dates(spark, table)
    _point(spark, table, date_col, {day: _place(table_location(spark, table), VERSIONS[0], date_col, day)
                                    for day in sorted(observation.get["dates"])}, stored)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LOADING}' = 'no')")
    return True


def table_property(spark: SparkSession, table: str, name: str) -> str | None:
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return found.get(name)


def overwrites_dynamically(spark: SparkSession, table: str) -> bool:
    """Whether INSERT OVERWRITE on ``table`` replaces only the partitions it writes."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name") == "Storage Properties").collect()
    return any("partitionOverwriteMode=dynamic" in (r.data_type or "") for r in details)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder the catalog names for ``table``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"].rstrip("/")


def _dates(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _place(root: str, version: str, date_col: str, day: dt.date) -> str:
    return f"{root}-versions/{VERSION}={version}/{date_col}={day.isoformat()}"


def _write_versions(df: DataFrame, root: str, date_col: str, version: Column) -> None:
    """Stores the rows by version and date; other dates and versions are left alone."""
    (df.withColumn(VERSION, version).write.mode("overwrite").options(**DYNAMIC_OVERWRITE)
     .partitionBy(VERSION, date_col).parquet(f"{root}-versions"))


def _stored_dates(spark: SparkSession, table: str) -> set[dt.date]:
    return {dt.date.fromisoformat(r["partition"].partition("=")[2])
            for r in spark.sql(f"SHOW PARTITIONS {table}").collect() if not r["partition"].endswith("__")}


def date_places(spark: SparkSession, table: str, date_col: str, days: list[dt.date]) -> dict[dt.date, str | None]:
    """The folder of each date's rows; None for a date that the table does not hold."""
    stored = _stored_dates(spark, table)
    places: dict[dt.date, str | None] = dict.fromkeys(days)
    for day in stored.intersection(days):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({date_col} = '{day.isoformat()}')").collect()
        places[day] = next(r["data_type"] for r in rows if r["col_name"] == "Location").rstrip("/")
    return places


def _point(spark: SparkSession, table: str, date_col: str, places: dict[dt.date, str | None], stored: set[dt.date]) -> None:
    """Makes the table read each date from its folder, and drops dates without one at the end."""
    part = lambda day: f"PARTITION ({date_col} = '{day.isoformat()}')"
    for day in sorted(d for d, place in places.items() if place and d in stored):
        spark.sql(f"ALTER TABLE {table} {part(day)} SET LOCATION '{places[day]}'")
    new = sorted(d for d, place in places.items() if place and d not in stored)
    for at in range(0, len(new), 100):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
            f"{part(day)} LOCATION '{places[day]}'" for day in new[at:at + 100]))
    if gone := sorted(d for d, place in places.items() if not place and d in stored):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(map(part, gone)))
    spark.catalog.refreshTable(table)


def restore_dates(spark: SparkSession, table: str, date_col: str, places: dict[str, str | None]) -> None:
    """Points the dates (ISO texts) back to the folders they had; those that had none are empty again."""
    _point(spark, table, date_col, {dt.date.fromisoformat(d): p for d, p in places.items()}, _stored_dates(spark, table))


def replace_date_window(spark: SparkSession, df: DataFrame, table: str, date_col: str,
                        start: dt.date, end: dt.date, run: Run | None = None) -> WindowWrite:
    """Make the window's dates of ``table`` hold exactly the rows of ``df``.

    Rows dated outside the window fail the write instead of touching other dates.
    The written row count and dates are observed during the write itself, so
    ``df`` is computed once. With ``run`` the old rows are kept for its undo.
    """
    d = F.col(date_col)
    guarded = df.withColumn(date_col, F.when(d.between(F.lit(start), F.lit(end)), d).otherwise(
        F.raise_error(F.concat(F.lit(f"row outside the window {start}..{end} of {table}: "),
                               d.cast("string")))))
    observation = Observation(f"window_{table}")
    observed = guarded.observe(observation, F.count(F.lit(1)).alias("rows"),
                               F.collect_set(d).alias("dates"))
    if table_exists(spark, table):
        if not overwrites_dynamically(spark, table):
            raise ValueError(f"{table} was not created for window replacement (dynamic partition overwrite)")
        observed = observed.select(*spark.table(table).columns)
    else:
        fields = [f for f in df.schema.fields if f.name != date_col] + [df.schema[date_col]]
        create_empty_partitioned_table(spark, table, StructType(fields), date_col)
    days = _dates(start, end)
    current = date_places(spark, table, date_col, days)
    kept = run.keep(table, {day.isoformat(): place for day, place in current.items()}) if run else {}
    root, version = table_location(spark, table), F.lit(VERSIONS[0])
    places = {}
    for day in days:
        used = {current[day], kept.get(day.isoformat())}
        free = next(v for v in VERSIONS if _place(root, v, date_col, day) not in used)
        places[day] = _place(root, free, date_col, day)
        if free != VERSIONS[0]:
            version = F.when(d == F.lit(day), free).otherwise(version)
    _write_versions(observed, root, date_col, version)
    metrics = observation.get
    written = set(metrics["dates"])
    _point(spark, table, date_col, {day: places[day] if day in written else None for day in days},
           {day for day, place in current.items() if place})
    return WindowWrite(table, int(metrics["rows"]), sorted(written), [day for day in days if day not in written])


def read_window(spark: SparkSession, table: str, date_col: str, start: dt.date, end: dt.date,
                columns: list[str] | None = None) -> DataFrame:
    """The stored rows of a window (partition-pruned read), in ``columns`` order."""
    df = spark.table(table).where(F.col(date_col).between(F.lit(start), F.lit(end)))
    return df.select(*columns) if columns else df
