"""Landing a full CRM snapshot as Parquet and loading it into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from funnelcast.sources.partitioned import table_location
from funnelcast.sources.runs import Run


def land_snapshot(df: DataFrame, path: str, compression: str = "snappy") -> int:
    """Write ``df`` as Parquet to ``path``, replacing the previous extract; return rows landed.

    The row count is observed while writing (one pass over the source). Executors
    write their own files in parallel; the schema is that of ``df`` (for a JDBC
    source, the database's column metadata), never inferred from a first batch.
    """
    observation = Observation("landing")
    (df.observe(observation, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("compression", compression).parquet(path))
    return int(observation.get["rows"])


def load_raw(spark: SparkSession, path: str, table: str, run: Run | None = None) -> int:
    """Replace the raw-layer table with the landed rows (a snapshot: never appended).

    The rows go to one of three folders that neither readers nor an undo of the last
    run need, and the table is pointed there once they are complete. A run that is
    stopped leaves the table as it was. With ``run`` the old rows are kept for its undo.
    """
    observation = Observation(f"raw_{table}")
    landed = spark.read.parquet(path).observe(observation, F.count(F.lit(1)).alias("rows"))
    database = spark.sql(f"DESCRIBE DATABASE {table.rpartition('.')[0] or 'default'}").where(
        "info_name = 'Location'").first()["info_value"]
    current = snapshot_place(spark, table)
    kept = run.keep(table, current) if run else current
    used = {current.get("folder"), kept.get("folder")}
    folder = next(f for v in "abc" if (f := f"{database.rstrip('/')}/{table.rpartition('.')[2]}-{v}") not in used)
    landed.write.mode("overwrite").parquet(folder)
    columns = ", ".join(f"`{name}` {kind}" for name, kind in landed.dtypes)
    point_snapshot(spark, table, {"folder": folder, "columns": columns})
    return int(observation.get["rows"])


def snapshot_place(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder and columns of a snapshot table; empty if it does not exist."""
    if not spark.catalog.tableExists(table):
        return {"folder": "", "columns": ""}
    return {"folder": table_location(spark, table),
            "columns": ", ".join(f"`{name}` {kind}" for name, kind in spark.table(table).dtypes)}


def point_snapshot(spark: SparkSession, table: str, place: dict[str, str]) -> None:
    """Makes a snapshot table read another folder; without a folder the table goes, its files stay."""
    if place["folder"] and snapshot_place(spark, table)["columns"] == place["columns"]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{place['folder']}'")
        spark.catalog.refreshTable(table)
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if place["folder"]:
        spark.sql(f"CREATE TABLE {table} ({place['columns']}) USING parquet LOCATION '{place['folder']}'")
