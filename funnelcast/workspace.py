"""Where the library keeps what it writes: stored tables, landing folders, checkpoints.

On a cluster the session names shared storage in ``spark.checkpoint.dir`` (and
``spark.sql.warehouse.dir``); the library reads those settings and never falls
back to a machine-local temporary folder. A :class:`Workspace` is one isolated
set of namespaces (raw, etl, delivery) under such a folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, set on the context if needed.

    Uses the context's folder, else ``spark.checkpoint.dir``; only when neither
    is set does it pick ``<warehouse>/_checkpoints`` under the session's warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """Three namespaces (raw, etl, delivery) plus a landing and a stream folder."""

    root: str
    prefix: str

    @property
    def raw_db(self) -> str:
        return f"{self.prefix}_raw"

    @property
    def etl_db(self) -> str:
        return f"{self.prefix}_etl"

    @property
    def delivery_db(self) -> str:
        return f"{self.prefix}_delivery"

    def table(self, name: str, layer: str = "etl") -> str:
        return f"{getattr(self, layer + '_db')}.{name}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self.path("landing", "crm_enrolments")

    def create(self, spark: SparkSession) -> "Workspace":
        for layer in ("raw", "etl", "delivery"):
            db = getattr(self, layer + "_db")
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.path(layer)}'")
        return self


@contextmanager
def scratch_folder(spark: SparkSession, ws: Workspace) -> Iterator[str]:
    """A new folder beside the tables for one job's intermediate rows; it goes when the job ends."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ws.path("scratch", uuid.uuid4().hex))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    try:
        yield path.toString()
    finally:
        files.delete(path, True)


def _shared_folder(spark: SparkSession) -> str:
    return (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir") or warehouse_dir(spark)).rstrip("/")


def open_workspace(spark: SparkSession, name: str) -> Workspace:
    """The workspace called ``name`` under the warehouse, with the tables of earlier runs; created if missing.

    Tables outlive the session only with a persistent metastore. ``name`` must be
    a plain identifier, as it becomes part of the database names.
    """
    if not name.isidentifier():
        raise ValueError(f"not a plain identifier: {name!r}")
    return Workspace(root=f"{warehouse_dir(spark)}/{name}", prefix=name).create(spark)


def new_workspace(spark: SparkSession, name: str = "funnelcast") -> Workspace:
    """A fresh, empty workspace under the session's shared folder, unique per call."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    token = uuid.uuid4().hex[:10]
    root = f"{_shared_folder(spark)}/{name}/{stamp}-{token}"
    return Workspace(root=root, prefix=f"{name}_{token}").create(spark)
