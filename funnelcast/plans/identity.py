"""People across the CRM: e-mail and phone identities linked into clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.functions.contacts import BLANK_HASH
from funnelcast.operators.identity import connected_components
from funnelcast.workspace import checkpoint_dir


def identity_key(prefix: str, col: str):
    """The identity a hash column names; NULL for a missing or blank contact."""
    c = F.col(col)
    return F.when(c.isNotNull() & (c != F.lit(BLANK_HASH)), F.concat(F.lit(prefix), c))


def contact_identity_clusters(spark: SparkSession, enrolments: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per identity ('e:' + e-mail hash, 'p:' + phone hash) with its cluster.

    Two identities on one row (lead or enrolment) are linked, transitively across
    rows. The hash of the empty text is no identity, so blank contacts link
    nothing. cluster_id is the smallest identity of the component in text order.

    The component search shuffles every edge in every round, so when the
    identities' 64-bit hashes are collision-free (checked exactly) it runs on
    those 8-byte ids instead of the 66-character texts; the text-order
    cluster_id is then taken per component in one final aggregation.
    """
    rows = enrolments.select("email_hash", "phone_hash").unionByName(leads.select("email_hash", "phone_hash"))
    pairs = rows.select(identity_key("e:", "email_hash").alias("src"), identity_key("p:", "phone_hash").alias("dst"))
    # Distinct (e-mail, phone) identity pairs, written once to the shared
    # checkpoint folder: both the edges and the vertex list are read from it.
    checkpoint_dir(spark)
    links = pairs.where(F.col("src").isNotNull() | F.col("dst").isNotNull()).distinct().checkpoint()
    return clusters_from_links(spark, links)


def clusters_from_links(spark: SparkSession, links: DataFrame, hashed_ids: bool | None = None) -> DataFrame:
    """Clusters of the identities in ``links`` (src, dst; either may be NULL).

    ``hashed_ids=None`` uses 64-bit hash ids when they are collision-free.
    """
    vertices = links.select(F.explode(F.array("src", "dst")).alias("key")).where(F.col("key").isNotNull())
    keyed = vertices.distinct().withColumn("id", F.xxhash64("key"))
    if hashed_ids is None:
        hashed_ids = keyed.groupBy("id").count().where(F.col("count") > 1).isEmpty()
    if hashed_ids:
        edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
            F.xxhash64("src").alias("src"), F.xxhash64("dst").alias("dst"))
        labels = connected_components(spark, keyed.select("id"), edges)
        members = keyed.join(labels, "id").select("key", "component")
    else:
        edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        labels = connected_components(spark, vertices.select(F.col("key").alias("id")), edges)
        members = labels.select(F.col("id").alias("key"), "component")
    clusters = members.groupBy("component").agg(
        F.min("key").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "component").select(
        F.col("key").alias("contact_key"), "cluster_id", "cluster_size")
