"""Joins in which any key may hold a large share of all rows.

A frequent-items sketch of fixed size finds the hot keys while the rows are stored, so
their source is read once. The rows of a hot key are dealt over many partitions by a hash of
their own contents, and the one row they meet on the other side is copied to each of
these. All other rows join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from funnelcast.workspace import checkpoint_dir

# Hot keys are cut into pieces so small that this many make up a partition: they then fill all partitions evenly.
PIECES = 32
MOST_PIECES = 250_000  # what the sketch can tell apart in bounded memory


def spread_hot_keys(many: DataFrame, one: DataFrame, keys: list[str], by: list[str],
                    partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``_piece``, to be joined on ``keys`` and it.

    ``one`` has one row per key. The rows of a hot key in ``many`` are told apart by the columns ``by``. The
    pieces depend on the data alone, so a task that runs again after a lost executor gives the same rows.
    """
    spark = many.sparkSession
    checkpoint_dir(spark)
    total = min(PIECES * (partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))), MOST_PIECES)
    seen = Observation("hot keys")
    many = many.withColumn("_hash", F.xxhash64(*keys)).observe(
        seen, F.expr(f"approx_top_k(_hash, {total}, {4 * total})").alias("top"), F.count(F.lit(1)).alias("n")).checkpoint()
    found = seen.get
    # At most ``total`` keys can have more rows than one piece.
    hot = [(key, -(-count * total // found["n"])) for key, count in found.get("top") or [] if count * total > found["n"]]
    if not hot:
        return many.drop("_hash").withColumn("_piece", F.lit(0)), one.withColumn("_piece", F.lit(0))
    hot = F.broadcast(spark.createDataFrame(hot, "_hash long, _pieces long"))
    pieces = F.coalesce("_pieces", F.lit(1))
    many = many.join(hot, "_hash", "left").withColumn("_piece", F.pmod(F.xxhash64(*by), pieces))
    one = one.withColumn("_hash", F.xxhash64(*keys)).join(hot, "_hash", "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)))
    return many.drop("_hash", "_pieces"), one.drop("_hash", "_pieces")
