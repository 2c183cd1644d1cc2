"""Reproducible shuffle into shards by a Feistel permutation of global row numbers.

Rows are numbered 0..n-1 in key order, a keyed permutation of that range gives
each its place in the shuffled corpus, and place p goes to shard p mod k, slot
p div k. Shard and slot of any row number can be computed without the data, the
same seed always gives the same order, and shard counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.workspace import checkpoint_dir

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A keyed 64-bit mixing function (two multiply-xorshift steps)."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def permute(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The places of row ``numbers`` in a keyed permutation of 0..n-1, or with ``inverse`` the other way.

    A balanced Feistel network permutes the smallest even-bit range that holds
    n (under 4n values); a result outside 0..n-1 is encrypted again until it
    falls inside (cycle walking), which keeps the map one-to-one.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = [(seed * ROUNDS + r + 1) * 0xBF58476D1CE4E5B9 % 2**64 for r in range(ROUNDS)]
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    with np.errstate(over="ignore"):
        while len(todo):
            left, right = out[todo] >> half, out[todo] & mask
            for key in reversed(keys) if inverse else keys:
                if inverse:
                    left, right = right ^ (_mix(left, key) & mask), left
                else:
                    left, right = right, left ^ (_mix(right, key) & mask)
            out[todo] = (left << half) | right
            todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """``df`` with ``row_number`` from 0 in the order of the columns, and the number of rows.

    Rows equal in all order columns are interchangeable and may be numbered
    either way; they are spread over tasks by their place in the input. The
    sorted rows are checkpointed, so numbers cannot change when a task is run
    again. Only one count per partition reaches the driver.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [*order, "_place"]
    ranged = df.withColumn("_place", F.monotonically_increasing_id()).repartitionByRange(*keys)
    stored = ranged.sortWithinPartitions(*keys).drop("_place").withColumns({
        "_part": F.spark_partition_id(),
        "_within": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))}).checkpoint()
    counts = sorted(stored.groupBy("_part").count().collect())
    before = np.cumsum([0, *(r["count"] for r in counts)]).tolist()
    starts = spark.createDataFrame([(r["_part"], b) for r, b in zip(counts, before)], "_part int, _start long")
    numbered = stored.join(F.broadcast(starts), "_part").withColumn("row_number", F.col("_start") + F.col("_within"))
    return numbered.drop("_part", "_within", "_start"), before[-1]


def shuffled_shards(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard and row_number for every document.

    ``size`` is the text's UTF-8 bytes plus 16 for framing. A NULL text has no
    bytes; a NULL doc_id sorts first. Repeated rows keep a slot each, and an
    empty table gives an empty result. ``grown_shard`` is NULL: under the law
    ``rows`` another shard count deals all rows anew.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    numbered, n = number_rows(slim, "doc_id", "size", "text_crc32")

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("_place", place("row_number"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"_place div {int(shards)}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "row_number")
