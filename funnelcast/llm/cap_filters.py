"""Near-duplicate embeddings found through spherical caps.

A set of random directions is built from two small codebooks: every sum of two
codes, one from each, is a direction. A vector belongs to the caps of the
directions that have the largest inner products with it, always the same number;
the code's structure lists them from two short score lists. The codes are Gaussian
and as long as the vector, so the chance that two vectors share a cap depends on
their cosine alone, not on their length or on which components are large.
Similar vectors share caps with high probability, and only vectors of one label
that share a cap are compared, exactly and in double precision. Equal vectors are
reduced to one first, and the members of a cap meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.operators.identity import connected_components
from funnelcast.workspace import checkpoint_dir

SIMILARITY = 0.93
CODES = 256  # per codebook: 65,536 directions
# Caps of each vector. About one pair in 7,000 at the least similarity shares none of them.
CAPS = 32
BLOCK = 1000


def codebooks(dims: int, codes: int = CODES, seed: int = 11) -> np.ndarray:
    """Two matrices of Gaussian codes."""
    return np.random.default_rng(seed).standard_normal((2, codes, dims))


def caps(vectors: np.ndarray, books: np.ndarray, count: int = CAPS) -> np.ndarray:
    """The numbers of the ``count`` best directions of each of the unit ``vectors``, one row per vector."""
    scores = [vectors @ book.T for book in books]
    ranked = [np.argsort(-s, axis=1)[:, :count] for s in scores]
    # A sum of the codes ranked i and j has i * j sums at least as good, itself included.
    i, j = np.nonzero(np.outer(np.arange(1, count + 1), np.arange(1, count + 1)) <= count)
    first, second = ranked[0][:, i], ranked[1][:, j]
    total = np.take_along_axis(scores[0], first, 1) + np.take_along_axis(scores[1], second, 1)
    best = np.argpartition(-total, count - 1, axis=1)[:, :count]
    return np.take_along_axis(first * books.shape[1] + second, best, 1)


def _unit(rows: list) -> np.ndarray:
    x = np.array(rows, np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _in_caps(distinct: DataFrame, dims: int) -> DataFrame:
    books = codebooks(dims)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                own = caps(_unit(batch["embedding"].to_pylist()), books).astype(np.int32)
                ends = np.arange(len(own) + 1, dtype=np.int32) * CAPS
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(own.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "caps"])

    return distinct.mapInArrow(spread, "label int, embedding array<float>, id long, copies long, caps array<int>")


def _compare(frame: pd.DataFrame, similarity: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Links of one block: ids, number of linked vectors, smallest id reachable inside the block.

    A pair that shares several caps is counted in the first of them only. Two
    different parts of a cap meet across, one part with itself.
    """
    unit, ids, own = _unit(frame["embedding"].tolist()), frame["id"].to_numpy(), frame["own"].to_numpy()
    near = unit @ unit.T >= similarity
    np.fill_diagonal(near, False)
    if frame["low"].iloc[0] != frame["high"].iloc[0]:
        near &= own[:, None] != own
    if not near.any():
        return
    some = np.flatnonzero(near.any(axis=1))
    near, ids, copies = near[np.ix_(some, some)], ids[some], frame["copies"].to_numpy()[some]
    cap = frame["cap"].iloc[0]
    lists = [c[c < cap] for c in frame["caps"].iloc[some]]
    _, code = np.unique(np.concatenate(lists), return_inverse=True)
    owner = np.repeat(np.arange(len(lists)), [len(c) for c in lists])
    earlier = np.zeros((len(ids), int(code.max(initial=-1)) + 1), np.float32)
    earlier[owner, code] = 1
    fresh = near & (earlier @ earlier.T == 0)
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    yield ids, fresh @ copies, root


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not NULL and their
    cosine is at least ``similarity``. NULL and zero vectors and those with a
    NULL, infinite or NaN component have no links. Ids are taken as unique; all
    usable vectors must have one length. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vectors = vectors.select("vec_id", "embedding", "label")
    sound = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    distinct = vectors.where(sound).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    one = distinct.select(F.size("embedding").alias("n")).first()
    if one is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = _in_caps(distinct, one["n"]).checkpoint()
    members = placed.select("label", "id", F.explode("caps").alias("cap"))
    sizes = members.groupBy("label", "cap").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = members.join(sizes, ["label", "cap"]).withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "label", "cap", "id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    full = met.join(placed.drop("label"), "id")
    tasks = max(1, distinct.count() // 500)

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = [x for _, block in frame.groupby(["label", "cap", "low", "high"], sort=False)
                 for x in _compare(block, similarity)]
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 3
        out = pd.DataFrame(dict(zip(["id", "links", "root"], map(np.concatenate, columns))))
        return out.groupby(["id", "root"], as_index=False)["links"].sum()[["id", "links", "root"]]

    part = F.pmod(F.xxhash64("label", "cap", "low", "high"), F.lit(tasks))
    found = full.groupBy(part.alias("part")).applyInPandas(
        lambda key, frame: compare(frame), "id long, links long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(spark, found.select("id"), found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    per_text = distinct.join(links, "id", "left").join(classes, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    usable = vectors.withColumn("_sound", F.coalesce(sound, F.lit(False)))
    joined = usable.where("_sound").join(per_text, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = usable.where("not _sound").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
