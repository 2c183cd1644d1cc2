"""Near-duplicate documents by DartMinHash signatures of their five-word shingles.

A weighted set is a row of columns, one per element and as high as its weight.
Hashed darts fall on that area at a fixed rate, the same for every set that
holds an element, and each dart carries a rank and one of k signature
coordinates. The earliest dart of every coordinate is the signature; two sets
agree in a coordinate with a probability equal to their weighted Jaccard
similarity. About k log k darts fill a signature, however long the document.

Documents that agree in a band of coordinates are compared exactly. Exact copies
are reduced to one document first, and within a band's group everyone is first
compared with the smallest id only. Then only documents of a group that this
left in different classes are compared with each other, so that a large group of
copies costs its size rather than its square, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.operators.identity import connected_components
from funnelcast.workspace import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
# A pair at 0.8 meets in one of 44 bands of 8 coordinates with probability 0.9997, one that
# shares a common passage and has 0.3 with 0.003.
BANDS, ROWS = 44, 8
BATCH_WORDS = 300_000
# Bands with more documents are compared in blocks instead of pair by pair.
MAX_PAIRED = 50
BLOCK = 1000
# Chance of at most 0, 1, 2, ... darts on a unit of area, at one dart per unit on average.
DART_COUNTS = np.cumsum([np.exp(-1) / f for f in np.cumprod([1, *range(1, 12)], dtype=float)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place repeated by its count, and the running number within it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sets: np.ndarray, n_sets: int, k: int) -> np.ndarray:
    """An (n_sets, k) array of dart ids. Elements are 64-bit hashes, ``sets`` tells whose they are.

    A set without weight keeps zeros.
    """
    signature = np.zeros(n_sets * k, np.uint64)
    total = np.bincount(sets, weights=weights, minlength=n_sets)
    open_ = total > 0
    depth = np.ceil(k * (np.log(k) + 3) / np.where(open_, total, 1)).astype(np.int64)
    with np.errstate(over="ignore"):
        while open_.any():
            own = np.flatnonzero(open_[sets])
            columns = np.ceil(weights[own]).astype(np.int64)
            cell_of, number = _expand(columns * depth[sets[own]])
            column, rank = number % columns[cell_of], number // columns[cell_of]
            cell = mix(elements[own][cell_of] + mix((column.astype(np.uint64) << np.uint64(32)) + rank.astype(np.uint64)
                                                    + np.uint64(1)))
            darts = np.searchsorted(DART_COUNTS, (cell >> np.uint64(11)) * 2.0**-53, "right")
            dart_of, number = _expand(darts)
            dart = mix(cell[dart_of] + number.astype(np.uint64) + np.uint64(1))
            height = column[dart_of] + (dart & np.uint64(0xFFFFFFFF)) * 2.0**-32
            owner = own[cell_of[dart_of]]
            hit = np.flatnonzero(height < weights[owner])
            dart, owner = dart[hit], owner[hit]
            when = rank[dart_of[hit]] + (dart >> np.uint64(32)) * 2.0**-32
            dart = mix(dart + np.uint64(1))
            slot = sets[owner] * k + (dart % np.uint64(k)).astype(np.int64)
            earliest = np.full(n_sets * k, np.inf)
            np.minimum.at(earliest, slot, when)
            first = when == earliest[slot]
            signature[slot[first]] = dart[first]
            # A set with an empty coordinate throws again, twice as many darts.
            open_ &= np.isinf(earliest).reshape(n_sets, k).any(1)
            depth *= 2
    return signature.reshape(n_sets, k)


def ordered_shingles(split: list[list[bytes]], length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts given as words, in order of place, and the text that each belongs to.

    A text of fewer words is one shingle; one without words has none.
    """
    counts = np.array([len(w) for w in split], np.int64)
    if not counts.sum():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    flat = pa.array([w for own in split for w in own], pa.binary()).dictionary_encode()
    known = pd.util.hash_array(np.array([w.decode(errors="replace") for w in flat.dictionary.to_pylist()], object),
                               categorize=False)
    words = known[flat.indices.to_numpy()]
    text_of, place = _expand(np.where(counts, np.maximum(counts - length + 1, 1), 0))
    start = (np.cumsum(counts) - counts)[text_of] + place
    end = np.cumsum(counts)[text_of]
    hashes = np.zeros(len(start), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            at = start + i
            hashes = mix(hashes + np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(i)))
    return hashes, text_of


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the text that each belongs to. Words end at ASCII white space."""
    hashes, text_of = ordered_shingles([t.encode().split() for t in texts])
    # Sorting by text and part of the hash brings repeats together.
    order = np.argsort((text_of.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = (np.diff(text_of[order], prepend=-1) != 0) | np.r_[True, np.diff(hashes[order] >> np.uint64(20)) != 0][:len(order)]
    return hashes[order[new]], text_of[order[new]]


def text_batches(batch: pa.RecordBatch, least_words: int = 0) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with about BATCH_WORDS words each; every text counts ``least_words`` more than it has."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False) // 6 + least_words
    full, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(full):
        before = full[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(full, before + BATCH_WORDS, "right")))
        part = batch.slice(start, end - start)
        yield part, [t or "" for t in part["text"].to_pylist()]
        start = end


def band_keys(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, text_key (128-bit digest of the text) and the document's band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # However short a text is, it takes several darts to fill every coordinate.
            for batch, texts in text_batches(whole, 9 * bands * rows):
                elements, owner = shingle_hashes(texts)
                found = dart_signatures(elements, np.ones(len(elements)), owner, len(texts), bands * rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(texts), bands))
                with np.errstate(over="ignore"):
                    for row in range(rows):
                        keys = mix(keys + found.reshape(len(texts), bands, rows)[:, :, row])
                ends = np.cumsum(np.r_[0, np.bincount(owner, minlength=len(texts)) > 0] * bands).astype(np.int32)
                full = keys[np.diff(ends) > 0].ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"], pa.ListArray.from_arrays(pa.array(ends), pa.array(full))],
                    ["doc_id", "text_key", "bands"])

    slim = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("text_key"))
    return slim.mapInArrow(sign, "doc_id long, text_key binary, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the document's distinct shingle hashes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, texts in text_batches(whole):
                elements, owner = shingle_hashes(texts)
                ends = np.cumsum(np.r_[0, np.bincount(owner, minlength=len(texts))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(elements.view(np.int64)))],
                    ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(gather, "doc_id long, shingles array<long>")


def similar_pairs(docs: DataFrame, pairs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b: document ids) whose shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = shingle_sets(docs.join(ids, "doc_id", "left_semi")).dropDuplicates(["doc_id"]).checkpoint()
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _linked(frame: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """One link for every two components of a block that hold similar documents."""
    sizes = frame["shingles"].str.len().to_numpy()
    owner = np.repeat(np.arange(len(frame)), sizes)
    _, code, count = np.unique(np.concatenate(frame["shingles"].tolist()), return_inverse=True, return_counts=True)
    common = count[code] > 1  # a shingle of one document is shared with nobody
    owner, (_, code) = owner[common], np.unique(code[common], return_inverse=True)
    shared = np.zeros((len(frame), len(frame)), np.float32)
    order = np.argsort(code)
    owner, code = owner[order], code[order]
    for low in range(0, int(code.max(initial=-1)) + 1, 2048):  # counted by slices of shingles, which bounds memory
        part = slice(*np.searchsorted(code, [low, low + 2048]))
        has = np.zeros((len(frame), 2048), np.float32)
        has[owner[part], code[part] - low] = 1
        shared += has @ has.T
    component = frame["component"].to_numpy()
    a, b = np.nonzero((shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-3)
                      & (component[:, None] < component))
    ids = frame["id"].to_numpy()
    return pd.DataFrame({"a": ids[a], "b": ids[b], "ca": component[a], "cb": component[b]}).drop_duplicates(
        ["ca", "cb"])[["a", "b"]]


def similar_in_blocks(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Links between components inside large bands; ``members`` has band, id, component and the band's size n.

    A band is cut into blocks of some BLOCK documents and every two blocks meet
    in a task, where shared shingles are counted by matrix products. Only links
    leave the task, at most one for two components.
    """
    sets = shingle_sets(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    sets = sets.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "id").checkpoint()
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = members.withColumn("own", F.pmod(F.xxhash64("id"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "band", "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return met.join(sets, "id").groupBy("band", "low", "high").applyInPandas(
        lambda frame: _linked(frame, similarity), "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, group_id (smallest id linked to it over any number of links) and kept, per document.

    Links join exact copies and texts whose sets of five-word shingles have a
    Jaccard similarity of at least ``similarity``. ``kept`` marks the one
    document of each group that stays. Texts that are NULL or hold no word link
    with nothing. Repeated rows stay, with equal results; a NULL doc_id gives a
    NULL group_id and is kept.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    signed = band_keys(docs).checkpoint()
    texts = signed.where(F.col("doc_id").isNotNull() & (F.size("bands") > 0)).groupBy("text_key").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")).checkpoint()
    banded = texts.select("id", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = banded.join(groups.select("band", "a").checkpoint(), "band").checkpoint()

    stars = near.where("id != a").select("a", F.col("id").alias("b")).distinct().checkpoint()
    links = similar_pairs(docs, stars, similarity).checkpoint()
    classes = connected_components(spark, near.select("id"), links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    classes = classes.checkpoint()
    classed = near.select("id", "band").join(classes, "id").checkpoint()
    mixed = classed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).where(
        "low != high").select("band", "n").checkpoint()
    rest = classed.join(mixed, "band").checkpoint()
    few = rest.where(F.col("n") <= MAX_PAIRED)
    across = few.select("band", F.col("id").alias("a"), F.col("component").alias("ca")).join(
        few.select("band", F.col("id").alias("b"), F.col("component").alias("cb")), "band").where(
        "a < b and ca != cb").select("a", "b").distinct().join(stars, ["a", "b"], "left_anti").checkpoint()
    more = similar_pairs(docs, across, similarity).unionByName(
        similar_in_blocks(docs, rest.where(F.col("n") > MAX_PAIRED), similarity)).checkpoint()
    if not more.isEmpty():
        # The new links can only unite whole classes, so the search runs over classes, not documents.
        joined = more
        for end in ("a", "b"):
            joined = joined.join(classes.select(F.col("id").alias(end), F.col("component").alias(f"of_{end}")), end)
        joined = joined.select("of_a", "of_b").distinct().checkpoint()
        united = connected_components(spark, joined.select(F.explode(F.array("of_a", "of_b")).alias("id")),
                                      joined.select(F.col("of_a").alias("src"), F.col("of_b").alias("dst")))
        united = united.select(F.col("id").alias("component"), F.col("component").alias("whole")).checkpoint()
        classes = classes.join(united, "component", "left").select(
            "id", F.coalesce("whole", "component").alias("component"))
    grouped = texts.select("text_key", "id").join(classes, "id", "left").select(
        "text_key", F.coalesce("component", "id").alias("group_id")).checkpoint()
    wordy = F.when(F.size("bands") > 0, F.col("text_key"))
    return signed.select("doc_id", wordy.alias("text_key")).join(grouped, "text_key", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("group_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
