"""Removes passages of 100 bytes or more that already occurred earlier in the corpus.

A suffix array of the whole corpus would have to move every byte many times, so
suffixes are sorted only where a repeat is possible:

1. Every 100-byte window has an anchor, its 32-byte string with the smallest
   hash. Equal windows have equal anchors, so an anchor seen once proves its
   windows unique. Consecutive windows with one anchor form a stretch.
2. Stretches that are equal as a whole are exact repeats of the earliest one.
3. The different stretches of one anchor, each read once, get an enhanced suffix
   array. Its common-prefix intervals of at least 100 bytes are repeats that can't be
   extended to the right. Those whose occurrences follow different bytes can't be
   extended to the left either: these are the maximal repeats, with all their
   occurrences. All but the earliest are removed. An anchor with very many
   different stretches is split by window content instead.

Intermediate tables are written as Parquet, which takes half the space of checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelcast.llm.dart_minhash import mix
from funnelcast.llm.repetition import SuffixArray, last_smaller
from funnelcast.workspace import checkpoint_dir

LENGTH = 100
GRAM = 32
BLOCK = 1 << 15  # bytes scanned at once; their hashes fit a core's cache
# Anchors with more stretches than this are split by window content.
MAX_STRETCHES = 2000

with np.errstate(over="ignore"):
    BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each place on."""
    out, width, factor = BYTE_HASHES[data], 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        out = out[:-width] * np.uint64(factor) + out[width:]
        width, factor = 2 * width, factor * factor % 2**64
    return mix(out)


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window, number of windows and content hash of each stretch of a text of 100 bytes or more."""
    found = []
    span = LENGTH - GRAM + 1
    with np.errstate(over="ignore"):
        for begin in range(0, len(data) - LENGTH + 1, BLOCK):
            grams = _gram_hashes(data[begin:begin + BLOCK + LENGTH - 1])
            # The place in the low bits makes the leftmost of equal hashes the smallest.
            low = (grams & np.uint64(2**64 - 2**16)) | np.arange(len(grams), dtype=np.uint64)
            width = 1
            while 2 * width <= span:
                low = np.minimum(low[:-width], low[width:])
                width *= 2
            low = np.minimum(low[:len(grams) - span + 1], low[span - width:])
            anchor = (low & np.uint64(2**16 - 1)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            count = np.diff(np.r_[first, len(anchor)])
            size = count + LENGTH - 1
            content = size.astype(np.uint64)
            for i in range((span + LENGTH + GRAM - 1) // GRAM):
                content = mix(content + grams[first + np.minimum(i * GRAM, size - GRAM)])
            found.append((grams[anchor[first]].view(np.int64), first + begin, count, content.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _corpus_stretches(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if len(data) >= LENGTH:
                    found = stretches(data)
                    out.append((np.full(len(found[0]), doc_id), *found))
                    size += len(found[0])
                if size > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names)

    names = ["doc_id", "anchor", "start", "count", "content"]
    return docs.mapInArrow(scan, ", ".join(f"{n} long" for n in names))


def _packed(docs: DataFrame) -> DataFrame:
    """The rows with the text compressed, which halves what a join by document moves."""
    kept = [n for n in docs.columns if n != "text"]
    schema = StructType(docs.select(*kept).schema.fields).add("packed", "binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            blobs = [press.compress((t or "").encode()) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(blobs, pa.binary())], [*kept, "packed"])

    return docs.mapInArrow(pack, schema)


def maximal_repeats(texts: list[bytes], bucket: np.ndarray, least: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Every maximal repeat of at least ``least`` bytes among texts of one bucket, with all its occurrences.

    Returns group, text, place and length, one row per occurrence, groups in order.
    ``bucket`` has a number for each text, ascending.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    data[ends - 1] = 256 + np.arange(len(texts))  # a text's end equals nothing else
    array = SuffixArray(data, bucket[owner])
    depth = np.r_[-1, array.common, -1]
    low = last_smaller(depth, least)
    high = len(depth) - 1 - last_smaller(depth[::-1], least)[::-1]
    cut = np.flatnonzero(depth >= least)
    _, first = np.unique(low[cut] * len(depth) + high[cut], return_index=True)
    cut = cut[first]
    before = data[array.suffix - 1]
    changes = np.r_[0, np.cumsum(before[1:] != before[:-1])]
    cut = cut[changes[high[cut] - 1] > changes[low[cut]]]
    count = high[cut] - low[cut]
    group = np.repeat(np.arange(len(cut)), count)
    at = array.suffix[np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count) + low[cut][group]]
    return group, owner[at], at - (ends - sizes)[owner[at]], depth[cut][group]


def may_repeat(texts: list[bytes], bucket: np.ndarray) -> np.ndarray:
    """Which texts share a 100-byte window with one of their bucket, by hash; all others hold no repeat."""
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes - LENGTH + 1)
    windows = np.arange(len(owner)) + owner * (LENGTH - 1)
    with np.errstate(over="ignore"):
        grams = _gram_hashes(np.frombuffer(b"".join(texts), np.uint8))
        key = bucket[owner].astype(np.uint64)
        for at in (*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM):
            key = mix(key + grams[windows + at])
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    found = np.zeros(len(texts), bool)
    found[owner[order[np.r_[same, False] | np.r_[False, same]]]] = True
    return found


def repeated_parts(texts: list[bytes], bucket: np.ndarray, order: np.ndarray,
                   start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, begin and end (in the document) of all occurrences but the earliest of each repeat, united where they touch.

    (order, start) is the place of a text in the corpus.
    """
    group, text, place, length = maximal_repeats(texts, bucket)
    begin = start[text] + place
    at = np.lexsort((begin, order[text], group))
    later = at[np.r_[False, group[at][1:] == group[at][:-1]][:len(at)]]
    text, begin, end = text[later], begin[later], (begin + length)[later]
    at = np.lexsort((begin, text))
    text, begin, end = text[at], begin[at], end[at]
    lift = text * (int(end.max(initial=0)) + 1)  # spans of later texts lie beyond those of earlier ones
    reached = np.maximum.accumulate(end + lift)
    new = np.r_[True, (begin + lift)[1:] > reached[:-1]][:len(text)]
    return text[new], begin[new], (reached - lift)[np.r_[new[1:], True][:len(text)]]


def _stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared folder."""
    path = f"{checkpoint_dir(df.sparkSession)}/repeats-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, begin, end: byte spans that occur earlier; they may overlap. Ids must be unique and not NULL."""
    every = _corpus_stretches(docs)
    often = _stored(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    seen = _stored(every.join(often, "anchor"))
    kinds = _stored(seen.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "count")).alias("first")))
    copies = seen.join(kinds, ["anchor", "content"]).where(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))).select(
        "doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").checkpoint()
    wanted = kinds.join(several, "anchor").select("anchor", "kinds", "first.*").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "kinds", "start", "count")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                rows = []
                for row in whole.slice(at, 200).to_pylist():
                    text = press.decompress(row["packed"])
                    rows += [(row["doc_id"], p["start"], p["anchor"], p["kinds"],
                              text[p["start"]:p["start"] + p["count"] + LENGTH - 1]) for p in row["parts"]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                 ["doc_id", "start", "anchor", "kinds", "text"])

    read = _stored(_packed(docs.select("doc_id", "text")).join(wanted, "doc_id").mapInArrow(
        cut, "doc_id long, start long, anchor long, kinds long, text binary"))

    def resolve(frame: pd.DataFrame) -> pd.DataFrame:
        _, bucket = np.unique(frame["anchor"].to_numpy(), return_inverse=True)
        frame = frame.assign(bucket=bucket).sort_values("bucket")
        frame = frame[may_repeat(frame["text"].tolist(), frame["bucket"].to_numpy())]
        if frame.empty:
            return pd.DataFrame({"doc_id": [], "begin": [], "end": []}, dtype="int64")
        ids = frame["doc_id"].to_numpy()
        text, begin, end = repeated_parts(frame["text"].tolist(), frame["bucket"].to_numpy(), ids, frame["start"].to_numpy())
        return pd.DataFrame({"doc_id": ids[text], "begin": begin, "end": end})

    small = read.where(F.col("kinds") <= MAX_STRETCHES)
    tasks = max(1, small.count() // 5_000)
    sorted_ = small.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("part")).applyInPandas(
        lambda key, frame: resolve(frame), "doc_id long, begin long, end long")

    windows = read.where(F.col("kinds") > MAX_STRETCHES).select(
        "doc_id", "start", "text", F.explode(F.sequence(F.lit(0), F.length("text") - LENGTH)).alias("i")).select(
        "doc_id", (F.col("start") + F.col("i")).alias("begin"),
        F.md5(F.substring("text", F.col("i") + 1, F.lit(LENGTH))).alias("window")).checkpoint()
    firsts = windows.groupBy("window").agg(F.min(F.struct("doc_id", "begin")).alias("first"),
                                           F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    split = windows.join(firsts, "window").where(F.struct("doc_id", "begin") != F.col("first")).select(
        "doc_id", "begin", (F.col("begin") + LENGTH).alias("end"))
    return copies.unionByName(sorted_).unionByName(split)


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """doc_id, others, text_bytes (what is left), n_bytes, n_removed and n_spans per document.

    Removes every byte of a 100-byte string that also starts earlier: in a
    document with a smaller id, or further ahead in the same one. Matches are
    judged on the input and never cross documents. NULL texts count as empty.
    Ids are taken as unique; a row with a NULL id is left as it is. ``others`` is
    a struct of all further columns, whatever their names. ``whole_characters``
    also removes what a cut leaves of a character.
    """
    checkpoint_dir(docs.sparkSession)
    others = [F.col(f"`{n}`") for n in docs.columns if n not in ("doc_id", "text")] or [F.lit(0).alias("none")]
    docs = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    spans = repeated_spans(docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")).groupBy("doc_id").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch, rows = whole.slice(at, 200), []
                for packed, spans in zip(batch["packed"].to_pylist(), batch["spans"].to_pylist()):
                    text = press.decompress(packed)
                    left, end, count = [], 0, 0
                    for begin, stop in sorted((s["begin"], s["end"]) for s in spans or []):
                        if begin > end or not count:
                            left.append(text[end:begin])
                            count += 1
                        end = max(end, stop)
                    left.append(text[end:])
                    if whole_characters and count:
                        left = [part.decode(errors="ignore").encode() for part in left]
                    left = b"".join(left)
                    rows.append((left, len(text), len(text) - len(left), count))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["others"], *(pa.array(x, t) for x, t in zip(zip(*rows), kinds))],
                    ["doc_id", "others", "text_bytes", "n_bytes", "n_removed", "n_spans"])

    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    packed = _packed(docs).join(spans, "doc_id", "left")
    schema = StructType().add("doc_id", "long").add(packed.schema["others"]).add("text_bytes", "binary")
    return packed.mapInArrow(drop, schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Sizes of what was removed from each document, and a digest of what is left."""
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256"))
