"""Finds test items in a corpus with a distributed positional inverted index.

The index is a table of segments. Each covers some whole documents, SEGMENT_WORDS words or
one document, and lists for every word the places where it stands. Segments are built,
stored and searched independently of each other, so no document or frequent word
is gathered anywhere.

A query is a window of WIDTH consecutive words of a test item; a shorter item is one window.
In each segment a window starts from its rarest word there. The place lists of its
other words, shifted by their offsets and taken from rare to frequent, are intersected
with that one until nothing or the phrase itself is left. A proximity search uses the same lists
for windows whose words stand close together in any order.

Test items are searched in blocks of at most about BLOCK_WORDS words, each in one pass over
the index, so what a task must know of them has a bound.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.workspace import checkpoint_dir

WIDTH = 10
SLACK = 5  # words that may come in between in a proximity match
SEGMENT_WORDS = 300_000
BLOCK_WORDS = 500_000
PART_WORDS = 5_000

# Digits, lower-case letters and all bytes beyond ASCII belong to words; A-Z is lower-cased.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def build_index(docs: DataFrame, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """Segments (docs, words, counts, places) of ``docs`` (doc_id, text); other columns are ignored.

    ``docs`` lists doc_id and n_words of the segment's rows in order. ``words`` are its
    different words, ``counts`` how often each occurs and ``places`` where: differences
    between 32-bit numbers, word by word, compressed. Places count through all rows, with one
    number left out after each row. NULL texts have no words; every row stands for
    itself, whatever its doc_id.
    """
    def segment(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        found = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        codes = found.indices.to_numpy()
        place = np.arange(len(codes), dtype=np.int32) + np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
        steps = np.diff(place[np.argsort(codes, kind="stable")], prepend=np.int32(0))
        row = pa.StructArray.from_arrays([ids, pa.array(sizes, pa.int64())], ["doc_id", "n_words"])
        whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
        return pa.RecordBatch.from_arrays(
            [whole(row), whole(found.dictionary),
             whole(pa.array(np.bincount(codes, minlength=len(found.dictionary)), pa.int32())),
             pa.array([zstandard.compress(steps.tobytes(), 1)])], ["docs", "words", "counts", "places"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, texts, total = 0, [], 0
            for i, text in enumerate(batch["text"]):
                texts.append(split_words(text.as_py()))
                total += len(texts[-1])
                if total >= segment_words or i + 1 == batch.num_rows:
                    yield segment(batch["doc_id"].slice(begin, i + 1 - begin), texts)
                    begin, texts, total = i + 1, [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        build, f"docs array<struct<doc_id: {kind}, n_words: long>>, words array<binary>, counts array<int>, places binary")


def store_index(docs: DataFrame, folder: str) -> DataFrame:
    """Builds the index of ``docs`` in a new folder and returns it, its segments numbered."""
    build_index(docs).withColumn("segment", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class Windows:
    """All windows of some test items, as numbers of words in ``vocabulary``; -1 fills up short ones."""

    vocabulary: pa.Array
    words: np.ndarray
    item: np.ndarray
    items: pa.Array

    @classmethod
    def of(cls, ids: list[str], texts: list[list[bytes]], width: int) -> Windows:
        coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
        codes = np.r_[coded.indices.to_numpy(), np.full(width, -1)].astype(np.int64)
        sizes = np.array([len(t) for t in texts], np.int64)
        windows = np.maximum(sizes - width + 1, 1)
        item = np.repeat(np.arange(len(texts)), windows)
        offset = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (offset + (np.cumsum(sizes) - sizes)[item])[:, None] + np.arange(width)
        words = np.where(np.arange(width) < sizes[item][:, None], codes[np.minimum(at, len(codes) - 1)], -1)
        return cls(coded.dictionary, words, item, pa.array(ids, pa.string()))


class Segment:
    """The place lists of one stored segment, ready for the words of some windows."""

    def __init__(self, row: dict, vocabulary: pa.Array) -> None:
        counts = row["counts"].values.to_numpy().astype(np.int64)
        ends = np.cumsum(counts, dtype=np.int64)
        steps = np.frombuffer(zstandard.decompress(row["places"].as_py()), np.int32)
        self.places = np.cumsum(steps, dtype=np.int64)
        sizes = row["docs"].values.field("n_words").to_numpy()
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        self.span = int(self.ends[-1]) + 1 if len(sizes) else 1
        # Sorted, as words come in order and so do the places of each.
        self.keys = self.places + np.repeat(np.arange(len(counts)), counts) * self.span
        self.code = pc.fill_null(pc.index_in(vocabulary, value_set=row["words"].values), -1).to_numpy().astype(np.int64)
        known = self.code >= 0
        self.count = np.where(known, np.r_[counts, 0][self.code], 0)
        self.first = np.where(known, np.r_[ends - counts, 0][self.code], 0)

    def from_rarest(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows whose words all occur here, each with every place of its rarest word; and words from rare to frequent."""
        count = np.where(words < 0, np.iinfo(np.int64).max, self.count[words])
        order = np.argsort(count, axis=1, kind="stable")
        least = np.take_along_axis(count, order[:, :1], 1)[:, 0]
        able = np.flatnonzero((least > 0) & (least < np.iinfo(np.int64).max))
        window = np.repeat(able, least[able])
        step = np.arange(len(window)) - np.repeat(np.cumsum(least[able]) - least[able], least[able])
        return window, self.places[self.first[words[window, order[window, 0]]] + step], order

    def next_place(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The first place of each word from ``place`` on, or one beyond the segment."""
        code = self.code[word]
        found = self.keys[np.minimum(np.searchsorted(self.keys, code * self.span + place), len(self.keys) - 1)]
        return np.where((found >= code * self.span + place) & (found < (code + 1) * self.span), found - code * self.span, self.span)

    def phrases(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, first place and end of each exact occurrence."""
        window, place, order = self.from_rarest(words)
        place = place - order[window, 0]
        for rank in range(1, words.shape[1]):
            offset = order[window, rank]
            word = words[window, offset]
            held = np.flatnonzero((word < 0) | (self.next_place(word, np.maximum(place + offset, 0)) == place + offset))
            window, place = window[held], place[held]
        return window, place, place + (words[window] >= 0).sum(1)

    def close_words(self, words: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, first place and end of the shortest stretch around each rarest word that holds all words of the window.

        Stretches have at most ``slack`` words more than the window and lie in one document.
        """
        reach = (words >= 0).sum(1) + slack
        again = (words[:, :, None] == words[:, None, :]) & np.tri(words.shape[1], k=-1, dtype=bool)
        words = np.where(again.any(2), -1, words)
        window, place, order = self.from_rarest(words)
        doc = np.searchsorted(self.starts, place, "right") - 1
        for rank in range(1, words.shape[1]):
            word = words[window, order[window, rank]]
            low = np.maximum(place - reach[window] + 1, self.starts[doc])
            high = np.minimum(place + reach[window], self.ends[doc])
            held = np.flatnonzero((word < 0) | (self.next_place(word, low) < high))
            window, place, doc = window[held], place[held], doc[held]
        begin = place[:, None] - np.arange(words.shape[1] + slack)
        end = np.broadcast_to(place[:, None], begin.shape)
        for column in range(words.shape[1]):
            word = np.broadcast_to(words[window, column][:, None], begin.shape)
            end = np.where(word < 0, end, np.maximum(end, self.next_place(word, np.maximum(begin, 0))))
        size = np.where((begin >= self.starts[doc][:, None]) & (end < self.ends[doc][:, None]), end - begin + 1, self.span + 1)
        best = size.argmin(1) if len(size) else np.zeros(0, np.int64)
        row = np.arange(len(best))
        held = np.flatnonzero(size[row, best] <= reach[window])
        begin = begin[row, best][held]
        return window[held], begin, begin + size[row, best][held]


def _item_parts(items: DataFrame, width: int) -> DataFrame:
    """item_id (text) and words of each item; long items in parts that share all but one word of a window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()):
                words = split_words(text)
                for at in range(0, max(len(words) - width + 1, min(len(words), 1)), PART_WORDS):
                    ids.append(item)
                    parts.append(words[at:at + PART_WORDS + width - 1])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(parts, pa.list_(pa.binary()))],
                                             ["item_id", "words"])

    return items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").mapInArrow(
        cut, "item_id string, words array<binary>").distinct()


def find_items(index: DataFrame, items: DataFrame, width: int = WIDTH, slack: int | None = None,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """segment, row, item_id, begin, end: where windows of ``items`` (item_id, text) occur in the indexed documents.

    ``row`` numbers the documents of a segment, ``begin`` and ``end`` words of the
    document. Touching occurrences of one item's windows are united. Without
    ``slack`` only exact phrases count; with it, all stretches that hold the words of a
    window in any order with at most ``slack`` words more. Item ids are returned as text,
    NULL as empty text. Items without words match nothing; repeated items count once.
    """
    parts = _item_parts(items, width).checkpoint()
    total = parts.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // block_words))

    def search(windows: Windows):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    held = Segment({n: batch[n][i] for n in ("docs", "words", "counts", "places")}, windows.vocabulary)
                    if not len(held.keys) or not len(windows.words):
                        continue
                    window, begin, end = (held.phrases(windows.words) if slack is None
                                          else held.close_words(windows.words, slack))
                    item, row = windows.item[window], np.searchsorted(held.starts, begin, "right") - 1
                    order = np.lexsort((end, begin, row, item))
                    item, row, begin, end = item[order], row[order], begin[order], end[order]
                    # Ends only grow within a pair of item and row, as later pairs are lifted above earlier ones.
                    pair = np.cumsum(np.r_[False, (item[1:] != item[:-1]) | (row[1:] != row[:-1])][:len(item)])
                    reached = np.maximum.accumulate(end + pair * held.span)
                    new = np.r_[True, (begin + pair * held.span)[1:] > reached[:-1]][:len(item)]
                    new |= np.r_[True, pair[1:] != pair[:-1]][:len(item)]
                    last = np.r_[new[1:], True][:len(item)]
                    stop = (reached - pair * held.span)[last]
                    offset = held.starts[row[new]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(stop), batch["segment"][i].as_py()), pa.int64()), pa.array(row[new], pa.int64()),
                         windows.items.take(pa.array(item[new])), pa.array(begin[new] - offset, pa.int64()),
                         pa.array(stop - offset, pa.int64())], ["segment", "row", "item_id", "begin", "end"])
        return run

    found = []
    for block in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).toArrow()
        windows = Windows.of(rows["item_id"].to_pylist(), rows["words"].to_pylist(), width)
        found.append(index.select("segment", "docs", "words", "counts", "places").mapInArrow(
            search(windows), "segment long, row long, item_id string, begin long, end long"))
    return reduce(DataFrame.unionByName, found)


def contamination_report(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document its words, those inside test phrases, and the items that these come from.

    ``n_near_items`` counts the items of which a window's words also stand close together, in
    any order. See :func:`build_index` and :func:`find_items` for odd rows.
    """
    index = store_index(docs, f"{checkpoint_dir(spark)}/postings-{uuid.uuid4().hex}")
    hits = find_items(index, items).groupBy("segment", "row").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("items"))
    near = find_items(index, items, slack=SLACK).groupBy("segment", "row").agg(
        F.count_distinct("item_id").alias("n_near_items"))
    # Spans come by first word; each adds what lies beyond the ones before it.
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    n_hit = F.aggregate("spans", start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        (done["n"] + F.greatest(span["end"] - F.greatest(done["end"], span["begin"]), F.lit(0))).alias("n")))["n"]
    rows = index.select("segment", F.posexplode("docs").alias("row", "doc")).select(
        "segment", F.col("row").cast("long").alias("row"), "doc.*")
    return rows.join(hits, ["segment", "row"], "left").join(near, ["segment", "row"], "left").select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("spans").isNotNull().alias("contaminated"), F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"))
