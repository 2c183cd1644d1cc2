"""Packs tokenised documents into fixed-length training sequences with little padding.

Documents are tokenised once into pieces of at most one sequence. The lengths
are dealt at random into groups of some thousand pieces; every group is packed
best-fit decreasing and then improved by local search. A group leaves at most
about one sequence partly filled, so the loss to grouping is a few hundredths
of a percent, and no task ever holds more than its group.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.chunks import ChunkCache, tokenizer_file
from funnelcast.workspace import checkpoint_dir

RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_TEXT, END_TEXT_ID = "<|endoftext|>", 50256
SEPARATOR = (0).to_bytes(4, "little")
SPACES = re.compile(r"\s\s")
GROUP_PIECES = 16_384


class ByteEncoder:
    """Byte-level BPE ids as little-endian 32-bit bytes; chunks between single spaces are cached."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.cache = ChunkCache(lambda chunks: [self._whole(x) for x in chunks])

    def _whole(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def _part(self, text: str) -> bytes:
        if SPACES.search(text):  # runs of white space are split by what follows them
            return self._whole(text)
        first, *rest = text.split(" ")
        chunks = [first, *(" " + x for x in rest)]
        self.cache.fill(chunks)
        return b"".join(map(self.cache.__getitem__, chunks))

    def __call__(self, text: str) -> bytes:
        return END_TEXT_ID.to_bytes(4, "little").join(map(self._part, text.split(END_TEXT)))


@lru_cache(maxsize=1)
def _encoder(rank_file: str) -> ByteEncoder:
    return ByteEncoder(rank_file)


def token_pieces(docs: DataFrame, capacity: int = 2048, rank_file: str | None = None,
                 with_ids: bool = True) -> DataFrame:
    """Pieces (doc_id, piece, start, length, ids_crc32, ids) of every document's ids and a closing id 0.

    Only a document longer than ``capacity`` is cut: its first piece takes the
    remainder and all others are full. A NULL or empty text is the closing id
    alone. Repeated rows give repeated pieces. ``ids`` holds little-endian
    unsigned 32-bit ids and is left out without ``with_ids``.
    """
    rank_file = rank_file or tokenizer_file(RANKS)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(rank_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                part, rows = whole.slice(at, 1000), []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = encode(text or "") + SEPARATOR
                    total = len(ids) // 4
                    ends = range(total % capacity or capacity, total + 1, capacity)
                    for k, end in enumerate(ends):
                        start = max(0, end - capacity) if k else 0
                        own = ids[4 * start:4 * end]
                        rows.append((doc_id, k, start, end - start, zlib.crc32(own), own)[:len(schema)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each item goes where it leaves the least room. Returns bins of item numbers."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(i)
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def local_search(bins: list[list[int]], lengths: list[int], capacity: int, patience: int = 12,
                 neighbours: int = 200) -> list[list[int]]:
    """Empties underfull bins by moves and exchanges that each raise the sum of squared fills.

    The emptiest bin gives documents away to the ``neighbours`` with most room:
    one moves into another bin, one replaces a smaller one there, or two replace one. Every step moves length
    from a less full bin to a fuller one, so the search ends. It stops
    when no packing can have fewer bins or when ``patience`` bins in a row could
    not be emptied.
    """
    least = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    emptied = 0
    tried: set[int] = set()
    while len(bins) - emptied > least and len(tried) < patience:
        open_bins = nsmallest(neighbours, (b for b in range(len(bins)) if 0 < fill[b] < capacity), fill.__getitem__)
        source = next((b for b in open_bins if b not in tried), None)
        if source is None:
            break
        tried.add(source)
        # What others can take: nothing (item -1) or one of their documents in exchange.
        slots = sorted((capacity - fill[b] + (lengths[i] if i >= 0 else 0), lengths[i] if i >= 0 else 0, b, i)
                       for b in open_bins if b != source for i in (-1, *bins[b]))
        while fill[source]:
            own = bins[source]
            best = None
            for given in [(i,) for i in own] + list(combinations(own, 2)):
                size = sum(lengths[i] for i in given)
                for k in range(bisect_left(slots, (size,)), len(slots)):
                    room, back, b, i = slots[k]
                    if back < size and fill[b] + size - back > fill[source]:
                        if len(given) == 1 or i >= 0:
                            best = min(best or (capacity + 1,), (room - size, -(size - back), given, b, i))
                            break
            if best is None:
                break
            _, gain, given, b, i = best
            bins[source] = [x for x in own if x not in given] + [i] * (i >= 0)
            bins[b] = [x for x in bins[b] if x != i] + list(given)
            fill[source] += gain
            fill[b] -= gain
            slots = sorted([s for s in slots if s[2] != b] + [
                (capacity - fill[b] + (lengths[x] if x >= 0 else 0), lengths[x] if x >= 0 else 0, b, x)
                for x in (-1, *bins[b])])
        if not fill[source]:
            emptied += 1
            tried.clear()
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each piece in its sequence.

    Needs ``length`` between 1 and ``capacity``. Offsets leave no gaps. The
    pieces are written once to the checkpoint folder, so that they are not
    tokenised again for packing.
    """
    checkpoint_dir(pieces.sparkSession)
    stored = pieces.withColumn("_deal", F.rand(7)).checkpoint()
    groups = max(1, round(stored.count() / group_pieces))
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", _group long, sequence_id long, offset long"

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].tolist()
        bins = local_search(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate([np.array(b) for b in bins])
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        size = frame["length"].to_numpy()[order]
        before = np.cumsum(size) - size
        first = np.r_[True, sequence[1:] != sequence[:-1]]
        out = frame.iloc[order].copy()
        out["sequence_id"] = (int(frame["_group"].iloc[0]) << 32) + sequence
        out["offset"] = before - before[first][sequence]
        return out

    dealt = stored.withColumn("_group", F.floor(F.col("_deal") * groups)).drop("_deal")
    return dealt.groupBy("_group").applyInPandas(pack, schema).drop("_group")


def packed_documents(docs: DataFrame, capacity: int = 2048, rank_file: str | None = None,
                     with_ids: bool = False) -> DataFrame:
    """All documents as pieces placed in sequences of at most ``capacity`` tokens."""
    return pack_pieces(token_pieces(docs, capacity, rank_file, with_ids), capacity)
