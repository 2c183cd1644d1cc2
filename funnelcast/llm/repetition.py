"""Quality rules on repetition inside a document, found with a suffix array over its words.

Two suffixes of a document that share their first words show a repeated
passage. In suffix order such suffixes stand side by side, and the longest
common prefix of neighbours gives the deepest repeat that each word starts. The
union of these repeats is the covered part of the text; the longest one is the
longest repeat. Documents are handled in batches of some hundred thousand words, each
batch with one array; suffixes never match across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WHITE = " \t\n\r\x0b\x0c"  # what ends a word; other Unicode spaces belong to words
SYMBOLS = "#*$%&|<>"
BATCH_WORDS = 300_000

MIN_WORDS = 50
MAX_REPEAT_WORDS_PCT = 50
# A repeat counts from this many words; clean prose hardly repeats ten words in a row.
MIN_REPEAT = 10
MAX_COVERED = 0.3
# The longest repeat may have this share of a text's words, and 100 words in any text.
MAX_LONGEST = 0.1
MAX_LONGEST_WORDS = 100


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of the keys, and per sorted place the first place of its equal keys."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return order, np.repeat(first, np.diff(np.r_[first, len(keys)]))


class SuffixArray:
    """All suffixes of some documents in order, documents kept apart.

    ``words`` and ``doc`` are integers, documents contiguous and ascending.
    Prefix doubling sorts the suffixes; one that is already alone is left out of
    later rounds. ``levels[k]`` numbers the suffixes by their first 2**k words, and
    the last level is the place of each in ``suffix``. ``common`` counts the words that
    neighbours in ``suffix`` share, ``last`` tells where each suffix's document ends.
    """

    def __init__(self, words: np.ndarray, doc: np.ndarray) -> None:
        n = len(words)
        self.last = last = np.searchsorted(doc, doc, "right")
        order, first = _groups(doc.astype(np.int64) * (int(words.max(initial=0)) + 1) + words)
        rank = np.empty(n, np.int64)
        rank[order] = first
        self.levels = [rank.copy()]
        width = 1
        while True:
            size = np.bincount(rank, minlength=n)
            open_ = np.flatnonzero(size[rank] > 1)
            if not len(open_):
                break
            after = open_ + width
            inside = after < last[open_]
            second = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
            order, first = _groups(rank[open_] * (n + 1) + second)
            moved = open_[order]
            old = rank[moved]
            # A group keeps its first place and its parts follow it in order.
            start = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
            begin = np.repeat(start, np.diff(np.r_[start, len(old)]))
            rank[moved] = old + first - begin
            self.levels.append(rank.copy())
            width *= 2
        self.suffix = np.empty(n, np.int64)
        self.suffix[rank] = np.arange(n)
        a, b = self.suffix[:-1], self.suffix[1:]
        self.common = np.zeros(max(n - 1, 0), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = a + self.common, b + self.common
            live = np.flatnonzero((x < last[a]) & (y < last[b]))
            same = live[self.levels[k][x[live]] == self.levels[k][y[live]]]
            self.common[same] += 1 << k


def longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest repeat in its document that starts there."""
    longest = np.zeros(len(words), np.int64)
    if len(words):
        found = SuffixArray(words, doc)
        longest[found.suffix[:-1]] = found.common
        np.maximum.at(longest, found.suffix[1:], found.common)
    return longest


def last_smaller(values: np.ndarray, least: int = 0) -> np.ndarray:
    """For each value from ``least`` on, the nearest earlier place with a smaller one.

    Both ends must hold less than ``least`` and all between them.
    """
    found = np.maximum(np.arange(len(values)) - 1, 0)
    open_ = np.flatnonzero(values >= least)
    while len(open_ := open_[values[found[open_]] >= values[open_]]):
        found[open_] = found[found[open_]]
    return found


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least ``least`` words."""
    at = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    edges[at] += 1
    np.subtract.at(edges, at + longest[at], 1)
    return np.cumsum(edges[:-1]) > 0


def _measure(texts: list[str], split: list[list[bytes]]) -> list[np.ndarray]:
    counts = np.array([len(w) for w in split])
    doc = np.repeat(np.arange(len(split)), counts)
    flat = pa.array([w for own in split for w in own], pa.binary()).dictionary_encode()
    longest = longest_repeats(flat.indices.to_numpy().astype(np.int64), doc)
    per_doc = lambda mask: np.bincount(doc, weights=mask, minlength=len(split)).astype(np.int64)
    threes = np.minimum(longest, 3)
    top = np.zeros(len(split), np.int64)
    np.maximum.at(top, doc, longest)
    lines = [[x for x in t.split("\n") if x.strip(WHITE)] for t in texts]
    return [counts,
            np.array([len(t) - sum(map(t.count, WHITE)) for t in texts]),
            np.array([sum(map(t.count, SYMBOLS)) for t in texts]),
            np.array([len(x) - len(set(x)) for x in lines]),
            per_doc(covered(threes, 3)), per_doc(covered(longest, MIN_REPEAT)), top]


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat"]


def measure_repetition(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with the counts in MEASURES, over whole texts.

    ``n_repeat_words``: words in three-word windows that occur twice or more;
    ``covered_words``: words in repeats of at least MIN_REPEAT words;
    ``longest_repeat``: its words. First occurrences are included. NULL and
    empty texts have zeros. Columns of ``docs`` with these names are replaced,
    and the text itself is returned only with ``keep_text``.
    """
    docs = docs.drop(*MEASURES)
    kept = [n for n in docs.columns if keep_text or n != "text"]
    schema = StructType([*docs.select(*kept).schema.fields, *(StructField(m, LongType()) for m in MEASURES)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            at = 0
            while at < len(texts):
                split, words, start = [], 0, at
                while at < len(texts) and (not split or words < BATCH_WORDS):
                    split.append(texts[at].encode().split())
                    words += len(split[-1])
                    at += 1
                found = _measure(texts[start:at], split)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[n].slice(start, at - start) for n in kept), *(pa.array(x, pa.int64()) for x in found)],
                    [*kept, *MEASURES])

    return docs.mapInArrow(measure, schema)


def judge_repetition(docs: DataFrame, max_covered: float = MAX_COVERED, max_longest: float = MAX_LONGEST,
                     keep_text: bool = True) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    The base rules drop texts under MIN_WORDS words and texts whose repeated
    three-word windows cover more than half their words. Others are kept if
    longer repeats cover at most ``max_covered`` of the words and none has more
    than ``max_longest`` of them, or MAX_LONGEST_WORDS in a shorter text.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PCT * F.col("n_words"))
    good = (F.col("covered_words") <= max_covered * F.col("n_words")) & (
        F.col("longest_repeat") <= F.greatest(F.lit(MAX_LONGEST_WORDS), max_longest * F.col("n_words")))
    return measure_repetition(docs, keep_text).withColumn("base_failed", failed).withColumn("kept", ~failed & good)


def repetition_report(docs: DataFrame) -> DataFrame:
    """One verdict per document with the measures behind it."""
    return judge_repetition(docs.select("doc_id", "text"), keep_text=False)
