"""Finds stretches of a text in which the same words come round again and again, and collapses them.

A run is a stretch of consecutive words with a smallest period of q words (words q
apart are equal), at least MIN_WORDS words and MIN_TURNS periods long, that no
neighbouring word extends. It ends in exactly one square of period q, two equal
halves side by side, that can't move to the right. The two halves share q words and
then differ, so in suffix order they lie in different parts of the common-prefix
interval of depth q. For each interval, the suffixes of all its parts but the largest
look for a partner q words before and after them through the inverse suffix array,
so each suffix is looked at a logarithmic number of times. Each square found is then
moved to the left as far as its words allow, which gives the run. The intervals are
index ranges; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.repetition import BATCH_WORDS, SuffixArray, last_smaller

MIN_WORDS = 24
MIN_TURNS = 3


def _interval_parts(common: np.ndarray) -> tuple[np.ndarray, ...]:
    """depth, low, high of the interval and begin, end of the part, for all parts but each interval's largest.

    Ranges are places in the suffix array, their ends exclusive. ``common`` has the
    words shared by neighbours.
    """
    edges = np.r_[-1, common, -1]
    low = last_smaller(edges)
    high = len(edges) - 1 - last_smaller(edges[::-1])[::-1]
    cut = np.flatnonzero(edges > 0)
    # Edges of equal depth and range cut one interval into its parts.
    cut = cut[np.argsort(low[cut] * len(edges) + high[cut], kind="stable")]
    new = np.r_[True, (low[cut[1:]] != low[cut[:-1]]) | (high[cut[1:]] != high[cut[:-1]])][:len(cut)]
    first = cut[new]
    interval = np.cumsum(new) - 1
    begin = np.r_[low[first], cut]
    end = np.r_[first, np.where(np.r_[new[1:], True][:len(cut)], high[cut], np.r_[cut[1:], 0][:len(cut)])]
    interval = np.r_[np.arange(len(first)), interval]
    order = np.lexsort((begin - end, interval))
    rest = order[np.r_[False, interval[order][1:] == interval[order][:-1]][:len(order)]]
    owner = first[interval[rest]]
    return edges[owner], low[owner], high[owner], begin[rest], end[rest]


def find_runs(words: np.ndarray, doc: np.ndarray, min_words: int = MIN_WORDS,
              min_turns: int = MIN_TURNS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and period of every run, ordered by first word and period.

    ``words`` and ``doc`` are integers, documents contiguous and ascending.
    """
    array = SuffixArray(words, doc)
    # A run and its copy one period later share all but a period, so texts without such a repeat have no run.
    least = max(min_words - min_words // min_turns, 1)
    place = np.r_[array.common >= least, False][:len(words)]
    busy = np.zeros(int(doc.max(initial=0)) + 1, bool)
    busy[doc[array.suffix[place]]] = True
    kept = np.flatnonzero(busy[doc])
    # Documents fill the same ranges of the text and of the suffix array.
    moved = np.cumsum(busy[doc]) - 1
    suffix = moved[array.suffix[kept]]
    inverse = moved[array.levels[-1][kept]]
    levels = [level[kept] for level in array.levels]
    last = moved[array.last[kept] - 1] + 1
    begin_of_doc = np.searchsorted(last, last)
    common = np.r_[array.common, 0][kept][:-1]

    depth, low, high, begin, end = _interval_parts(common)
    whole = last[suffix[begin]] - begin_of_doc[suffix[begin]] if len(begin) else begin
    fits = np.flatnonzero(depth * min_turns <= whole)
    sizes = (end - begin)[fits]
    part = np.repeat(fits, sizes)
    at = suffix[np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[part]]
    squares, periods = [], []
    for sign in (1, -1):
        other = at + sign * depth[part]
        inside = np.flatnonzero((other >= begin_of_doc[at]) & (other < last[at]))
        there, own = inverse[other[inside]], part[inside]
        hit = (there >= low[own]) & (there < high[own]) & ((there < begin[own]) | (there >= end[own]))
        squares.append(np.minimum(at, other)[inside[hit]])
        periods.append(depth[own[hit]])
    square, period = np.concatenate(squares), np.concatenate(periods)

    start = square.copy()
    for k in range(len(levels) - 1, -1, -1):
        before = start - (1 << k)
        live = np.flatnonzero(before >= begin_of_doc[square])
        same = live[levels[k][before[live]] == levels[k][before[live] + period[live]]]
        start[same] = before[same]
    stop = square + 2 * period
    long = np.flatnonzero(stop - start >= np.maximum(min_words, min_turns * period))
    start, stop, period = start[long], stop[long], period[long]
    # Multiples of the smallest period give the same stretch again.
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])][:len(start)]
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return kept[start[order]], (stop - start)[order], period[order]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_turns: int = MIN_TURNS) -> DataFrame:
    """doc_id, runs and collapsed, the text in which every run is cut to its first period.

    ``runs`` is an array of (start, length, period) in words from 0, ordered by start
    and period. Words are joined by one space in ``collapsed``. NULL, empty and blank
    texts have no runs and become empty. Every row stands for itself, whatever its
    doc_id; other columns are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch["text"], 0
            while at < batch.num_rows:
                begin, split, total = at, [], 0
                while at < batch.num_rows and (not split or total < BATCH_WORDS):
                    split.append((texts[at].as_py() or "").encode().split())
                    total += len(split[-1])
                    at += 1
                ends = np.cumsum([len(w) for w in split])
                flat = [w for own in split for w in own]
                codes = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                start, length, period = find_runs(codes, np.repeat(np.arange(len(split)), np.diff(np.r_[0, ends])),
                                                  min_words, min_turns)
                owner = np.searchsorted(ends, start, "right")
                edges = np.zeros(total + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                dropped = np.cumsum(edges[:-1]) > 0
                for i in np.unique(owner).tolist():
                    own = dropped[ends[i] - len(split[i]):ends[i]]
                    split[i] = [split[i][k] for k in np.flatnonzero(~own).tolist()]
                first = start - np.r_[0, ends][owner]
                runs = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(split) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (first, length, period)],
                                               ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, at - begin), runs,
                     pa.array([b" ".join(w).decode() for w in split], pa.string())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most turns, and digests of all runs and of the collapsed text."""
    ahead = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(ahead(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
