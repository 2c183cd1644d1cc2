"""Periodic runs against a check of every period at every place. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from funnelcast.llm.periodic_runs import collapse_runs, find_runs, run_report

rng = random.Random(5)


def every_run(words: list, min_words: int, min_turns: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(min_words, min_turns * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def noisy(n: int, letters: int) -> list[int]:
    out: list[int] = []
    while len(out) < n:
        unit = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
        out += unit * rng.choice([1, 1, 2, 4, 7]) + unit[:rng.randint(0, len(unit))]
    return out[:n]


def test_runs_equal_brute_force():
    for min_words, min_turns in ((24, 3), (2, 2), (6, 2)):
        texts = [noisy(rng.choice([0, 1, 2, 10, 60, 200]), rng.choice([1, 2, 3, 20])) for _ in range(150)]
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        begin = np.cumsum([0] + [len(t) for t in texts])
        found = list(zip(*(x.tolist() for x in find_runs(
            np.array([w for t in texts for w in t], np.int64), doc, min_words, min_turns))))
        want = [(begin[i] + s, n, p) for i, t in enumerate(texts) for s, n, p in every_run(t, min_words, min_turns)]
        assert found == want


def test_runs_are_cut_to_their_first_period(spark):
    prose = [f"w{i}" for i in range(60)]
    texts = [" ".join(prose), None, "", " \n\t", "a b " * 12, "a b " * 11 + "a", " ".join(prose[:9] + prose[9:20] * 4 + ["end"]),
             "tick tock " * 30, "x " * 5000]
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)] + [(None, "a b " * 12, None, 2), (4, "a b " * 12, None, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(df).collect()]
    assert sorted(found, key=str) == sorted([
        (0, [], " ".join(prose)), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 24, 2)], "a b"),
        (5, [], " ".join(["a b"] * 11 + ["a"])), (6, [(9, 44, 11)], " ".join(prose[:20] + ["end"])),
        (7, [(0, 30, 1)], "tick tock"), (8, [(0, 5000, 1)], "x"),
        (None, [(0, 24, 2)], "a b"), (4, [(0, 24, 2)], "a b")], key=str)
    assert collapse_runs(df.limit(0)).count() == 0


def test_report_names_the_run_with_most_turns(spark):
    text = "a b c " * 8 + "stop " + "d e " * 13 + "then " + "f g " * 13
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, none = run_report(df).orderBy("doc_id").collect()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (3, 25, 26, 2, 13000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,24,3\n25,26,2\n52,26,2\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c stop d e then f g").hexdigest()
    assert none["start"] is None and none["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
