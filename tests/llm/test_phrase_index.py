"""Phrase and proximity search against a scan of every place. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from funnelcast.llm.phrase_index import build_index, contamination_report, find_items, store_index

rng = random.Random(3)
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def windows(item: list[str], width: int) -> list[list[str]]:
    return [item[i:i + width] for i in range(max(len(item) - width + 1, min(len(item), 1)))]


@pytest.fixture(scope="module")
def corpus():
    letters = ["a", "b", "C", "dé", "É", "x1"]
    text = lambda n: "".join(rng.choice(letters) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 4, 5, 9, 30]))) for i in range(40)] + [(None, "lone words here now"), (7, None)]
    docs = [(i, text(rng.choice([0, 1, 5, 40, 200]))) for i in range(60)]
    docs += [(60, "x " + items[6][1] + " y"), (61, None), (None, "lone words here now"), (60, "Lone, WORDS here: now!"),
             (62, "lone"), (63, "words here now"), (64, "now the lone here has words")]
    return docs, items


def frames(spark, corpus):
    docs, items = corpus
    return (spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, words int").repartition(3),
            spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, segment int"))


def test_report_equals_a_scan_of_every_place(spark, corpus):
    docs, items = corpus
    docs = [(i, (t or "") + " " + " ".join(f"w{k}" for k in range(i % 7))) if i and i < 60 else (i, t) for i, t in docs]
    items = items + [(100, " ".join(words(docs[5][1] or docs[6][1])[:25])), (101, " ".join(words(docs[9][1])))]
    found = [tuple(r)[:6] for r in contamination_report(spark, *frames(spark, (docs, items))).collect()]
    want = []
    for doc_id, text in docs:
        own, hit, ids = words(text), set(), set()
        for item, query in items:
            for w in windows(words(query), 10):
                for at in range(len(own) - len(w) + 1):
                    if own[at:at + len(w)] == w:
                        hit |= set(range(at, at + len(w)))
                        ids.add("" if item is None else str(item))
        want.append((doc_id, len(own), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    assert sorted(found, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("slack", [None, 0, 2])
def test_spans_equal_a_scan_in_any_number_of_blocks(spark, corpus, slack, tmp_path):
    docs, items = corpus
    df, queries = frames(spark, corpus)
    index = store_index(df, str(tmp_path / "index"))
    names = {(r["segment"], i): d["doc_id"] for r in index.select("segment", "docs").collect() for i, d in enumerate(r["docs"])}
    hits = defaultdict(set)
    for r in find_items(index, queries, width=4, slack=slack, block_words=100).collect():
        hits[names[r["segment"], r["row"]], r["item_id"]] |= set(range(r["begin"], r["end"]))
    for doc_id, text in docs:
        if doc_id in (None, 60):
            continue
        own = words(text)
        for item, query in items:
            if item == 7:
                continue
            exact, near = set(), False
            for w in windows(words(query), 4):
                exact |= {k for at in range(len(own)) if own[at:at + len(w)] == w for k in range(at, at + len(w))}
                near |= any(set(w) <= set(own[at:at + len(w) + (slack or 0)]) for at in range(len(own)))
            got = hits[doc_id, "" if item is None else str(item)]
            assert got == exact if slack is None else bool(got) == near


def test_empty_tables_and_long_documents(spark, corpus):
    df, queries = frames(spark, corpus)
    assert contamination_report(spark, df.limit(0), queries).count() == 0
    assert contamination_report(spark, df, queries.limit(0)).where("contaminated").count() == 0
    # A document is never split, however long.
    long = spark.createDataFrame([(1, "a b " * 500), (2, "c"), (3, "d")], "doc_id long, text string").coalesce(1)
    assert [len(r["docs"]) for r in build_index(long, segment_words=100).collect()] == [1, 2]
