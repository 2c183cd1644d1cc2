"""Scores of whole texts, against counts made directly and on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from funnelcast.llm import attention_lm
from funnelcast.llm.attention_lm import score_texts

SCHEMA = "doc_id long, text string, score string"


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def chain(rng, n):
    """Invented text in which every word has one of two followers."""
    words = "the cat sat down on my old red mat and then ran far away from her big dog".split()
    at, out = rng.randrange(len(words)), []
    for _ in range(n):
        out.append(words[at])
        at = (at * 3 + rng.choice((1, 2))) % len(words)
    return " ".join(out)


def test_word_scores_equal_a_direct_calculation(spark, monkeypatch):
    monkeypatch.setattr(attention_lm, "LEAST_IDS", 1)
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", 5)
    rng = random.Random(1)
    texts = {i: chain(rng, rng.randint(0, 60)) + f" Own{i} x\t\nÉ" for i in range(40)} | {40: None, 41: "", 42: " \n"}
    train = Counter()
    split = {i: [*(w.decode() for w in (t or "").replace("O", "o").encode().split()), None] for i, t in texts.items()}
    for i, words in split.items():
        if not held_out(i):
            train.update(words)
    n, v = sum(train.values()), len(train)
    found = score_texts(spark.createDataFrame([(i, t, "kept out") for i, t in texts.items()], SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for r in found:
        words = split[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out(r["doc_id"]), len(words), n)
        assert r["n_known"] == sum(train[w] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words),
                            rel_tol=1e-9)
        assert r["score"] < 0


def test_words_of_many_texts_are_told_apart():
    texts = ["Two WORDS", "", " \t", "ÉA\u00a0b\x0bC ", "\x1cx\x85 words", "end"]
    words, sizes = attention_lm.lower_words(pa.array(["left out", *texts]).slice(1))
    assert words.to_pylist() == ["two", "words", "Éa\u00a0b", "c", "\x1cx\x85", "words", "end"]
    assert sizes.tolist() == [2, 0, 0, 2, 2, 1]
    assert [x.tolist() for x in (attention_lm.lower_words(pa.array([""]))[1],)] == [[0]]


def test_the_model_beats_word_counts_on_held_out_text(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(i, chain(rng, 200), "") for i in range(150)], SCHEMA)
    rows = [r for r in score_texts(docs).collect() if r["held_out"]]
    assert rows and sum(r["score"] for r in rows) > 0.7 * sum(r["base_score"] for r in rows)


def test_an_empty_table_has_no_scores(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_gradients_equal_measured_slopes():
    rng = np.random.default_rng(4)
    model = attention_lm.AttentionModel(rng.integers(1, 50, 90).astype(float))
    model.p = {name: w.astype(float) for name, w in model.p.items()}
    ids, target = rng.integers(0, 90, (2, 3, attention_lm.WINDOW))
    text = np.repeat([[0], [1], [2]], attention_lm.WINDOW, 1)
    text[1, 20:] = 2

    def loss():
        hidden = model._read(ids, text, 0)[0]
        first, second, sums, _, _, group, member, _ = model._choose(hidden, model.classes[target].ravel())
        at = np.arange(target.size)
        return -np.log(first[at, group] / sums[0] * second[at, member] / sums[1]).mean()

    met, gradients = model._gradients(ids, text, model.classes[target])
    assert met.tolist() == sorted(set(ids.ravel().tolist()))
    for name, found in gradients.items():
        weights = model.p[name]
        place = np.unravel_index(np.abs(found).argmax(), found.shape)
        own = (met[place[0]], *place[1:]) if name == "embed" else place
        before, slopes = weights[own], []
        for step in (1e-3, -1e-3):
            weights[own] = before + step
            slopes.append(loss())
        weights[own] = before
        assert math.isclose(found[place], (slopes[0] - slopes[1]) / 2e-3, rel_tol=0.02), name
