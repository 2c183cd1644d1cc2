"""A small causal self-attention language model over subword ids, trained and run in numpy.

The model reads ids of a public subword vocabulary and predicts the class of the
next one; frequent ids are classes of their own, the others share classes and
are told apart by how often the corpus uses them. Texts are scored in overlapping
windows: every id is predicted once, with at least CONTEXT ids before it where
the text has them, and all windows of a batch go through one masked attention.

Counts and weights come from the whole training part of the corpus. The weights
are fitted in rounds: every task trains a copy on its share of the documents, and
the changes are averaged. Each document is used equally often. A unigram word
model is scored beside it for comparison. Its most frequent words travel with
the tasks; all others are looked up by a join.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from copy import deepcopy
from math import gcd

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.chunks import ChunkCache, tokenizer_file
from funnelcast.llm.pieces import MODEL, PieceEncoder
from funnelcast.workspace import checkpoint_dir

WIDTH, HIDDEN = 16, 32
WINDOW, CONTEXT = 32, 8
GROUPS, MEMBERS = 32, 32
SHARED = 32  # classes that all rarer ids share
LARGEST = np.float32(40)  # of a score before it becomes a share
BATCH = 128  # windows a step; small batches stay in the cache
BLOCK = 256  # rows multiplied at once; long thin matrices are slow as a whole
ROUNDS = 8
HELD_OUT = -1
# A smaller corpus is read several times, until this many ids have been predicted.
LEAST_IDS = 3_700_000
TOGETHER_IDS = 1_000_000  # ids that a task holds for training
TASK_IDS = 400_000  # with fewer a round, a task takes too few steps between two averages to learn well
SLICE = 1 << 16  # weights that are averaged together
HALFWAY = 64  # sums of the tasks' changes before the last one
TOGETHER = 128  # windows scored at once
FREQUENT_WORDS = 50_000
TEXTS = 500  # split into words at once
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
WHITE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, block by block."""
    return (a.reshape(-1, gcd(len(a), BLOCK), a.shape[1]) @ np.ascontiguousarray(b)).reshape(len(a), -1)


def _across(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b``, block by block."""
    a, b = (m.reshape(-1, gcd(len(m), BLOCK), m.shape[1]) for m in (a, b))
    return (a.transpose(0, 2, 1) @ b).sum(0)


class AttentionModel:
    """One attention layer and one hidden layer over ``vocabulary`` ids; the last id ends a text.

    What follows is predicted in two small steps: one of GROUPS groups, then one of the group's MEMBERS classes.
    """

    def __init__(self, id_counts: np.ndarray, seed: int = 5):
        self.end = len(id_counts) - 1
        order = np.argsort(-id_counts, kind="stable")
        own, classes = GROUPS * MEMBERS - SHARED, GROUPS * MEMBERS
        self.classes = np.empty(len(order), np.int64)
        self.classes[order[:own]] = np.arange(len(order[:own]))
        # The others are dealt to classes of about equal use.
        rest = id_counts[order[own:]] + 0.1
        self.classes[order[own:]] = own + np.minimum(np.cumsum(rest) / rest.sum() * SHARED, SHARED - 1).astype(int)
        smooth = id_counts + 0.1
        uses = np.bincount(self.classes, smooth, classes)
        self.within = np.log(smooth / uses[self.classes]).astype(np.float32)
        uses = np.maximum(uses, 1e-3).reshape(GROUPS, MEMBERS)
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        d = WIDTH
        # ``read`` gives query, key, value and a place's own part of the hidden layer at once.
        self.p = {"embed": normal(len(order), d) * np.float32(np.sqrt(len(order)) * 0.3),
                  "read": normal(d, 3 * d + HIDDEN), "far": np.zeros(WINDOW, np.float32),
                  "seen": normal(d, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
                  "group": normal(HIDDEN, GROUPS) * np.float32(0.3),
                  "group_bias": np.log(uses.sum(1) / uses.sum()).astype(np.float32),
                  "member": normal(GROUPS, HIDDEN, MEMBERS) * np.float32(0.3),
                  "member_bias": np.log(uses / uses.sum(1, keepdims=True)).astype(np.float32)}
        self.p["read"][:, :d] /= np.float32(np.sqrt(d))
        self.distance = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0)

    def _read(self, ids: np.ndarray, text: np.ndarray, since: int) -> tuple[np.ndarray, ...]:
        """The hidden layer at each place from ``since`` on, and what its gradient needs."""
        p, d = self.p, WIDTH
        x = p["embed"].take(ids.ravel(), 0)
        found = _times(x, p["read"]).reshape(*ids.shape, -1)
        query, key, value, own = (found[..., :d], found[..., d:2 * d], found[..., 2 * d:3 * d], found[..., 3 * d:])
        score = query[:, since:] @ key.transpose(0, 2, 1)
        score += np.where(np.arange(WINDOW) > np.arange(since, WINDOW)[:, None], np.float32(-1e9),
                          p["far"][self.distance[since:]])
        np.exp(np.minimum(score, LARGEST, out=score), out=score)
        mixed = np.flatnonzero(text[:, 0] != text[:, -1])
        score[mixed] *= text[mixed, since:, None] == text[mixed, None]
        score /= (score @ np.ones(WINDOW, np.float32))[..., None] + np.float32(1e-30)
        seen = (score @ value).reshape(-1, d)
        hidden = _times(seen, p["seen"])
        hidden += own[:, since:].reshape(-1, HIDDEN)
        hidden += p["shift"]
        return np.maximum(hidden, 0, out=hidden), x, query, key, value, score, seen

    def _choose(self, hidden: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
        """Weights of the groups and of the target group's members, and the sums that make them shares.

        Rows are put in order of the target group.
        """
        order = np.argsort((target // MEMBERS).astype(np.uint16), kind="stable")
        hidden, target = hidden.take(order, 0), target.take(order)
        group = target // MEMBERS
        first = _times(hidden, self.p["group"])
        first += self.p["group_bias"]
        second = np.empty((len(hidden), MEMBERS), np.float32)
        ends = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(ends)):
            own = slice(ends[g], ends[g + 1])
            np.matmul(hidden[own], self.p["member"][g], out=second[own])
            second[own] += self.p["member_bias"][g]
        for out in (first, second):
            np.exp(np.clip(out, -LARGEST, LARGEST, out=out), out=out)
        sums = first @ np.ones(GROUPS, np.float32), second @ np.ones(MEMBERS, np.float32)
        return first, second, sums, order, hidden, group, target % MEMBERS, ends

    def _gradients(self, ids: np.ndarray, text: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, dict]:
        """The sorted distinct ids and the gradient of every weight; that of ``embed`` has a row for each of these ids."""
        p, d = self.p, WIDTH
        hidden, x, query, key, value, score, seen = self._read(ids, text, 0)
        first, second, sums, order, rows, group, member, ends = self._choose(hidden, target.ravel())
        at, one = np.arange(len(order)), np.ones(len(order), np.float32)
        for out, total, goal in (first, sums[0], group), (second, sums[1], member):
            out /= (total * np.float32(len(order)))[:, None]
            out[at, goal] -= np.float32(1 / len(order))
        d_rows = _times(first, p["group"].T)
        back = np.ascontiguousarray(p["member"].transpose(0, 2, 1))
        d_member, d_member_bias = np.zeros_like(p["member"]), np.zeros_like(p["member_bias"])
        for g in np.flatnonzero(np.diff(ends)):
            own = slice(ends[g], ends[g + 1])
            d_rows[own] += second[own] @ back[g]
            d_member[g], d_member_bias[g] = rows[own].T @ second[own], one[own] @ second[own]
        d_rows *= rows > 0
        d_hidden = np.empty_like(hidden)
        d_hidden[order] = d_rows
        d_seen = _times(d_hidden, p["seen"].T).reshape(value.shape)
        d_score = d_seen @ value.transpose(0, 2, 1)
        d_score -= np.einsum("bij,bij->bi", d_score, score)[..., None]
        d_score *= score
        d_read = np.empty((*ids.shape, 3 * d + HIDDEN), np.float32)
        np.matmul(d_score, key, out=d_read[..., :d])
        np.matmul(d_score.transpose(0, 2, 1), query, out=d_read[..., d:2 * d])
        np.matmul(score.transpose(0, 2, 1), d_seen, out=d_read[..., 2 * d:3 * d])
        d_read[..., 3 * d:] = d_hidden.reshape(*ids.shape, HIDDEN)
        d_read = d_read.reshape(len(x), -1)
        by_id = np.argsort(ids.ravel().astype(np.uint16), kind="stable")
        found = ids.ravel().take(by_id)
        begins = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        embed = np.add.reduceat(_times(d_read, p["read"].T).take(by_id, 0), begins, 0)
        far = np.bincount(self.distance.ravel(), d_score.sum(0).ravel(), WINDOW).astype(np.float32)
        return found[begins], {
            "embed": embed, "read": _across(x, d_read), "far": far, "seen": _across(seen, d_hidden),
            "shift": one @ d_hidden, "group": _across(rows, first), "group_bias": one @ first, "member": d_member,
            "member_bias": d_member_bias}

    def fit(self, texts: list[np.ndarray], steps: int | None = None, passes: int = 1, rate: float = 0.01,
            seed: int = 3) -> AttentionModel:
        """Trains with Adam on windows that cover all ids ``passes`` times, or for ``steps``; the rate falls to zero."""
        if not texts:
            return self
        size = sum(map(len, texts)) + len(texts)
        ids, text, target = self._stream(texts * (WINDOW // size + 1))
        steps = steps or -(-passes * (len(ids) // WINDOW + 2) // BATCH)
        rng, starts = np.random.default_rng(seed), np.zeros(0, np.int64)
        mean, square = ({name: np.zeros_like(w) for name, w in self.p.items()} for _ in range(2))
        for step in range(steps):
            while len(starts) < BATCH:
                row = np.arange(-rng.integers(WINDOW), len(ids), WINDOW).clip(0, len(ids) - WINDOW)
                starts = np.r_[starts, rng.permutation(row)]
            at, starts = starts[:BATCH, None] + np.arange(WINDOW), starts[BATCH:]
            fix = np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
            pace = np.float32(rate * (1 - step / steps) * fix)
            met, gradients = self._gradients(ids[at], text[at], self.classes[target[at]])
            for name, g in gradients.items():
                # Only the ids of this batch move.
                own = met if name == "embed" else slice(None)
                mean[name][own] = m = np.float32(0.9) * mean[name][own] + np.float32(0.1) * g
                square[name][own] = v = np.float32(0.99) * square[name][own] + np.float32(0.01) * g * g
                self.p[name][own] -= pace * m / (np.sqrt(v) + np.float32(1e-8))
        return self

    def weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.p.values()])

    def change(self, by: np.ndarray) -> None:
        """Adds ``by``, in the order of ``weights``."""
        ends = np.cumsum([w.size for w in self.p.values()])
        for w, own in zip(self.p.values(), np.split(by, ends[:-1])):
            w += own.reshape(w.shape)

    def _stream(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts in a row: what is read (the end sign, then the ids), whose it is, and what follows."""
        end = np.array([self.end])
        target = np.concatenate([x for t in texts for x in (t, end)])
        text = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        return np.r_[end, target[:-1]], text, target

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log-probability of each text's ids and its end."""
        ids, text, target = self._stream(texts)
        step = WINDOW - CONTEXT
        # Every text begins with a window, so its score doesn't depend on its neighbours.
        sizes = np.bincount(text)
        room = -(-sizes // step) * step
        place = np.arange(len(ids)) + (np.cumsum(room - sizes) - (room - sizes))[text]
        total = int(room.sum())
        read, owner = np.full(total + CONTEXT, self.end), np.full(total + CONTEXT, -1)
        after = np.zeros(total, np.int64)
        read[place + CONTEXT], owner[place + CONTEXT], after[place] = ids, text, target
        after = after.reshape(-1, step)
        found = np.empty(total, np.float32)
        windows = np.arange(0, total, step)[:, None] + np.arange(WINDOW)
        for at in range(0, len(windows), TOGETHER):
            own = windows[at:at + TOGETHER]
            goal = after[at:at + TOGETHER].ravel()
            hidden = self._read(read[own], owner[own], CONTEXT)[0]
            first, second, sums, order, _, group, member, _ = self._choose(hidden, self.classes[goal])
            row = np.arange(len(order))
            share = first[row, group] / sums[0] * (second[row, member] / sums[1])
            found[at * step + order] = np.log(share) + self.within[goal[order]]
        return np.bincount(text, found[place], len(texts))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


class _Subwords:
    """Little-endian 16-bit ids of words, each read with a space before it."""

    def __init__(self, model_file: str):
        self.model = PieceEncoder(model_file).model
        self.cache = ChunkCache(self._encode)

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self.model.encode([" " + w for w in words], num_threads=1)
        return [struct.pack(f"<{len(ids)}H", *ids) for ids in found]

    def __call__(self, words: list[str]) -> list[bytes]:
        self.cache.fill(words)
        return list(map(self.cache.__getitem__, words))


def lower_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, A-Z in lower case, and how many of them each text has."""
    own = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(b"\n".join(own).translate(LOWER), np.uint8)
    inside = ~WHITE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    data, ends = data[inside], np.cumsum([len(t) + 1 for t in own])
    offsets = np.r_[np.flatnonzero(begins[inside]), len(data)].astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words.dictionary_encode(), np.diff(np.searchsorted(np.flatnonzero(begins), ends), prepend=0)


def _sum(frame: pd.DataFrame) -> pd.DataFrame:
    """Adds up changes of one slice of the weights, and how many ids stand behind each."""
    added = {name: np.sum([np.frombuffer(data, np.float32) for data in frame[name]], 0).tobytes()
             for name in ("change", "n")}
    return frame.iloc[:1].assign(**added)


CHANGES = "slice int, half int, change binary, n binary"


def train(model: AttentionModel, encoded: DataFrame, n_ids: int) -> AttentionModel:
    """Fits ``model`` to all rows of (ids, deal), which hold ``n_ids`` ids; ``deal`` is a number below ROUNDS."""
    passes = -(-LEAST_IDS // max(1, n_ids))
    for number in range(ROUNDS):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, texts, held, n = deepcopy(shared.value), [], 0, 0
            fit = lambda: own.fit(texts, passes=-(-passes // ROUNDS), rate=0.01 * (1 - number / ROUNDS), seed=number)
            for batch in batches:
                for data in batch["ids"]:
                    texts.append(np.frombuffer(data.as_py(), "<u2").astype(np.int64))
                    held += len(texts[-1]) + 1
                    if held >= TOGETHER_IDS:
                        fit()
                        n, held, texts = n + held, 0, []
            fit()
            if n + held:
                moved = own.weights() - shared.value.weights()
                behind = (moved != 0) * np.float32(n + held)
                cut = lambda w: pa.array([w[at:at + SLICE].tobytes() for at in range(0, len(w), SLICE)], pa.binary())
                changes = cut(moved * behind)
                half = TaskContext.get().partitionId() % HALFWAY
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(changes)), pa.int32()), pa.array([half] * len(changes), pa.int32()),
                     changes, cut(behind)], ["slice", "half", "change", "n"])

        used = encoded.where(F.pmod(F.col("deal") - number, F.lit(ROUNDS)) < min(passes, ROUNDS)).select("ids")
        found = used.coalesce(max(1, n_ids * min(passes, ROUNDS) // ROUNDS // TASK_IDS)).mapInArrow(learn, CHANGES)
        for keys in (["slice", "half"], ["slice"]):
            found = found.groupBy(*keys).applyInPandas(_sum, CHANGES)
        found = found.orderBy("slice").collect()
        if found:
            change, n = (np.frombuffer(b"".join(r[name] for r in found), np.float32) for name in ("change", "n"))
            model.change(change / np.maximum(n, 1))
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Log10 probabilities of every document under the attention model and a word unigram model.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. A tenth of the documents, chosen by their id, is held out of all
    counts and of training. A-Z count as lower case. NULL and empty texts are
    just an end. A NULL id counts as training; rows may share an id.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/subwords-{uuid.uuid4().hex}"
    model_file = model_file or tokenizer_file(MODEL)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       _held_out(F.col("doc_id")).alias("held_out"))
    training = docs.where("not held_out")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                words, _ = lower_words(batch["text"].slice(at, TEXTS))
                uses = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(uses)], ["word", "c"])

    counts = training.select("text").mapInArrow(count_words, "word string, c long").groupBy("word").agg(
        F.sum("c").alias("c")).checkpoint()
    ends = training.count()
    words, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    n, v = words + ends, kinds + (ends > 0)
    floor = np.log10(n + 0.1 * (v + 1))
    frequent = {r["word"]: r["c"] for r in counts.orderBy(F.desc("c"), "word").limit(FREQUENT_WORDS).collect()}

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, total = _Subwords(model_file), np.zeros(0)
        for batch in batches:
            uses = batch["c"].to_numpy()
            ids = encode(batch["word"].to_numpy(zero_copy_only=False).tolist())
            found = np.bincount(np.frombuffer(b"".join(ids), "<u2"), np.repeat(uses, [len(x) // 2 for x in ids]))
            size = max(len(total), len(found))
            total = np.pad(total, (0, size - len(total))) + np.pad(found, (0, size - len(found)))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    id_counts = np.zeros(32_000 + 1)
    for r in counts.mapInArrow(count_ids, "id long, n double").groupBy("id").agg(F.sum("n").alias("n")).collect():
        id_counts[r["id"]] = r["n"]
    id_counts[-1] = ends
    known = spark.sparkContext.broadcast({w: np.log10(c + 0.1) - floor for w, c in frequent.items()})

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, find = _Subwords(model_file), known.value.get
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(at, TEXTS)
                words, sizes = lower_words(batch["text"])
                kinds = words.dictionary.to_numpy(zero_copy_only=False).tolist()
                word = words.indices.to_numpy()
                score, ids = np.array([find(w, np.nan) for w in kinds], float)[word], encode(kinds)
                rare = np.isnan(score)
                text = np.repeat(np.arange(len(sizes)), sizes)[~rare]
                met = np.bincount(text, minlength=len(sizes))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"], batch["held_out"], pa.array(sizes + 1), pa.array(met),
                    pa.array(np.bincount(text, score[~rare], len(sizes))),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(np.r_[0, sizes - met]), pa.int32()),
                                             words.dictionary.take(pa.array(word[rare]))),
                    pa.array([b"".join(map(ids.__getitem__, own.tolist()))
                              for own in np.split(word, np.cumsum(sizes)[:-1])], pa.binary())],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "rare", "ids"])

    # Texts are encoded once; each round of training reads only its own part.
    deal = F.when(F.col("held_out"), HELD_OUT).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))).cast("int")
    docs.mapInArrow(encode_texts, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                  "rare array<string>, ids binary").withColumns(
        {"row": F.monotonically_increasing_id(), "deal": deal}).write.partitionBy("deal").parquet(folder)
    encoded = spark.read.schema("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                "rare array<string>, ids binary, row long, deal int").parquet(folder)
    model = train(AttentionModel(id_counts), encoded.where(F.col("deal") != HELD_OUT), int(id_counts.sum()))
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                ids = [np.frombuffer(x, "<u2").astype(np.int64) for x in batch["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(shared.value.score(ids) / np.log(10))], [*kept, "score"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score"]
    scored = encoded.select(*kept, "ids").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts.hint("shuffle_hash"), "word", "left").groupBy("row").agg(
        F.count("c").alias("met"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.1) - float(floor)).alias("sum"))
    end_score = float(np.log10(ends + 0.1) - floor)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("met", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("sum", F.lit(0.0)) + end_score).alias("base_score"), "score")
