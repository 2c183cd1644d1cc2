"""Training-data operators against brute force, the public libraries and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from funnelcast.llm import attention_lm, cap_filters, dart_minhash, repeats
from funnelcast.llm.attention_lm import AttentionModel
from funnelcast.llm.chat import conversation_digests, prefix_target_examples, read_target, read_turns
from funnelcast.llm.chunks import tokenizer_file
from funnelcast.llm.licenses import license_notices
from funnelcast.llm.packing import best_fit, local_search, packed_documents
from funnelcast.llm.pieces import MODEL, Normaliser, decode_pieces, encode_pieces
from funnelcast.llm.repetition import judge_repetition, longest_repeats
from funnelcast.llm.sharding import permute, shuffled_shards

SCHEMA = "doc_id long, text string, lang string, spans int, packed string"
rng = random.Random(4)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(120), prose(30)
    changed = base.split()
    changed[60] = "changed"
    texts = [base, base, " ".join(changed), prose(60) + passage + prose(50), passage + " " + prose(90), None, "", " \n",
             "a  b\n\n c ▁ é  x<|endoftext|>", "ab " * 200, prose(3000), prose(80) + "\n" + prose(80)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with nulls, blanks, copies and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in rows], SCHEMA)


def test_chat_examples_round_trip(spark):
    turns = [(1, 0, "user", "a </turn> & &lt; <turn>"), (1, 1, "assistant", "b\n</turn>\n"), (1, 2, "us\ner", None),
             (1, 3, "assistant", "c"), (1, 4, None, "end"), (None, 0, "assistant", ""), (2, 0, "user", "x"), (2, 0, "user", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = prefix_target_examples(df).where("conv_id = 1").orderBy("example").select(
        read_turns(F.col("text")).alias("turns"),
        read_target(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("target")).collect()
    assert [e["target"] for e in examples] == ["b\n</turn>\n", "c", ""]
    assert [tuple(t) for t in examples[-1]["turns"]] == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    assert {r["conv_id"]: r["n_turns"] for r in conversation_digests(df).collect()} == {1: 5, None: 1, 2: 2}
    assert conversation_digests(df.limit(0)).count() == 0


def test_pieces_equal_the_library_and_cover_the_source(docs, rows):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    found = {r["doc_id"]: r for r in decode_pieces(encode_pieces(docs)).collect()}
    for i, text in rows:
        assert found[i]["ids"] == model.encode(text or "")
        assert found[i]["text"] == (model.decode(found[i]["ids"]) if text else "")
        assert found[i]["offsets"][0] == 0 and found[i]["offsets"][-1] == len((text or "").encode())


def test_normaliser_follows_a_compiled_map():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    proto = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
    for text in ["ﬁn １２① ㌀", "  x \t y ", "한국 ㈱", "ｶﾞ ab"]:
        normal, source = Normaliser(proto.normalizer_spec)(text)
        assert normal.replace(" ", "▁") == library.normalize(text)
        assert len(source) == len(normal.encode()) + 1 and (np.diff(source) >= 0).all()


def test_longest_repeats_by_brute_force():
    for _ in range(60):
        texts = [[rng.randrange(3) for _ in range(rng.randint(1, 14))] for _ in range(3)]
        expected = []
        for t in texts:
            for i in range(len(t)):
                common = [next((k for k in range(len(t)) if max(i, j) + k >= len(t) or t[i + k] != t[j + k]), 0)
                          for j in range(len(t)) if j != i]
                expected.append(max(common, default=0))
        owner = np.repeat(np.arange(3), [len(t) for t in texts])
        assert longest_repeats(np.concatenate(texts), owner).tolist() == expected


def test_repetition_verdicts(docs):
    kept = {r["doc_id"]: r["kept"] for r in judge_repetition(docs).collect()}
    assert kept[0] and kept[10] and not any(kept[i] for i in (5, 6, 7, 9))
    assert judge_repetition(docs.limit(0)).count() == 0


def test_longest_allowed_repeat_grows_with_the_text(spark):
    words = [f"w{i}" for i in range(20_000)]
    one_paragraph_twice = words + words[500:601]
    long_repeats = words[:1000] + words[:250]
    df = spark.createDataFrame([(1, " ".join(one_paragraph_twice)), (2, " ".join(long_repeats)), (3, " ".join(words[:9000] * 2))],
                               "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in judge_repetition(df).collect()} == {1: True, 2: False, 3: False}


def test_licence_notices(spark):
    texts = [prose(200) + "\nReleased under the MIT License.\n" + prose(20), "licensed under cc by-nc 4.0", prose(50), None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["license"]) for r in license_notices(df).collect()} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_attention_model_learns_and_is_a_distribution():
    cycle = [np.array([0, 1, 2, 3] * 20) for _ in range(40)]
    counts = np.array([800.0] * 4 + [0.0] * 300 + [40.0])
    untrained = AttentionModel(counts).score(cycle[:2])[0]
    model = AttentionModel(counts).fit(cycle, steps=60)
    assert model.score(cycle[:2])[0] > untrained / 4
    shares = np.bincount(model.classes, np.exp(model.within))
    assert shares[shares > 0] == pytest.approx(1, abs=1e-3)
    assert model.score([np.array([], np.int64), cycle[0]])[1] == pytest.approx(model.score([cycle[0]])[0], rel=1e-4)


def test_attention_model_learns_from_every_text(spark, monkeypatch):
    """Each text has an id of its own, whose weights only that text can change."""
    monkeypatch.setattr(attention_lm, "LEAST_IDS", 1)
    texts = [np.array([i] * 40, "<u2") for i in range(3500)]
    encoded = spark.createDataFrame([(t.tobytes(), i % attention_lm.ROUNDS) for i, t in enumerate(texts)],
                                    "ids binary, deal int").repartition(4)
    counts = np.array([40.0] * 3500 + [3500.0])
    before = AttentionModel(counts).p["embed"]
    after = attention_lm.train(AttentionModel(counts), encoded, 41 * 3500).p["embed"]
    assert (before != after).any(axis=1).all()


def test_rarer_words_count_for_rows_without_an_id_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(attention_lm, "LEAST_IDS", 1)
    monkeypatch.setattr(attention_lm, "FREQUENT_WORDS", 1)
    df = spark.createDataFrame([(i, "a a b c") for i in (None, None, 1, 1, 2)], "doc_id long, text string")
    found = attention_lm.score_texts(df).select("n_known", F.round("base_score", 6)).collect()
    assert len(found) == 5 and len(set(found)) == 1 and found[0]["n_known"] == 5


def test_similar_vectors_by_brute_force(spark):
    gen = np.random.default_rng(2)
    base = gen.standard_normal((60, 32))
    x = np.concatenate([base, base[:30] + 0.2 * gen.standard_normal((30, 32)), base[:5]]).astype(np.float32)
    data = [(i, v.tolist(), i % 60 % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, x[0].tolist(), None), (903, [float("nan")] * 32, 1)]
    df = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r["n_links"] for r in cap_filters.similar_vectors(df).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([d[2] for d in data])
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    assert all(found[i] == 0 for i, _, _ in odd)
    assert sum(found[i] for i in range(len(x))) >= 0.9 * links.sum()
    assert all(found[i] <= links[i] for i in range(len(x)))


@pytest.mark.parametrize("dims", [64, 8])
def test_barely_similar_vectors_are_linked(spark, dims):
    """Cosines from 0.93 to 0.95, also where the first half of the vector is much stronger than the second."""
    gen = np.random.default_rng(6)
    label = np.arange(1200) % 3
    scale = np.where(np.arange(dims) < dims // 2, np.array([1, 3, 1000])[label, None], 1)
    x, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in gen.standard_normal((2, 1200, dims)) * scale)
    across = other - (other * x).sum(1, keepdims=True) * x
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    cosine = gen.uniform(0.9301, 0.95, (1200, 1))
    both = np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * across]).astype(np.float32)
    label = np.tile(label, 2)
    df = spark.createDataFrame([(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(both, label))],
                               "vec_id long, embedding array<float>, label int")
    found = cap_filters.similar_vectors(df).agg(F.sum("n_links")).first()[0]
    unit = both.astype(float) / np.linalg.norm(both.astype(float), axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum() - len(both)
    assert 0.998 * links <= found <= links


def test_packing(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = packed_documents(docs, capacity=256, with_ids=True).collect()
    for i, text in rows:
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["piece"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p["ids_crc32"] == zlib.crc32(p["ids"]) and p["length"] == 256 for p in own[1:])
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 256


def test_local_search_keeps_items_and_empties_bins():
    sizes = [6, 5, 5, 4, 4, 3, 3]
    assert len(local_search([[0, 1], [2, 3], [4, 5], [6]], sizes, 15)) == 2
    sizes = [rng.randint(1, 90) for _ in range(400)]
    packed = local_search(best_fit(sizes, 100), sizes, 100)
    assert sorted(i for b in packed for i in b) == list(range(400))
    assert max(sum(sizes[i] for i in b) for b in packed) <= 100


@pytest.mark.parametrize("split_from", [2000, 1])
def test_repeats_by_brute_force(docs, rows, monkeypatch, split_from):
    monkeypatch.setattr(repeats, "MAX_STRETCHES", split_from)
    found = {r["doc_id"]: bytes(r["text_bytes"]) for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for i, text in rows:
        data = (text or "").encode()
        covered = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                covered.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        assert found[i] == bytes(b for at, b in enumerate(data) if at not in covered)


def test_short_texts_are_signed_in_small_batches():
    """A text takes thousands of darts however short it is, so a task can't sign all short ones at once."""
    texts = [prose(n) for n in [5] * 900 + [4000] * 3] + [None, ""]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    found = list(dart_minhash.text_batches(batch, 3000))
    assert [t for _, own in found for t in own] == [t or "" for t in texts]
    assert [part.num_rows for part, _ in found] == [len(own) for _, own in found]
    assert max(len(own) for _, own in found) <= dart_minhash.BATCH_WORDS // 3000


@pytest.mark.parametrize("paired", [50, 1])
def test_near_duplicates(docs, monkeypatch, paired):
    monkeypatch.setattr(dart_minhash, "MAX_PAIRED", paired)
    found = {r["doc_id"]: r["group_id"] for r in dart_minhash.near_duplicates(docs).collect()}
    assert found == {i: 0 if i < 3 else i for i in range(12)}
    assert dart_minhash.near_duplicates(docs.limit(0)).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    gen = np.random.default_rng(0)
    elements = gen.integers(0, 2**63, 300).astype(np.uint64)
    a = gen.random(300) * 3
    b = np.where(gen.random(300) < 0.7, a, gen.random(300))
    signed = dart_minhash.dart_signatures(np.r_[elements, elements], np.r_[a, b], np.repeat([0, 1], 300), 2, 2048)
    assert (signed[0] == signed[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05)


def test_shards(docs):
    for n in (1, 2, 5, 1000, 4097):
        places = permute(np.arange(n), n, seed=9)
        assert sorted(places) == list(range(n))
        assert (permute(places, n, seed=9, inverse=True) == np.arange(n)).all()
    found = shuffled_shards(docs, shards=5).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == sorted((i % 5, i // 5) for i in range(12))
    assert shuffled_shards(docs.limit(0)).count() == 0


def test_pipeline_returns_token_ids(spark, tmp_path):
    texts = [prose(150) for _ in range(3)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "n_chars", F.length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}


def test_passage_removal_keeps_replacement_characters(spark):
    """The shared passage begins inside a character: the last bytes of é and © are equal."""
    passage, own = prose(60), prose(10) + " \ufffd "
    texts = ["é" + passage, own + "©" + passage, own]
    df = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.passage_removal(spark, df, "").collect()}
    assert found == {0: texts[0], 1: own, 2: own}
