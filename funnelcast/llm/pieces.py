"""SentencePiece encoding that keeps the place of every piece in the original text.

Normalisation runs here, through the character map compiled into the model: at
each position the longest matching source prefix is replaced, and every byte of
the normalised text remembers the source byte it came from. Pieces of the
normalised text are then projected to byte spans of the original.

No piece of the model may hold a word followed by a space, so the text can be
cut before every run of spaces and each distinct chunk is encoded only once.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from funnelcast.llm.chunks import ChunkCache, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # how the model writes a space
ROWS = 250  # documents encoded or decoded at once
CHUNK = re.compile(" +[^ ]*|^[^ ]+")


class CharacterMap:
    """The compiled replacement table of a model: a double-array trie over UTF-8 and its target strings."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.targets = compiled[4 + size:]

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """The longest key that starts at ``start``: its length and its replacement."""
        def offset(unit: int) -> int:
            return (unit >> 10) << ((unit & 0x200) >> 6)

        node, found = offset(self.units[0]), None
        for i in range(start, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= offset(unit)
            if unit & 0x100:  # a key ends here; its value is the target's place
                at = self.units[node] & 0x7FFFFFFF
                found = i + 1 - start, self.targets[at:self.targets.index(b"\0", at)]
        return found


class Normaliser:
    """Applies a model's normalisation and records the source of every output byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def __call__(self, text: str) -> tuple[str, np.ndarray | None]:
        """The normalised text and, for each of its byte places, the source byte place.

        The map is None where only a leading space was added to the text.
        """
        if not text:
            return "", None
        if not self.map.units and not self.squeeze and SPACE not in text:
            return (" " if self.prefix else "") + text, None
        data, at, out, source = text.encode(), 0, bytearray(), []
        while at < len(data):
            width, target = (self.map.longest(data, at) if self.map.units else None) or (0, b"")
            if not width:  # no entry: the character stays
                width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                target = data[at:at + width]
            if target == SPACE.encode():  # the sign itself counts as a space
                target = b" "
            if self.squeeze and (not out or out[-1] == 32):
                target = target.lstrip(b" ")
            out += target
            source += [at] * len(target)
            at += width
        end = at
        while self.squeeze and out and out[-1] == 32:
            out.pop()
            end = source.pop()
        if out and self.prefix:
            out[:0], source[:0] = b" ", source[:1]
        return out.decode(), np.array([*source, end])


class PieceEncoder:
    """Encodes texts as the model's library does and returns ids with source offsets."""

    def __init__(self, model_file: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            proto.ParseFromString(f.read())
        if any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces):
            raise ValueError("a piece of this model crosses a word boundary, so chunks can't be encoded alone")
        self.normalise = Normaliser(proto.normalizer_spec)
        # The text is normalised before the library sees it.
        spec = proto.normalizer_spec
        spec.name, spec.precompiled_charsmap = "identity", b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = False
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Bytes that a piece covers in the normalised text, where a space is one byte.
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode())
                                for p in proto.pieces], np.int32)
        if not self.model.is_byte(self.model.piece_to_id("<0x00>")):
            raise ValueError("this model has no byte pieces, so the width of an unknown piece isn't known")
        self.cache = ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        return [np.array(ids, "<i4").tobytes() for ids in self.model.encode(chunks, num_threads=1)]

    def _chunks(self, normal: str) -> list[str]:
        if normal[:1] == " " and "  " not in normal:
            return [" " + x for x in normal[1:].split(" ")]
        return CHUNK.findall(normal)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids, and one source byte offset more: piece i covers offsets[i] to offsets[i + 1]."""
        normal = [self.normalise(text) for text in texts]
        chunks = [self._chunks(text) for text, _ in normal]
        self.cache.fill([x for own in chunks for x in own])
        out = []
        for (_, source), own in zip(normal, chunks):
            ids = np.frombuffer(b"".join(map(self.cache.__getitem__, own)), "<i4")
            places = np.zeros(len(ids) + 1, np.int32)
            np.cumsum(self.widths[ids], out=places[1:])
            if source is not None:
                places = source[places].astype(np.int32)
            elif self.normalise.prefix:
                places = np.maximum(places - 1, 0)
            out.append((ids, places))
        return out


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, ids and offsets for every document, whole texts.

    ``offsets`` has one entry more than ``ids``: piece i stands for bytes
    offsets[i] to offsets[i + 1] of the text. A piece that is one of several for
    the same replaced character may cover nothing. A NULL or empty text has no
    ids and the single offset 0. Repeated rows are encoded each; other columns
    are dropped.
    """
    model_file = model_file or tokenizer_file(MODEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                done = encoder.encode([t or "" for t in batch["text"].to_pylist()])
                arrays = [pa.ListArray.from_arrays(
                    np.cumsum([0, *(len(x[k]) for x in done)]).astype(np.int32),
                    pa.array(np.concatenate([x[k] for x in done]).astype(np.int32))) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", "ids", "offsets"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, offsets array<int>")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The rows of ``encoded`` with ``text``, decoded from ``ids`` by the model's library."""
    model_file = model_file or tokenizer_file(MODEL)
    schema = ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes if n != "text") + ", text string"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids = batch["ids"].flatten().to_numpy()
                ends = np.cumsum(pc.list_value_length(batch["ids"]).fill_null(0).to_numpy())
                texts = [model.decode(own.tolist()) if len(own) else "" for own in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                                 [*batch.schema.names, "text"])

    return encoded.drop("text").mapInArrow(decode, schema)


def piece_digests(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    encoded = encode_pieces(docs, model_file).select(
        "doc_id", "ids", F.element_at("offsets", -1).cast("long").alias("source_bytes"))
    return decode_pieces(encoded, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"), "source_bytes")
