"""Jobs over a folder of corpus tables; each returns its operator's whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcast.llm.attention_lm import score_texts
from funnelcast.llm.cap_filters import similar_vectors
from funnelcast.llm.dart_minhash import near_duplicates
from funnelcast.llm.licenses import license_notices
from funnelcast.llm.packing import packed_documents
from funnelcast.llm.phrase_index import contamination_report
from funnelcast.llm.pieces import piece_digests
from funnelcast.llm.repeats import repeat_report
from funnelcast.llm.repetition import repetition_report
from funnelcast.llm.sharding import shuffled_shards


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    return piece_digests(_table(spark, folder, "documents"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """A quality verdict on repetition for every document."""
    return repetition_report(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_documents(_table(spark, folder, "documents"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 40 shards of equal row counts."""
    return shuffled_shards(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one of each group stays."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occurred earlier."""
    return repeat_report(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings within each label."""
    return similar_vectors(_table(spark, folder, "embeddings"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_notices(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under an attention model trained on the corpus."""
    return score_texts(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that occur in phrases of benchmark items, and which items."""
    return contamination_report(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
