"""From raw documents to packed training sequences, stage by stage.

Every stage works on all documents that the one before it kept. All but the last
return the columns of the documents table; each result is written as Parquet to
the session's shared folder and read again by the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcast.llm.dart_minhash import near_duplicates
from funnelcast.llm.packing import packed_documents
from funnelcast.llm.repeats import remove_repeats
from funnelcast.llm.repetition import judge_repetition
from funnelcast.workspace import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops very short documents, NULL texts among them, and those that mostly repeat themselves.

    Repeated rows are judged alike. The other columns pass through, whatever their names.
    """
    others = [n for n in docs.columns if n != "text"]
    judged = judge_repetition(docs.select("text", F.struct(*(F.col(f"`{n}`") for n in others)).alias("others")))
    return judged.where("kept").select(*(F.col(f"others.`{n}`" if n in others else n) for n in docs.columns))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that occurred earlier; a document of which nothing is left goes.

    ``n_chars`` is counted anew. A character that a cut splits is dropped.
    """
    left = remove_repeats(docs, whole_characters=True).withColumn("text", F.col("text_bytes").cast("string"))
    left = left.where("text != ''").withColumn("n_chars", F.length("text").cast("long"))
    own = {"doc_id", "text", "n_chars"}
    return left.select(*(F.col(n) if n in own else F.col(f"others.`{n}`") for n in docs.columns))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises what is left and packs it, token ids included, into training sequences of 2048 tokens."""
    return packed_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("passage removal", passage_removal),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
