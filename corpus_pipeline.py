"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it kept, as Parquet, and its decisions take effect: rejected
documents and near copies go, credentials are blanked out in the text, and the mix holds every
source as often as its target says. The last stage returns the training sequences: the token ids of
each piece of the remaining documents, and where it lies.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopreel.llm.credentials import redact_credentials
from shopreel.llm.minhash_join import keep_one_of_each
from shopreel.llm.mixing import mixed_documents
from shopreel.llm.packing import pack_documents, packed_tokens
from shopreel.llm.quality_rules import keep_good_documents
from shopreel.llm.tokens import read_vocabulary
from shopreel.session import stored
from shopreel.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their text and host."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8)."""
    return keep_one_of_each(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for, shuffled within shards."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place, in order by training sequence."""
    vocabulary = read_vocabulary()
    return packed_tokens(docs, pack_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
