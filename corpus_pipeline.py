"""Prepares a corpus for training: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is stored
before the next one reads it.  All stages but the last return documents with
the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.llm import exact_dedup, mixing, ngram_join, packing, quality_rules
from vigie.llm.queries import END_ID, n_words, tokenizer_file
from vigie.sources.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A document that the mix takes twice is there twice."""
    return mixing.mixed_documents(docs, F.array("source"), n_words(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(packing.encode_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus/{name.replace(' ', '_')}")
    return docs
