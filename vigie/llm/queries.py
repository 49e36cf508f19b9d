"""Corpus jobs over a folder of tables: each ``job(spark, folder)`` reads whole tables and returns a DataFrame.

Tokenizer files are looked for in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigie.llm import exact_dedup, line_dedup, mixing, ngram_join, packing, quality_rules, secret_scan, sharding, token_store, url_filter
from vigie.llm.main_text import extract_main_text
from vigie.session import fresh_dir
from vigie.sources.tables import read_table

END_ID = 2
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return exact_dedup.copy_groups(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return quality_rules.judge(read_table(spark, folder, "documents")).drop("row")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"))
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, and read each one's position, length and checksum from it."""
    path = fresh_dir(spark, "token_store")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", token_store.ids_crc32("tokens").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its checksum."""
    pieces = packing.encode_pieces(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)
    return packing.pack(pieces.drop("tokens"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with the size and target of its source."""
    docs = read_table(spark, folder, "documents")
    mixed, sizes, targets = mixing.mix(docs, F.array("source"), n_words(F.col("text")))
    facts = spark.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double"
    )
    # One row per source.
    joined = mixed.join(F.broadcast(facts), F.col("sources")[0].eqNullSafe(F.col("source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return ngram_join.similar_groups(read_table(spark, folder, "documents"), ngram_join.Similarity(width=4, percent=85))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others hold them too, and the checksum of what it keeps."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, line_dedup.build_index(docs))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials; the checksum covers the spans of the base rules."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    of_base = written(F.filter("found", lambda s: s.kind.isin(base)))
    return found.select("doc_id", *map(count, base), F.sha2(of_base, 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equally many documents, each close together in source, language and length."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return sharding.assign_shards(rows, ["source", "lang", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
