"""The operators applied to whole tables, with their production settings.

Each function takes the session and a folder of ``<table>.parquet`` datasets.  Texts are
reduced to counts, digests and places, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.decontaminate import find_contamination
from countwise.llm.divergence import source_divergence
from countwise.llm.html_text import extract_text
from countwise.llm.packing import pack_documents
from countwise.llm.quality import score_quality
from countwise.llm.sharding import assign_shards
from countwise.llm.simhash import near_duplicates
from countwise.llm.similar_sets import similar_texts
from countwise.llm.token_counts import count_tokens
from countwise.llm.toxicity import ToxicityModel, labelled_sample, learn_toxicity, score_toxicity
from countwise.llm.warc import read_archive, write_archive
from countwise.session import fresh_dir
from countwise.sources.tables import read_table

SHARDS = 40


def tokenizer_path() -> str:
    """The tokenizer file used throughout, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and its place there; shards hold equally many rows."""
    documents = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(documents, "doc_id", SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """``page_id, text``: the visible text of every page."""
    return extract_text(read_table(spark, tables, "pages"), "html", keep=["page_id"])


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 2,048 tokens."""
    return count_tokens(read_table(spark, tables, "documents"), tokenizer_path(), keep=["doc_id"])


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to a web archive, read it back, and describe every page's record."""
    archive = fresh_dir(spark, "archive")
    write_archive(read_table(spark, tables, "pages"), archive, "page_id", "url", "html")
    return read_archive(spark, archive).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of all documents in their training sequences, with a checksum of each one's ids."""
    pieces = pack_documents(read_table(spark, tables, "documents"), tokenizer_path(), keep=["doc_id"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, those that also stand in a benchmark item, and the items."""
    found = find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), keep=["doc_id"]
    )
    items = F.array_join(F.array_sort(F.array_distinct("matches.item_id")), ",")
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(items, 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is linked to."""
    groups = near_duplicates(read_table(spark, tables, "documents"), "doc_id")
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it is kept."""
    return score_quality(read_table(spark, tables, "documents"), keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
    )


def _held_out(key: str) -> Column:
    """Whether a row's label is kept from training: one key in three, by its checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labels that are not held out."""
    return learn_toxicity(labelled_sample(documents, labels.where(~_held_out("doc_id")), "doc_id", "toxic", "text"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from training."""
    documents = read_table(spark, tables, "documents")
    model = toxicity_model(documents, read_table(spark, tables, "labels"))
    scored = score_toxicity(documents, model, keep=["doc_id"])
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", "predicted")


def divergent_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one apart."""
    return source_divergence(read_table(spark, tables, "documents"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's number of different word sequences, and the smallest document it is linked to."""
    groups = similar_texts(read_table(spark, tables, "documents"), "doc_id", shingle=4, percent=85)
    return groups.withColumnRenamed("component", "component_id")
