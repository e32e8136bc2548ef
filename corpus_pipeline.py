"""Turns raw documents into packed training sequences.

The stages run in order, and each works on what the last one kept: poor texts go, toxic texts
go, one text of every group of near duplicates stays, texts that hold benchmark passages go,
and the rest is packed.  Every stage's result is written as Parquet before the next one reads
it, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.llm.batches import keep_rows
from countwise.llm.decontaminate import find_contamination
from countwise.llm.packing import pack_documents
from countwise.llm.quality import keep_good
from countwise.llm.queries import tokenizer_path, toxicity_model
from countwise.llm.simhash import keep_first_of_each_group
from countwise.llm.toxicity import score_toxicity
from countwise.session import fresh_dir
from countwise.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules judge good."""
    return keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below 0.7; the model learns from ``labels``."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return keep_rows(docs, "text", lambda rows: score_toxicity(rows, model, keep=["row"]), "predicted = 0")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return keep_first_of_each_group(docs, "doc_id")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of ``benchmark``."""
    items = read_table(spark, sf_dir, "benchmark")
    return keep_rows(docs, "text", lambda rows: find_contamination(rows, items, keep=["row"]), "NOT contaminated")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences: one row per piece."""
    return pack_documents(docs, tokenizer_path(), keep=["doc_id"])


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = fresh_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
