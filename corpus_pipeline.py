"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last returns their tokens. Stages are written to the shared folder
and read again, so each can be resumed and inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import jobs, phrase_index, simhash_pivots, template_lines, toxicity, word_bpe
from bidscope.llm.blocks import stored
from bidscope.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the folder's labels doesn't reject."""
    return toxicity.drop_toxic(docs, jobs.trained_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with boilerplate lines left only where they first stand."""
    cleaned = template_lines.drop_recurring_lines(docs).drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_pivots.drop_near_duplicates(docs).select(docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    return phrase_index.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed, and the text that they decode to."""
    return word_bpe.encode_and_decode(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_recurring_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
