"""Corpus jobs over the tables of a folder: each applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.llm import host_rules, licences, main_text, merkle, phrase_index, reply_trees, simhash_pivots
from bidscope.llm import sequence_packing, surrogates, template_lines, toxicity, turn_repair, word_bpe
from bidscope.sources.tables import read_table

#: Holds the secret that surrogates are made from; whoever knows it can test guesses at real values.
SURROGATE_KEY_VARIABLE = "BIDSCOPE_SURROGATE_KEY"


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _n_ids(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("bigint")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of the text they decode to."""
    coded = word_bpe.encode_and_decode(read_table(spark, base, "documents"), tokenizer_file())
    return coded.select("doc_id", _n_ids(F.col("token_ids")).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def private_documents(spark: SparkSession, base: str, key: str | None = None) -> DataFrame:
    """Documents whose personal data is replaced by surrogates; without a key, the one in the environment is used."""
    return surrogates.replace_personal_data(read_table(spark, base, "documents"), key or os.environ.get(SURROGATE_KEY_VARIABLE, ""))


def file_licences(files: DataFrame) -> DataFrame:
    """The licence of every file of a source tree, own or inherited."""
    return licences.scan_licences(files, licences.notice_templates(files.sparkSession))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures and verdicts of every document, its host's failure rate included."""
    judged = host_rules.judge_documents(read_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "source", "failure_rate")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations written for training, summed up by digests that are read back from the output."""
    written = reply_trees.format_branches(reply_trees.reply_chains(conversations))
    turns = reply_trees.read_turns(F.col("formatted"))
    read = written.select("tree_id", "formatted", turns.alias("turns"),
                          reply_trees.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"), F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))


def is_held_out(doc_id: Column) -> Column:
    """One document in five is never trained on, so that accuracy can be measured on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def trained_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, base, "documents")
    scored = toxicity.score(docs, trained_toxicity(docs, read_table(spark, base, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = phrase_index.find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return phrase_index.contamination(found).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash_pivots.near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", simhash_pivots.fingerprint_hex().alias("fingerprint"), "component_id")


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    cleaned = template_lines.drop_recurring_lines(read_table(spark, base, "documents"))
    return cleaned.select("doc_id", "text", "dropped_lines")


def manifest_audit(documents: DataFrame) -> DataFrame:
    """The manifest of the documents, and whether the text received for each one matches it.

    ``documents`` has, beside its own columns, ``received_text``: the text as it arrived.
    """
    stated = [F.col(c) for c in merkle.FIELDS]
    changed = ~F.col("received_text").eqNullSafe(F.col("text"))
    received = F.when(changed, merkle.record_digest(*stated[:-1], F.col("received_text")))
    proved = merkle.prove_records(documents.select("doc_id", "source", merkle.record_digest(*stated).alias("leaf"), received.alias("item")))
    folded = proved.withColumn("folded_root", merkle.fold(F.coalesce("item", "leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.sibling_digests(F.col("path")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens packed into sequences of 1,024, summed up by a checksum per piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = sequence_packing.token_pieces(read_table(spark, base, "documents"), tokenizer)
    return sequence_packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations``, even if no turn of it is left."""
    found = turn_repair.repair_conversations(turns)
    every = conversations.select("conv_id").distinct().join(found, "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    text = F.coalesce(F.array_join(lines, "\n"), F.lit(""))
    return every.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.sha2(text.cast("binary"), 256).alias("repaired_sha256"))
