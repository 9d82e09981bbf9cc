"""Quality rules for documents, and for hosts by how many of their documents fail them.

A document fails if it is very short or repeats itself. A host's failure rate is shrunk
towards the corpus's by a beta prior that is estimated from all hosts, so a few bad pages
don't condemn a small host; documents of hosts that mostly fail are rejected as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: A host is rejected if its shrunk failure rate is higher.
MOST_FAILING = 0.5

_SPACE = "\\x20\\x09-\\x0D"


def _covered(starts: Column, size: int) -> Column:
    """Words covered by windows of ``size`` words at sorted, distinct starts."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, at: F.struct((at + size).alias("end"), (s["n"] + size - F.greatest(F.lit(0), s["end"] - at)).alias("n")),
        lambda s: s["n"])


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, source, text) rows to the measures of each text, a row for each input row.

    n_words counts runs of anything but ASCII white space, word_chars their characters,
    n_symbols the characters ``# * $ % & | < >``, n_dup_lines the lines with a word that
    equal an earlier line, n_repeat_words the words inside windows of eight words that the
    text has more than once. NULL texts count as empty: all measures are 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    # Each step uses arrays of the one before more than once, so they are computed once.
    steps = docs.select("doc_id", "source", text.alias("text")).select(
        "doc_id", "source", "text", F.btrim("text", F.lit(" \t\n\x0b\x0c\r")).alias("trimmed"), lines.alias("lines"))
    steps = steps.select(
        "doc_id", "source",
        F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(
            F.split("trimmed", f"[{_SPACE}]+")).alias("words"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    steps = steps.select(
        "doc_id", "source", "n_symbols", "n_dup_lines", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.col("n_words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    steps = steps.withColumn("windows", windows).drop("hashes")
    # Sorted with their places, equal windows stand side by side. Most texts have none.
    places = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("at")))))
    steps = steps.withColumn("places", places).drop("windows")
    twice = F.filter("places", lambda p, i: F.get("places", i - 1)["w"].eqNullSafe(p["w"])
                     | F.get("places", i + 1)["w"].eqNullSafe(p["w"]))
    repeated = F.coalesce(_covered(F.sort_array(F.transform(twice, lambda p: p["at"])), WINDOW), F.lit(0))
    return steps.select("doc_id", "source", *[
        c.cast("bigint").alias(name) for name, c in {
            "n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
            "n_dup_lines": F.col("n_dup_lines"), "n_repeat_words": repeated}.items()])


def with_base_verdict(measured: DataFrame) -> DataFrame:
    """Adds base_failed: under 20 words, or over 30 percent of them in repeated windows."""
    return measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def host_verdicts(judged: DataFrame) -> DataFrame:
    """(source, base_failed) rows to (source, documents, failed, failure_rate, host_failed).

    Rates are shrunk to a beta prior with the mean and the variance that hosts really have: what
    small hosts' rates vary by chance alone is taken off first. If nothing is left, all hosts get
    the mean. Documents without a source belong to no host.
    """
    hosts = judged.filter("source IS NOT NULL").groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("bigint")).alias("failed"))
    rate = F.col("failed") / F.col("documents")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    own = 0.0  # how alike two documents of a host are; 1 / (1 + the prior's weight in documents)
    if variance and chance < 1:
        own = min(1.0, max(0.0, (variance / (mean * (1 - mean)) - chance) / (1 - chance)))
    shrunk = (F.col("failed") * own + (mean or 0.0) * (1 - own)) / (F.col("documents") * own + (1 - own))
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_failed", F.col("failure_rate") > MOST_FAILING)


def judge_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, text) rows to measures and verdicts, a row for each input row.

    ``kept`` is false if the document fails the base rules or its host fails. Documents
    without a source are judged by the base rules alone. Other columns are ignored.
    """
    judged = stored(with_base_verdict(measure(docs)))
    # A table of known size: if it is small, documents needn't be dealt out by host.
    hosts = stored(host_verdicts(judged).select("source", "failure_rate", "host_failed"))
    return judged.join(hosts, "source", "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False)))
