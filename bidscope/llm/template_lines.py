"""Lines that recur across documents, found with a fixed-depth tree of line templates.

As log parsers do, lines are sorted into the leaves of a tree by their number of words and
their first words. Numbers, codes and addresses are variable fields from the start, if the
words around them say enough to know the line by. In a leaf that many documents reach, words
that most of its lines share are constant and all others variable; lines that agree with
enough constant words follow the leaf's template. Any other line is a template of its own, to
the letter. A template that enough documents have is boilerplate: it stays in the first of
them and is dropped from the others. Long lines hardly recur by chance, so two documents that
have the same one are enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored

DEPTH = 3
#: Bytes from which a line is long: some 35 English words or 65 Chinese characters.
LONG_LINE = 200
#: A long line is dropped if so many documents have it to the letter.
LEAST_LONG_DOCUMENTS = 2
#: A template is dropped if so many documents have it.
LEAST_DOCUMENTS = 3
#: Share of a leaf's lines that must have a word for it to be constant there.
CONSTANT = 0.5
#: Share of a line's words that must be constant words of its leaf.
SIMILAR = 0.7
#: Constant words that a line with masked fields must have to be known by them.
LEAST_WORDS = 3
#: Constant words that a leaf's template must have after the first ones, which all lines of the leaf share anyway.
LEAST_LATER_WORDS = 4
FIELD = "<*>"
# Addresses and handles; numbers, dates and codes. Letters of other scripts around them aren't part of them.
_FIELDS = r"(?<![\w.+-])[\w.+-]*+@[\w.-]*+|(?<![A-Za-z])[A-Za-z]*+\d\w*+(?:[.,:/-]\d\w*+)*+"


def _is_constant(word: Column) -> Column:
    return word.rlike(r"\pL") & ~word.contains(FIELD)


def parsed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text) rows to (doc_id, line, words, leaf, template, passage), a row for each line with a word.

    ``line`` counts from 0 and words stand between single spaces; ``leaf`` and ``template`` are
    hashes of the line's place in the tree and of the line, with its variable fields masked if
    enough constant words are left. Lines too short for a common template have a leaf of their own.
    ``passage`` is the hash of a long line as it stands, and NULL for others.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("line", "line_text")).select(
        "doc_id", "line", F.btrim("line_text", F.lit(" \t\x0b\x0c\r")).alias("line_text")).filter("line_text != ''")
    # Few lines have fields, and looking for one character is much cheaper than masking.
    has_fields = F.col("line_text").rlike(r"[\d@]")
    masked = lines.select("doc_id", "line", "line_text", F.when(has_fields, F.regexp_replace("line_text", _FIELDS, FIELD)).alias("masked"))
    words = masked.select("doc_id", "line", "line_text", "masked", F.split(F.coalesce("masked", "line_text"), " ").alias("words"))
    constant = F.when(F.col("masked").isNotNull(), F.size(F.filter("words", _is_constant)))
    later = F.when(F.col("masked").isNotNull(), F.size(F.filter("words", lambda word, at: (at >= DEPTH) & _is_constant(word)))).otherwise(
        F.size("words") - DEPTH)
    known = (constant >= LEAST_WORDS) & (constant >= SIMILAR * F.size("words"))
    hashed = words.select("doc_id", "line", "words", later.alias("later"), F.xxhash64(
        F.when(known, F.col("masked")).otherwise(F.col("line_text"))).alias("template"),
        F.when(F.octet_length("line_text") >= LONG_LINE, F.xxhash64("line_text")).alias("passage"))
    leaf = F.when(F.col("later") >= LEAST_LATER_WORDS, F.xxhash64(F.size("words"), F.slice("words", 1, DEPTH))).otherwise(F.col("template"))
    return hashed.select("doc_id", "line", "words", leaf.alias("leaf"), "template", "passage")


def _leaf_templates(docs: DataFrame, counted: DataFrame, least_documents: int) -> DataFrame:
    """(leaf, template) of the lines that follow the common template of their leaf."""
    crowded = stored(counted.groupBy("leaf").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("kinds")).filter(
        (F.col("kinds") > 1) & (F.col("lines") >= least_documents)))
    kinds = counted.join(crowded, "leaf").select("leaf", "template", "n", "lines")
    # Only lines of crowded leaves are read again for their words.
    words = parsed_lines(docs).select("leaf", "template", "words").join(crowded.select("leaf"), "leaf", "left_semi").groupBy(
        "leaf", "template").agg(F.first("words").alias("words"))
    placed = stored(kinds.join(words, ["leaf", "template"]).select(
        "leaf", "template", "n", "lines", F.size("words").alias("size"), F.posexplode("words").alias("at", "word")))
    constant = placed.groupBy("leaf", "at", "word").agg(F.sum("n").alias("n"), F.first("lines").alias("lines")).filter(
        F.col("n") > CONSTANT * F.col("lines")).select("leaf", "at", "word")
    return placed.join(constant, ["leaf", "at", "word"]).groupBy("leaf", "template").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if((F.col("at") >= DEPTH) & _is_constant(F.col("word"))).alias("later"),
        F.first("size").alias("size")).filter(
        (F.col("shared") >= SIMILAR * F.col("size")) & (F.col("later") >= LEAST_LATER_WORDS)).select("leaf", "template")


def recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, text) rows to (doc_id, lines): which lines of a document to drop, counted from 0."""
    lines = stored(parsed_lines(docs).drop("words"))
    counted = stored(lines.groupBy("leaf", "template").agg(
        F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_doc")))
    common = stored(_leaf_templates(docs, counted, least_documents))
    # Lines that follow their leaf's template are counted together, all others by their own.
    together = lines.join(common.hint("merge"), ["leaf", "template"]).groupBy("leaf").agg(
        F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_doc")).filter(F.col("n") >= least_documents)
    recurring = stored(common.join(together.drop("n"), "leaf").select("leaf", "template", "first_doc").unionByName(
        counted.filter(F.col("n") >= least_documents).join(common, ["leaf", "template"], "left_anti").select(
            "leaf", "template", "first_doc")))
    passages = stored(lines.filter("passage IS NOT NULL").groupBy("passage").agg(
        F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first_doc")).filter(F.col("n") >= LEAST_LONG_DOCUMENTS).drop("n"))
    # These tables grow with the corpus, so they are merged in, never broadcast.
    found = lines.join(recurring.hint("merge"), ["leaf", "template"]).select("doc_id", "line", "first_doc").unionByName(
        lines.filter("passage IS NOT NULL").join(passages.hint("merge"), "passage").select("doc_id", "line", "first_doc"))
    return found.filter(F.col("doc_id") != F.col("first_doc")).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Documents without the lines whose template at least ``least_documents`` documents have, or two if the line is long.

    The document with the smallest doc_id keeps its lines, so no content is lost. Every input
    row stays, with all its columns; only ``text`` changes, and ``dropped_lines`` is added (an
    input column of that name is replaced). Lines without a word stay. NULL texts stay NULL.
    """
    columns = [c for c in docs.columns if c != "dropped_lines"]
    # The input's columns stay together in one, so no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    found = stored(recurring_lines(docs, least_documents).withColumnRenamed("lines", "dropped"))
    joined = rows.join(found.hint("merge"), F.col("row.doc_id") == F.col("doc_id"), "left").withColumn(
        "lines", F.when(F.col("dropped").isNotNull(), F.split("row.text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("dropped").isNotNull(), kept).otherwise(F.col("row.text"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in columns],
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("dropped_lines"))
