"""Conversations for training from trees of replies.

Every root-to-leaf path of a tree is one possible conversation. Self-joins that double
their reach each round enumerate the paths; branches are ranked by the mean score of their
messages, and each chosen one is written out with a template whose marks can't be forged by
the texts inside. A loss mask covers what the assistant says.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored

# A turn is written as: ### role:\ntext</turn>\n
OPEN, SAYS, CLOSE = "### ", ":\n", "</turn>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """Puts a backslash before each backslash, #, and / after <, so that no mark remains."""
    return F.regexp_replace(text, r"(\\|#|(?<=<)/)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(escape(role), r"([:\n])", r"\\$1")


def reply_chains(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) rows to messages that each reply to the turn before.

    Equal and NULL turns are ordered by role and text, NULLs first. Rows without a conv_id
    form one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "role", "text", F.row_number().over(order).cast("bigint").alias("message_id")).select(
        F.col("conv_id").alias("tree_id"), "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, message_id, parent_id) rows to (tree_id, leaf, message_id, height).

    A row for each message on the path from each leaf up to its root; the leaf has height 0.
    A message whose parent is missing is a root. Messages that reply to each other in a
    circle lead to no root and are on no path.
    """
    nodes = stored(messages.select("tree_id", "message_id", "parent_id").distinct())
    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id")).filter("message_id IS NOT NULL").distinct()
    same = F.col("n.tree_id").eqNullSafe(F.col("p.tree_id"))
    up = stored(nodes.alias("n").join(
        nodes.alias("p"), same & (F.col("n.parent_id") == F.col("p.message_id"))).select(
        "n.tree_id", "n.message_id", F.col("p.message_id").alias("above")).distinct())
    paths = stored(nodes.alias("n").join(
        parents.alias("p"), same & (F.col("n.message_id") == F.col("p.message_id")), "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("bigint").alias("height")).distinct())
    most = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    hop = (F.col("p.tree_id").eqNullSafe(F.col("u.tree_id"))) & (F.col("p.message_id") == F.col("u.message_id"))
    for k in range(ceil(log2(most)) if most > 1 else 0):
        # Paths reach 2^k messages so far, and `up` leads 2^k messages further.
        paths = stored(paths.unionByName(paths.alias("p").join(up.alias("u"), hop).select(
            "p.tree_id", "p.leaf", F.col("u.above").alias("message_id"), (F.col("p.height") + 2**k).alias("height"))))
        up = stored(up.alias("p").join(
            up.alias("u"), F.col("p.tree_id").eqNullSafe(F.col("u.tree_id")) & (F.col("p.above") == F.col("u.message_id"))).select(
            "p.tree_id", "p.message_id", "u.above"))
    return paths


def _template(turns: Column) -> Column:
    return F.transform(turns, lambda t: F.concat(
        F.lit(OPEN), _escape_role(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(CLOSE)))


def _loss_spans(turns: Column, written: Column) -> Column:
    """Where the assistant's texts stand, by characters, before their closing marks."""
    steps = F.zip_with(turns, written, lambda t, w: F.struct(
        (t["role"] == ASSISTANT).alias("learn"), F.length(w).alias("size"), F.length(escape(t["text"])).alias("said")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(steps, start, lambda s, t: F.struct(
        (s["at"] + t["size"]).alias("at"),
        F.when(t["learn"], F.concat(s["spans"], F.array(F.struct(
            (s["at"] + t["size"] - len(CLOSE) - t["said"]).alias("start"), (s["at"] + t["size"] - len(CLOSE)).alias("end"))))
        ).otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])


def format_branches(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Messages to (tree_id, leaf, rank, score, formatted, loss_spans), a row for each chosen path.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. A branch's score is
    the mean of its messages' scores (0 without any); the best ``branches`` of each tree are
    written, or all. Ties go to the smaller leaf. NULL texts and roles count as empty, and
    repeated rows of a message count once. Other columns are ignored.
    """
    texts = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"), F.col("score").cast("double").alias("score")).dropDuplicates(
        ["tree_id", "message_id"])
    paths = root_to_leaf_paths(messages)
    on = F.col("p.tree_id").eqNullSafe(F.col("m.tree_id")) & (F.col("p.message_id") == F.col("m.message_id"))
    scored = paths.alias("p").join(texts.select("tree_id", "message_id", "score").alias("m"), on).groupBy(
        "p.tree_id", "p.leaf").agg(F.coalesce(F.avg("m.score"), F.lit(0.0)).alias("score"))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.filter(F.col("rank") <= branches)
    chosen = paths.alias("p").join(
        ranked.alias("r"), F.col("p.tree_id").eqNullSafe(F.col("r.tree_id")) & (F.col("p.leaf") == F.col("r.leaf"))).select(
        "p.*", "r.rank", "r.score")
    turns = chosen.alias("p").join(texts.alias("m"), on).groupBy("p.tree_id", "p.leaf", "p.rank", "p.score").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("p.height")).alias("at"), "m.role", "m.text"))).alias("turns"))
    written = turns.withColumn("written", _template(F.col("turns")))
    return written.select("tree_id", "leaf", "rank", "score", F.array_join("written", "").alias("formatted"),
                          _loss_spans(F.col("turns"), F.col("written")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """A written conversation back to its turns: array of (role, text)."""
    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        unescape(F.substr(t, F.lit(len(OPEN) + 1), F.instr(t, SAYS) - len(OPEN) - 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, SAYS) + len(SAYS))).alias("text")))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as the assistant said it."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
