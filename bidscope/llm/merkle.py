"""A manifest that proves which records a dataset holds.

Records are the leaves of hash trees, one per group, whose roots are the leaves of one more
tree. Every node is the SHA-256 of up to 16 digests below it. Whoever knows the last root can
check a single record with the digests beside its path, without the other records.

Each aligned block of 4,096 nodes is one row that keeps a level of its tree as one string of
fixed-width hex digests. Parents are hashes of substrings, and a node's siblings are what its
run has left and right of it. The blocks' own digests then form the next, much shorter table,
until each tree has one node. No task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored
from bidscope.llm.positions import numbered

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Digests under one parent, and characters of a digest.
RUN, HEX = 16, 64
#: Levels that one block holds, which makes 4,096 nodes.
LEVELS = 3
BLOCK = RUN**LEVELS
PATH = "array<struct<left: binary, right: binary>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 over all fields, each with its length, so that no two records read the same. NULL is ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a record's digest leads to with the siblings of ``path``."""
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["left"], node.cast("binary"), run["right"]), 256))


def sibling_digests(path: Column) -> Column:
    """All siblings of a path in one string, level by level and left to right."""
    return F.aggregate(path, F.lit("").cast("binary"), lambda text, run: F.concat(text, run["left"], run["right"]))


def _parents(level: Column) -> Column:
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(RUN * HEX))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(RUN * HEX)), 256)), "").cast("binary")


def _has_level(k: int) -> Column:
    """Trees end as soon as one node is left, so small ones lack upper levels."""
    return F.col("tree_size") > RUN**k


def _climb(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, position, tree_size, item, digest) to blocks that know the way to their tree's top."""
    blocks = nodes.groupBy("tree", "tree_size", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "digest", "item"))).alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.digest", "").cast("binary"))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", F.when(_has_level(k), _parents(F.col(f"level{k}"))).otherwise(F.col(f"level{k}")))
    blocks = stored(blocks.withColumn("top", F.col(f"level{LEVELS}").cast("string")).drop(f"level{LEVELS}"))
    if blocks.filter(F.col("tree_size") > BLOCK).isEmpty():
        return blocks.withColumn("above", F.array().cast(PATH))
    higher = _climb(blocks.select("tree", F.col("block").alias("position"), F.ceil(F.col("tree_size") / BLOCK).alias("tree_size"),
                                  F.col("block").alias("item"), F.col("top").alias("digest")))
    ways = _members(higher).select("tree", F.col("item").alias("block"), "top", F.col("path").alias("above"))
    return blocks.drop("top").join(ways, ["tree", "block"])


def _members(blocks: DataFrame) -> DataFrame:
    """Every node of the blocks with its path: per level, the digests left and right of it in its run."""

    def path(at: Column) -> Column:
        steps = []
        for k in range(LEVELS):
            run = (F.floor(at / RUN ** (k + 1)) * RUN * HEX).cast("int")
            left = (F.floor(at / RUN**k) % RUN * HEX).cast("int")
            level = F.col(f"level{k}")
            steps.append(F.when(_has_level(k), F.struct(
                F.substring(level, run + 1, left).alias("left"),
                F.substring(level, run + left + HEX + 1, F.lit((RUN - 1) * HEX) - left).alias("right"))))
        return F.concat(F.array_compact(F.array(*steps)), F.col("above"))

    rows = F.transform("members", lambda node, at: F.struct(node["item"].alias("item"), node["digest"].alias("digest"), path(at).alias("path")))
    return blocks.select("tree", "top", F.inline(rows))


def prove_records(records: DataFrame) -> DataFrame:
    """Each record's place in the manifest.

    ``records`` has ``source`` (the group), ``doc_id`` (the order within it), ``leaf`` (the
    record's digest) and may have ``item``, anything to carry along. Adds ``subroot`` (the top of
    its group), ``root`` and ``path``, the siblings up to the root, for :func:`fold`. NULL sources
    form the first group and NULL ids come first. Repeated records are leaves of their own, side
    by side; equal ids are ordered by digest. An empty table gives no rows.
    """
    # Text order with NULL first, without NULLs.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    item = F.struct("doc_id", "source", *[c for c in ("item",) if c in records.columns])
    nodes = numbered(stored(records.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), item.alias("item"))),
                     ["tree"], ["doc_id", "digest"])
    blocks = _climb(nodes.withColumnRenamed("group_size", "tree_size"))
    tops = stored(blocks.select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.col("top").alias("digest")).distinct())
    groups = _members(_climb(numbered(tops, ["tree"], ["item"]).withColumnRenamed("group_size", "tree_size")))
    joined = blocks.withColumnRenamed("above", "_within").join(
        groups.select(F.col("item").alias("tree"), F.col("top").alias("root"), F.col("path").alias("_beyond")), "tree")
    joined = joined.withColumn("above", F.concat("_within", "_beyond")).withColumn("top", F.struct(F.col("top").alias("subroot"), "root"))
    return _members(joined).select("item.*", F.col("digest").alias("leaf"), "top.*", "path")
