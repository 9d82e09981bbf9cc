"""Near-duplicate texts by SimHash fingerprints, searched through pivot distances.

A fingerprint has a bit for each of the 64 bits of the shingle hashes: 1 where more
than half of a text's shingles have it. Two texts are linked if their fingerprints
differ in at most ``max_bits`` bits; linked texts form groups.

Distances to a fixed set of reference fingerprints (pivots) are computed once per
distinct fingerprint. By the triangle inequality, two fingerprints whose distances to
any pivot differ by more than ``max_bits`` can't be close, so such pairs are discarded
before the fingerprints themselves are compared. Only fingerprints that agree on two of
``max_bits + 2`` bands of bits are paired at all: ``max_bits`` changed bits leave at
least two bands alone, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored, text_blocks, without_documents
from bidscope.operators.graph import connected_components

SEED = 42
PIVOTS = 16
#: Fingerprints that share two bands are compared in pairs up to this many.
#: Larger buckets are linked through the points around their members instead.
PAIRED_BUCKET = 256


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text: words are split at ASCII white space, A-Z lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words)) - 1
    pairs = zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs), np.uint64, len(words) - span)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text) rows to (doc_id, fingerprint). NULL and wordless texts give 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            prints = [_signed(fingerprint(t.as_buffer().to_pybytes(), shingle)) for t in block.column(1)]
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _band_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for each fingerprint and each two bands, keyed by the bits of both bands."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    keys = [
        F.struct(F.lit(i).cast("byte").alias("bands"), F.col("fingerprint").bitwiseAND(F.lit(_signed(a | b))).alias("bits"))
        for i, (a, b) in enumerate(combinations(masks, 2))
    ]
    return prints.select("*", F.explode(F.array(*keys)).alias("key")).select("*", "key.*").drop("key")


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Distinct fingerprints to edges (src, dst) that connect all those that are close.

    Every two fingerprints at most ``max_bits`` (1 or 2) apart are connected by an edge or,
    in crowded buckets, by a path of edges; no edge joins fingerprints that no chain of
    close ones connects.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    pivots = [_signed(xxhash.xxh64_intdigest(f"pivot {i}".encode())) for i in range(PIVOTS)]
    table = prints.select("fingerprint", *[
        _distance(F.col("fingerprint"), F.lit(p)).cast("byte").alias(f"to_{i}") for i, p in enumerate(pivots)])
    keyed = _band_keys(table, max_bits)
    sizes = keyed.groupBy("bands", "bits").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    buckets = stored(keyed.join(sizes, ["bands", "bits"]))

    small = buckets.filter(F.col("members") <= PAIRED_BUCKET)
    a, b = small.alias("a"), small.alias("b")
    near_pivots = reduce(lambda x, y: x & y, [
        F.abs(F.col(f"a.to_{i}") - F.col(f"b.to_{i}")) <= max_bits for i in range(PIVOTS)])
    pairs = a.join(b, (F.col("a.bands") == F.col("b.bands")) & (F.col("a.bits") == F.col("b.bits"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near_pivots)
    paired = pairs.filter(_distance(F.col("a.fingerprint"), F.col("b.fingerprint")) <= max_bits).select(
        F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst"))

    # Two fingerprints are at most two bits apart exactly if some value is at most one bit from both.
    crowded = buckets.filter(F.col("members") > PAIRED_BUCKET).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(64)])
    around = crowded.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    hubs = around.groupBy("point").agg(
        F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"),
        F.max(F.col("fingerprint") == F.col("point")).alias("taken")).filter("first < last")
    if max_bits == 1:
        hubs = hubs.filter("taken").withColumn("first", F.col("point"))
    through = around.join(hubs, "point").select(F.col("fingerprint").alias("src"), F.col("first").alias("dst"))
    return paired.unionByName(through.filter("src != dst")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, text) rows to (doc_id, fingerprint, component_id), a row for each input row.

    ``component_id`` is the smallest doc_id reachable through links, the row's own
    included. Exact copies share a fingerprint, so a group of any size is one node in the
    search. NULL and empty texts have fingerprint 0 and are linked like others. Repeated
    rows stay; an empty table gives no rows; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(close_fingerprints(firsts.select("fingerprint"), max_bits))
    members = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    groups = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_hex(column: str = "fingerprint") -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group stays: the one with the smallest doc_id.

    Rows and columns of the kept documents are unchanged. Rows that repeat a kept doc_id
    are all kept.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    return without_documents(docs, groups.filter(F.col("doc_id") != F.col("component_id")))
