"""Documents as tokens, packed into as few training sequences as can be had.

Texts become token ids in parallel; a document longer than a sequence is cut into pieces. What
decides the packing is only how many pieces there are of each length, so it is planned on that
table, which never has more rows than a sequence has tokens. Spark then numbers the pieces of
each length and looks their places up in the plan.

The plan matches large pieces first. Of pieces above a third of a sequence at most two fit
together, so each one, the longest first, is joined by the longest other one that fits. Smaller
pieces, again the longest first, then go where they leave the smallest gap.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored, text_blocks
from bidscope.llm.positions import numbered

# How byte-level vocabularies cut a text into words before merging bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _spelled_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_encoder(settings: str):
    """A fast encoder for the text of a byte-level BPE tokenizer file, with the same ids.

    Needs a vocabulary whose ids follow the order of its merges, and fails for others.
    """
    import tiktoken

    file = json.loads(settings)
    merges, vocabulary = file["model"]["merges"], file["model"]["vocab"]
    made = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in merges]
    if made != sorted(made) or file["pre_tokenizer"]["type"] != "ByteLevel" or file["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("not a plain byte-level BPE tokenizer with ids in the order of its merges")
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    byte = _spelled_bytes()
    ranks = {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, text) to (doc_id, piece, start, length, token_ids), at least one row per document.

    A document's ids end with ``end_id``; NULL and empty texts have only that one. Documents of
    more than ``capacity`` ids are cut into pieces of just that many, of which the first may be
    shorter. ``start`` counts the ids before a piece. ``token_ids`` are little-endian unsigned
    32-bit integers. Repeated rows are documents of their own. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(settings)
        end = np.array([end_id], "<u4")
        for block in text_blocks(batches):
            rows, numbers, starts, ids = [], [], [], []
            for row, text in enumerate(block.column(1)):
                found = np.append(encoder.encode_to_numpy(text.as_py(), allowed_special="all"), end).astype("<u4")
                first = (len(found) - 1) % capacity + 1
                cuts = [0, *range(first, len(found), capacity)]
                rows += [row] * len(cuts)
                numbers += range(len(cuts))
                starts += cuts
                ids += [part.tobytes() for part in np.split(found, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(part) // 4 for part in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "token_ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go: rows of (length, first, copies, sequence, offset).

    Sequences filled alike are planned together. The pieces of a length, from number ``first`` on
    to the next row's, are laid into the sequences from ``sequence`` on, ``copies`` in each, one
    behind the other from ``offset``.
    """
    left = dict(sorted(counts.items(), reverse=True))
    gaps: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]

    def put(n: int, held: list[tuple[int, int]]) -> None:
        if n:
            gaps[capacity - sum(length * copies for length, copies in held)].append((n, held))

    large = [length for length in left if 3 * length > capacity]
    for length in large:
        for other in large:
            if other <= length and other + length <= capacity and left[length] and left[other]:
                pairs = left[length] // 2 if other == length else min(left[length], left[other])
                put(pairs, [(length, 2)] if other == length else [(length, 1), (other, 1)])
                left[length] -= pairs
                left[other] -= pairs
        put(left[length], [(length, 1)])
        left[length] = 0
    for length in left:
        while left[length]:
            gap = next((g for g in range(length, capacity) if gaps[g]), capacity)
            fit = gap // length
            n, held = gaps[gap].pop() if gaps[gap] else (-(-left[length] // fit), [])
            filled = min(n, left[length] // fit)
            rest = left[length] - filled * fit if filled < n else 0
            put(filled, [*held, (length, fit)])
            put(1 if rest else 0, [*held, (length, rest)])
            put(n - filled - (1 if rest else 0), held)
            left[length] -= filled * fit + rest

    rows, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for n, held in (group for gap in gaps for group in gap):
        offset = 0
        for length, copies in held:
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += n * copies
            offset += length * copies
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).sort_values(["length", "first"])


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity`` tokens.

    Needs doc_id, piece and length (1 to ``capacity``) and keeps all other columns but those it
    adds. Equal rows get places of their own. An empty table gives an empty one.
    """
    own = stored(pieces.select(F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("item"),
                               "length", "doc_id", "piece"))
    counts = {row["length"]: row["n"] for row in own.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = packing_plan(counts, capacity)
    first = plan["first"].to_numpy(np.int64)
    lengths = plan["length"].to_numpy(np.int64)
    copies, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("copies", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(np.int64), number.to_numpy(np.int64)
        row = np.empty(len(size), np.int64)
        for one in np.unique(size):
            same = size == one
            start, stop = np.searchsorted(lengths, [one, one + 1])
            row[same] = start + np.searchsorted(first[start:stop], n[same], side="right") - 1
        along = n - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + along // copies[row], "offset": offset[row] + along % copies[row] * size})

    placed = numbered(own, ["length"], ["doc_id", "piece"])
    return placed.select("item.*", place("length", "position").alias("_place")).select(
        *[c for c in pieces.columns if c not in ("sequence_id", "offset")], "_place.*")


def training_sequences(packed: DataFrame) -> DataFrame:
    """Packed pieces with their ``token_ids`` to one row per sequence: (sequence_id, length, token_ids)."""
    held = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), held.alias("held"))
    return whole.select("sequence_id", "length", F.aggregate(
        "held", F.lit("").cast("binary"), lambda ids, part: F.concat(ids, part["token_ids"])).alias("token_ids"))
