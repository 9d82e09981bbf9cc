"""BPE encoding and decoding through tables of distinct words.

Text is split at white space, each distinct word of a block of documents is encoded once,
and the ids are joined back by position. Decoding joins ids to their pieces the same way.
This holds for tokenizers that never join text across white space, such as BPE models with
word ends. Positions are never shuffled: a corpus has far more of them than words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import text_blocks


#: Words per call of the tokenizer, whose results take far more memory than the ids in them.
ENCODED_AT_ONCE = 10_000


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``starts`` and have ``lengths`` items, in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def _word_table(tokenizer, words: pa.Array, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's ids in a row, its number of ids, and its pieces joined by spaces."""
    found: list[list[int]] = []
    for i in range(0, len(words), ENCODED_AT_ONCE):
        some = words.slice(i, ENCODED_AT_ONCE).to_pylist()
        found += [e.ids for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter((i for word in found for i in word), np.uint32, int(counts.sum()))
    runs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pieces.take(pa.array(ids)))
    return ids, counts, pc.binary_join(runs, " ")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, text) rows to (doc_id, token_ids, decoded), a row for each input row.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the layout that
    token files for training have; ``decoded`` is the text the ids stand for, special
    tokens included. NULL and empty texts give no ids and an empty text. Texts are
    encoded whole. Other columns are ignored.

    ``tokenizer_file`` is read here and sent along with the tasks, so only this machine
    needs it; a tokenizer's vocabulary has a fixed size.
    """
    settings = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy.
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(settings)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], pa.string())
        for block in text_blocks(batches, 16 << 20):
            split = pc.ascii_split_whitespace(block.column(1))
            words = split.flatten().dictionary_encode()
            ids, counts, spelled = _word_table(tokenizer, words.dictionary, pieces)
            codes = words.indices.to_numpy()
            row = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy())
            real = counts[codes] > 0
            codes, row = codes[real], row[real]
            out = ids[_gather((np.cumsum(counts) - counts)[codes], counts[codes])]
            per_row = np.bincount(row, counts[codes], len(split)).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(per_row)]) * 4
            packed = pa.Array.from_buffers(pa.binary(), len(split), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out.astype("<u4"))])
            bounds = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(split)))])
            decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spelled.take(pa.array(codes))), " ")
            yield pa.RecordBatch.from_arrays([block.column(0), packed, decoded], ["doc_id", "token_ids", "decoded"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, token_ids binary, decoded string")
