"""Helpers for operators whose tasks work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bidscope.session import shared_dir

#: Bytes of text that a task works on at once, unless a single text is longer.
BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose last column holds about ``limit`` bytes.

    NULL texts become empty ones. Texts are never cut.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(batch.num_columns - 1), "")
        batch = pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def stored(df: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back.

    Cuts the lineage as a checkpoint does, so a lost executor costs no recomputation,
    and gives later joins a table of known size.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id isn't among ``ids``, unchanged.

    The ids grow with the corpus, so they are merged in, never broadcast.
    """
    return docs.join(stored(ids.select("doc_id").distinct()).hint("merge"), "doc_id", "left_anti")
