"""Bounded memory for Python workers that map over texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

ROWS = 256
#: Bytes of text in a batch, unless a single text has more.
SIZE = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts, and few bytes of ``column``, are decoded at a time."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start] - lengths[start]
            stop = max(int(np.searchsorted(ends, before + SIZE, "right")), start + 1)
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes of the session's Arrow batches; they lie outside the executors' heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SIZE // 2))
