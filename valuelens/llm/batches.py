"""Running Arrow-batched Python over the texts of a table in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 4 << 20

# Makes, once per task, the function that turns a piece's texts into new columns.
Starter = Callable[[], Callable[[pa.Array], Sequence[pa.Array]]]


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices holding about ``max_bytes`` of text, or as many list elements, each; one row at least."""
    values = batch.column(column)
    lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_bytes)) + 1
    start = 0
    for end in [*ends.tolist(), batch.num_rows]:
        if end > start:
            yield batch.slice(start, end - start)
        start = end


def add_text_columns(
    df: DataFrame, fields: Sequence[T.StructField], start: Starter, column: str = "text", max_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Add columns computed from ``column`` in Python; input columns of the same names are replaced."""
    names = [f.name for f in fields]
    kept = df.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for piece in pieces(batch, column, max_bytes):
                added = compute(piece.column(column))
                yield pa.RecordBatch.from_arrays([*piece.columns, *added], [*piece.schema.names, *names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *fields]))
