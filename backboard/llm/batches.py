"""Utilities for applying NumPy code to a string or array column in size-limited Arrow slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backboard.llm.shipping import ship_library

SLICE_SIZE = 1 << 20


def with_arrow_columns(
    df: DataFrame, source: Column, fields: str, compute: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add the columns in the DDL string ``fields``. ``compute`` maps a slice of ``source`` to one array per field.

    Only ``source``, which must not be null, is serialized to Python. The result is unpacked by a
    generator so that the optimizer cannot inline the UDF into a downstream filter and evaluate it twice.
    Existing columns named in ``fields`` are replaced, and ``source`` must not reference them. All other
    columns are preserved, even those with duplicate names.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(
                        compute(batch_slice), arrow_fields, strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            pa.default_memory_pool().release_unused()

    return df.drop(*schema.names).select(
        "*", F.inline(F.array(F.arrow_udf(process_batches, schema)(source)))
    )


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array at row boundaries into slices of about ``SLICE_SIZE`` bytes or elements."""
    offsets = (
        values.offsets.to_numpy()
        if hasattr(values, "offsets")
        else flatten_bytes(values)[1]
    )
    return (
        values.slice(start, end - start)
        for start, end in row_ranges(offsets, SLICE_SIZE)
    )


def row_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return row ranges that each span less than ``size``, not counting their last row. Row ``i`` starts at ``offsets[i]``."""
    start_rows = np.unique(offsets[:-1] // size, return_index=True)[1]
    return pairwise([*start_rows.tolist(), len(offsets) - 1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each segment's start offset, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets
