"""Run a Python function over documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Text handled at once by one call, so that the words of a batch of long
# documents never exist as Python objects all together.
SLICE_BYTES = 4 << 20

ARROW_TYPES = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
               "array<string>": pa.list_(pa.string())}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join("`{}` {}".format(n, t) for n, t in columns.items())


def arrow_schema(columns: dict[str, str]) -> pa.Schema:
    return pa.schema([(n, ARROW_TYPES[t]) for n, t in columns.items()])


def slices(batch: pa.RecordBatch | pa.Table, text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive row ranges of about ``limit`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False) \
        if isinstance(batch, pa.RecordBatch) else pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        yield batch.slice(a, b - a)


def utf8(batch: pa.RecordBatch | pa.Table, text: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in batch[text].cast(pa.binary()).to_pylist()]


def map_documents(docs: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]],
                  columns: dict[str, str], text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply a function to slices of ``docs`` inside each task.

    ``make`` runs once per task and returns the function; that function gets a
    slice of about ``limit`` bytes of text and returns the output columns by
    name.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(columns)
        work = make()
        for batch in batches:
            for part in slices(batch, text, limit):
                yield pa.RecordBatch.from_pydict(work(part), schema=schema)

    return docs.mapInArrow(run, ddl(columns))
