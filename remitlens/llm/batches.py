"""Apply vectorized Python kernels to a column in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from remitlens.llm.columns import unique_column_name

SLICE_BYTES = 2 * 1024**2

# Maps a slice of the input column to one sequence of the same length per output column.
Kernel = Callable[[pa.Array], Iterable[Sequence]]


def apply_arrow_kernel(
    df: DataFrame,
    input_col: Column,
    schema: str,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in the DDL ``schema`` to ``df`` by applying a kernel to ``input_col``.

    Each task calls ``kernel_factory`` once, so a kernel can keep state across slices. Only
    ``input_col`` is sent to the Python workers, and no shuffle is required.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in _slice_batch(batch, slice_bytes):
                columns = (
                    _as_arrow(values, field.type)
                    for values, field in zip(kernel(chunk), fields, strict=True)
                )
                yield pa.StructArray.from_arrays(list(columns), fields=fields)

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    kernel_udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    result_col = unique_column_name(df, "_result")
    result_df = df.withColumn(result_col, kernel_udf(input_col))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive ``offsets``. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def join_segments(
    values: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Join the string or binary values between consecutive ``offsets`` with ``separator``."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), values),
        pa.scalar(separator, values.type),
    )


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    data = pa.concat_arrays([values]).buffers()[2] or b""
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the segments of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``, so per-word computations
    run once per distinct word rather than once per occurrence.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` into words. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        distinct = encoded.dictionary.cast(pa.string())
        return cls(
            distinct,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )


class WordCache:
    """Cache ``compute`` results for the first ``capacity`` distinct words, which tend to include the frequent ones."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 300_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return ``compute(words)``, computing only the cache misses. ``words`` must be distinct."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_words)])
        if len(self._words) < self._capacity:
            self._words = pa.concat_arrays([self._words, new_words])[: self._capacity]
            self._values = values[: self._capacity]
        return values.take(indices)


def _slice_batch(batch: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Split ``batch`` on row boundaries. A slice may exceed ``slice_bytes`` by less than the size of its last row."""
    if batch.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        sizes = pc.binary_length(batch).fill_null(0).to_numpy()
    else:
        sizes = np.full(len(batch), batch.nbytes // max(len(batch), 1))
    _, starts, lengths = np.unique(
        lengths_to_offsets(sizes)[:-1] // slice_bytes,
        return_index=True,
        return_counts=True,
    )
    return map(batch.slice, starts, lengths)


def _as_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
