"""Run NumPy and Arrow code over a DataFrame in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

BatchTransform = Callable[..., Sequence[pa.Array]]

_SLICE_BYTES = 2 * 2**20
_BAND_CELLS = 2**14
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Call ``mapInArrow`` with a small batch size, unless the session already configures one.

    At Spark's default of 64 MB, each task holds several batch-sized copies of its text off-heap.
    The setting is read at execution time, so it is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, 2 * _SLICE_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # The Python worker outlives its task and would otherwise retain memory the JVM needs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    transform_factory: Callable[[], BatchTransform],
    schema: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns of ``schema``, replacing any of the same name, without a shuffle.

    Each task calls ``transform_factory`` once. For each batch slice, the transform takes one array
    per input and returns one array per new column. Columns in ``drop`` are omitted from the output.
    """
    added_schema = StructType.fromDDL(schema)
    excluded_names = {*added_schema.names, *drop}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_names
    ]
    with_inputs = df.select("*", *inputs)
    # Use positional column aliases to avoid quoting issues and name collisions.
    aliases = [f"c{i}" for i in range(len(with_inputs.columns))]
    input_df = with_inputs.toDF(*aliases).select(
        *(aliases[i] for i in passthrough_indices), *aliases[len(df.columns) :]
    )
    n_passthrough = len(passthrough_indices)
    output_schema = StructType(
        [*input_df.schema.fields[:n_passthrough], *added_schema.fields]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in slice_batches(batches):
            columns = [
                *batch.columns[:n_passthrough],
                *transform(*batch.columns[n_passthrough:]),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return map_batches(input_df, process_partition, output_schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *added_schema.names
    )


def compute_histogram(
    df: DataFrame, get_bin_indices: Callable[..., np.ndarray], n_cells: int
) -> np.ndarray:
    """Count how often ``get_bin_indices`` returns each index below ``n_cells``, across all rows.

    ``get_bin_indices`` takes one array per column for each batch slice. Each task builds a partial
    histogram. These are shuffled and summed by band (a contiguous range of bins), so only
    ``n_cells`` totals are collected to the driver.
    """
    n_bands = -(-n_cells // _BAND_CELLS)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros((n_bands, _BAND_CELLS), np.int64)
        for batch in slice_batches(batches):
            np.add.at(histogram.reshape(-1), get_bin_indices(*batch.columns), 1)
        return _pack_bands(enumerate(histogram))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_bands(_sum_bands(batches).items())

    schema = "band long, counts binary"
    sums = map_batches(
        map_batches(df, count_partition, schema).repartition("band"),
        merge_counts,
        schema,
    )
    histogram = np.zeros((n_bands, _BAND_CELLS), np.int64)
    for band, counts in _sum_bands(sums.toArrow().to_batches()).items():
        histogram[band] = counts
    return histogram.reshape(-1)[:n_cells]


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices to bound the size of temporary arrays."""
    for batch in batches:
        n_slices = max(1, round(batch.nbytes / _SLICE_BYTES))
        n_rows = max(1, -(-batch.num_rows // n_slices))
        for start in range(0, batch.num_rows, n_rows):
            yield batch.slice(start, n_rows)


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert strings or bytes to Python objects; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def downcast_unsigned(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return counts.astype(np.min_scalar_type(counts.max()))


def unpack(packed: pa.BinaryArray, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into a flat array of ``dtype`` values and its row offsets."""
    if len(packed) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    packed = packed.cast(pa.binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack flat values and row offsets into a binary array; the inverse of ``unpack``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def _pack_bands(bands: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    nonzero_bands = {
        band: downcast_unsigned(counts).tobytes()
        for band, counts in bands
        if counts.any()
    }
    if nonzero_bands:
        yield pa.record_batch(
            {"band": list(nonzero_bands), "counts": list(nonzero_bands.values())}
        )


def _sum_bands(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums: dict[int, np.ndarray] = {}
    for batch in slice_batches(batches):
        for band, packed in zip(batch["band"].to_pylist(), as_objects(batch["counts"])):
            counts = np.frombuffer(packed, f"u{len(packed) // _BAND_CELLS}")
            sums[band] = sums.get(band, 0) + counts.astype(np.int64)
    return sums
