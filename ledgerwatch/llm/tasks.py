"""Helpers for running NumPy code in Spark tasks on small slices, keeping memory usage bounded."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerwatch.llm.arrays import Ragged, group_runs, slice_by_budget
from ledgerwatch.operators.frames import with_columns_evaluated_once
from ledgerwatch.session import get_shuffle_partitions

MEGABYTE = 1 << 20
PACKED_SHARD_SCHEMA = "shard long, parcel binary"

_ROW_COST = 512
_SHARD_ENTRIES = 1_000_000
_SHARDS_PER_PARTITION = 4


def utf8(text_col: str = "text") -> Column:
    """Cast the column to UTF-8 bytes so that tasks can read it without decoding."""
    return F.col(text_col).cast("string").cast("binary").alias(text_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def slices(values: pa.Array, budget: int = MEGABYTE) -> Iterator[slice]:
    """Yield slices of about ``budget`` bytes or elements each, without splitting a text or list."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_budget(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_COST, budget
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], budget: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split the batches into slices with about ``budget`` bytes of ``text`` each."""
    return (
        batch[chunk]
        for batch in _iter_releasing_memory(batches)
        for chunk in slices(batch["text"], budget)
    )


def apply_arrow_udf(
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    budget: int = MEGABYTE,
) -> Column:
    """Return a struct column of ``schema``. ``compute`` maps a slice of ``source`` to one array per field."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_slice(values: pa.Array) -> pa.Array:
        arrays = [
            pa.array(result, field.type)
            for result, field in zip(compute(values), arrow_type)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    @F.arrow_udf(struct_type)
    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_slice(values[chunk])
            for values in _iter_releasing_memory(batches)
            for chunk in slices(values, budget)
        )

    return compute_in_slices(source)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "result")
    df = with_columns_evaluated_once(df, **{temp_col: struct})
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def shard_count(spark: SparkSession, num_entries: int) -> int:
    """Return the number of shards needed for each to fit in a task's memory and for an even task load."""
    return max(
        -(-num_entries // _SHARD_ENTRIES),
        _SHARDS_PER_PARTITION * get_shuffle_partitions(spark),
    )


def pack_by_shard(entries: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Pack fixed-size ``entries`` into one `PACKED_SHARD_SCHEMA` row per shard, keeping their order in each.

    Corpus statistics have roughly one entry per word in the corpus. Shuffling one row per entry would
    cost several times the payload size.
    """
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    groups = group_runs(shard_ids[order])
    payloads = pack_entries(groups.holding(entries.take(order)))
    return pa.record_batch(
        {"shard": groups.values[groups.offsets[:-1]], "parcel": payloads}
    )


def pack_entries(entries: Ragged) -> pa.Array:
    """Serialise each row in byte-stream-split layout: byte 0 of every entry, then byte 1, and so on.

    In this layout the high bytes of small numbers form runs, which compress well during the shuffle.
    """
    entry_size = entries.values.itemsize
    raw_bytes = entries.values.view(np.uint8)
    packed_bytes = np.empty(entries.values.nbytes, np.uint8)
    for byte_index, offsets in enumerate(_byte_offsets(entries.sizes, entry_size)):
        packed_bytes[offsets] = raw_bytes[byte_index::entry_size]
    return Ragged(packed_bytes, entries.sizes * entry_size).to_binary()


def unpack_entries(batch: pa.Table | pa.RecordBatch, dtype: np.dtype) -> Ragged:
    """Deserialise the entries of each binary payload in the ``parcel`` column of ``batch``."""
    payloads = batch["parcel"].to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    packed_bytes = np.frombuffer(b"".join(payloads), np.uint8)
    byte_streams = np.stack(
        [packed_bytes.take(offsets) for offsets in _byte_offsets(sizes, dtype.itemsize)]
    )
    return Ragged(byte_streams.T.ravel().view(dtype), sizes)


def _byte_offsets(sizes: np.ndarray, entry_size: int) -> Iterator[np.ndarray]:
    """For each byte position, yield its offset for every entry in packed payloads of ``sizes`` entries."""
    offsets = Ragged.ranges((np.cumsum(sizes) - sizes) * entry_size, sizes).values
    strides = np.repeat(sizes, sizes)
    for _ in range(entry_size):
        yield offsets
        offsets += strides


def _iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield each batch, then release unused memory that Arrow would keep for the worker's lifetime."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
