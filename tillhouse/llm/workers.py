"""Run vectorised Python functions over a text column in chunks of bounded byte size."""

import ctypes
import io
import sys
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.sources.files import create_file
from tillhouse.sources.scratch import new_output_folder

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 6 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
READ_AHEAD_BYTES = 128 << 20

_contexts_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by Python workers, whether or not it is installed on their machines."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_output_folder(spark, package_dir.name)}.zip"
    create_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _configure_text_workers(spark: SparkSession) -> None:
    """Ship the library to the workers, and cap the Arrow batch size unless the session already sets a limit.

    Every task holds several copies of its batch off-heap, and Spark's default allows batches of up to 64 MB.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(column, F.lit(""))


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same name.

    The struct is computed once per row, however many of its fields are then filtered or selected.
    """
    names = df.select(struct_column).schema[0].dataType.names
    return df.select(*columns_except(df, names), F.inline(F.array(struct_column)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into row slices of about ``chunk_bytes`` of text each. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def read_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefetch batches from the worker's socket and yield them unchanged.

    A worker that writes megabytes while unread input fills the socket buffer can deadlock the connection.
    """
    pending, buffered_bytes = deque(), 0
    for batch in batches:
        pending.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > READ_AHEAD_BYTES:
            buffered_bytes -= pending[0].nbytes
            yield pending.popleft()
    while pending:
        yield pending.popleft()


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Spark reuses Python workers across tasks, and their allocators retain freed memory. Arrow and NumPy cannot reuse
    each other's freed memory, so over several stages a worker would grow to the sum of their peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def annotate(
    docs: DataFrame,
    func: Callable[..., Sequence],
    output_schema: str,
    *extra_inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` derives from ``text``, without a shuffle.

    ``func`` receives a chunk of texts and of each extra input as Arrow arrays. It returns one array or list per
    field of ``output_schema``. Each input row produces one output row, and null texts are treated as empty. Input
    columns pass through unless an output column has the same name.
    """
    _configure_text_workers(docs.sparkSession)
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def annotate_batch(*inputs: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(fields))]
        for chunk_slice in iter_chunk_slices(inputs[0], chunk_bytes):
            columns = func(*(column[chunk_slice] for column in inputs))
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(parts)

    return with_struct_fields(docs, annotate_batch(text_or_empty(), *extra_inputs))


def map_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to any number of rows with ``output_schema``. The ``text`` column must not be null."""
    _configure_text_workers(docs.sparkSession)
    schema = pa.schema(to_arrow_type(StructType.fromDDL(output_schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in read_ahead(batches):
            for chunk_slice in iter_chunk_slices(batch["text"], chunk_bytes):
                yield pa.record_batch(list(func(batch[chunk_slice])), schema=schema)
        release_memory()

    return docs.mapInArrow(map_batches, output_schema)
