"""Aggregate counts by key with a Spark shuffle and store them as sorted hash arrays that workers memory-map.

Tables are sharded by the hash of the full key, so frequent words do not cause skew. Counts are pre-aggregated and
shuffled in blocks, one row per table, shard and input chunk, which is much cheaper than one row per key.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.words import hash_tuples
from tillhouse.llm.workers import read_ahead

BLOCK_DDL = (
    "table string, shard int, key_width int, width int, item_size int, numbers binary"
)

_BLOCK_SCHEMA = pa.schema(
    (name, pa.int32() if dtype == "int" else pa.type_for_alias(dtype))
    for name, dtype in map(str.split, BLOCK_DDL.split(","))
)
_MAX_PENDING_ENTRIES = 2_000_000


class Counts(NamedTuple):
    """Entries of one count table. ``keys`` and ``values`` are uint64 matrices with one column per entry."""

    table: str
    keys: np.ndarray
    values: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_tuples(self.keys, self.values.shape[1])

    def summed(self) -> "Counts":
        """Sum values by key and return the entries sorted by key hash."""
        hashes = self.hashes()
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        group_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        values = np.add.reduceat(
            self.values.take(sort_order, axis=1), group_starts, axis=1
        )
        return Counts(
            self.table, self.keys.take(sort_order[group_starts], axis=1), values
        )


DeriveCountsFn = Callable[[Counts], Iterable[Counts]]


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))


@lru_cache(maxsize=4096)
def _memory_map_shard(path: str) -> list[np.ndarray]:
    """Return a shard's columns as memory-mapped views, so workers on the same host share the file's pages."""
    with pa.memory_map(path) as source:
        return [
            column.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


@dataclass(frozen=True)
class CountTables:
    """Count tables stored in a folder shared by all executors, with one file per table and non-empty shard.

    File names are prefixed with a unique ``label`` to avoid collisions between files copied from different folders.
    """

    folder: str
    shards: int
    label: str = field(default_factory=lambda: uuid4().hex[:12])
    files: frozenset[str] = frozenset()

    def _file_name(self, table: str, shard: int) -> str:
        return f"{self.label}-{table}-{shard}.arrow"

    def _shard_slices(self, sorted_hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
        shard_ids = (sorted_hashes >> np.uint64(32)) * np.uint64(
            self.shards
        ) >> np.uint64(32)
        boundaries = np.flatnonzero(
            np.diff(shard_ids.view(np.int64), prepend=-1, append=-1)
        ).tolist()
        return (
            (int(shard_ids[start]), slice(start, end))
            for start, end in pairwise(boundaries)
        )

    def blocks(self, tables: Iterable[Counts]) -> pa.RecordBatch:
        """Sum each table's entries by key and serialize them as one ``BLOCK_DDL`` row per shard."""
        rows = []
        for counts in (table.summed() for table in tables):
            numbers = _downcast(np.vstack([counts.keys, counts.values]))
            layout = len(counts.keys), len(numbers), numbers.itemsize
            for shard, shard_slice in self._shard_slices(counts.hashes()):
                # Sort the entries and group their bytes by significance so the shuffle data compresses well.
                block = numbers[:, shard_slice].take(
                    np.argsort(numbers[0, shard_slice]), axis=1
                )
                rows.append(
                    (
                        counts.table,
                        shard,
                        *layout,
                        block.view(np.uint8).reshape(block.size, -1).T.tobytes(),
                    )
                )
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_BLOCK_SCHEMA))
        )

    def store(
        self, blocks_df: DataFrame, derive_fn: DeriveCountsFn, depth: int
    ) -> "CountTables":
        """Write and register the tables in ``blocks_df``, plus ``depth`` levels derived per shard by ``derive_fn``."""
        for _ in range(1 + depth):
            blocks_df = self._merged(blocks_df, derive_fn)
        written_files = {
            self._file_name(*row)
            for row in blocks_df.select("table", "shard").collect()
        }
        return self.with_files(blocks_df.sparkSession, written_files)

    def with_files(
        self, spark: SparkSession, file_names: Collection[str]
    ) -> "CountTables":
        """Register shard files. Spark copies them to each executor unless they can be memory-mapped from a mount."""
        for file_name in () if self._mounted_at else file_names:
            spark.sparkContext.addFile(f"{self.folder}/{file_name}")
        return replace(self, files=self.files.union(file_names))

    def _merged(self, blocks_df: DataFrame, derive_fn: DeriveCountsFn) -> DataFrame:
        """Aggregate ``blocks_df`` into shard files and return the blocks derived from each shard.

        The result also has a marker row with null ``numbers`` for every file written so far. Writes are atomic and
        idempotent, so tasks are safe to retry.
        """

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in read_ahead(batches) for row in batch.to_pylist())
            for (table, shard), shard_blocks in groupby(
                rows, itemgetter("table", "shard")
            ):
                if counts := _sum_blocks(
                    block for block in shard_blocks if block["numbers"] is not None
                ):
                    self._write(counts, shard)
                    yield self.blocks(derive_fn(counts))
                yield pa.RecordBatch.from_pylist(
                    [{"table": table, "shard": shard}], _BLOCK_SCHEMA
                )

        partitioned_df = blocks_df.repartition(
            self.shards, "table", "shard"
        ).sortWithinPartitions("table", "shard")
        return partitioned_df.mapInArrow(merge_partition, BLOCK_DDL)

    @cached_property
    def _mounted_at(self) -> str | None:
        uri = urlparse(self.folder)
        return uri.path if uri.scheme == "file" else None

    def _write(self, counts: Counts, shard: int) -> None:
        columns = [counts.hashes(), *map(_downcast, counts.values)]
        batch = pa.record_batch(
            columns, names=["hash", *(f"value{i}" for i in range(len(counts.values)))]
        )
        fs, folder = (
            (LocalFileSystem(), self._mounted_at)
            if self._mounted_at
            else FileSystem.from_uri(self.folder)
        )
        path = f"{folder}/{self._file_name(counts.table, shard)}"
        temp_path = f"{path}.{uuid4().hex}.draft"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, path)

    def look_up(self, table: str, keys: np.ndarray, num_values: int = 1) -> np.ndarray:
        """Return each key's 1-based entry ID followed by its ``num_values`` values, or all zeros if it is missing."""
        codes, hashes = pd.factorize(hash_tuples(keys, keys.shape[1]), sort=True)
        result = np.zeros((1 + num_values, len(hashes)))
        for shard, shard_slice in self._shard_slices(hashes):
            if (name := self._file_name(table, shard)) in self.files:
                stored_hashes, *values = _memory_map_shard(
                    f"{self._mounted_at}/{name}"
                    if self._mounted_at
                    else SparkFiles.get(name)
                )
                indices = np.minimum(
                    np.searchsorted(stored_hashes, hashes[shard_slice]),
                    len(stored_hashes) - 1,
                )
                columns = [
                    indices * self.shards + shard + 1,
                    *(column[indices] for column in values),
                ]
                result[:, shard_slice] = np.array(columns) * (
                    stored_hashes[indices] == hashes[shard_slice]
                )
        return result.take(codes, axis=1)


def _sum_blocks(blocks: Iterable[dict]) -> Counts | None:
    """Sum blocks incrementally, so memory usage scales with a shard's distinct keys rather than its block count."""
    partial_counts, num_pending = [], 0
    for block in blocks:
        byte_planes = np.frombuffer(block["numbers"], np.uint8).reshape(
            block["item_size"], -1
        )
        numbers = (
            np.column_stack(byte_planes)
            .view(f"u{len(byte_planes)}")
            .reshape(block["width"], -1)
        )
        partial_counts.append(
            Counts(block["table"], *np.split(numbers, [block["key_width"]]))
        )
        num_pending += numbers.shape[1]
        if num_pending > _MAX_PENDING_ENTRIES:
            partial_counts = [_merge_counts(partial_counts)]
            num_pending = 0
    return _merge_counts(partial_counts) if partial_counts else None


def _merge_counts(partial_counts: list[Counts]) -> Counts:
    tables, keys, values = zip(*partial_counts)
    return Counts(
        tables[0], np.hstack(keys, dtype=np.uint64), np.hstack(values, dtype=np.uint64)
    ).summed()
