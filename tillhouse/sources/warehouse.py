"""Versioned Parquet storage with atomic multi-table commits.

Overwriting Parquet in place deletes the old table before the new one is complete. Instead, every write
goes to a new directory, and a commit is a small manifest that lists the directories of each table::

    <folder>/data/<table>-<unique>/part-*.parquet
    <folder>/versions/0000000001.json

A job that stops before committing leaves the tables unchanged, and earlier versions stay readable.
"""

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import with_profit_margin
from tillhouse.operators.joins import skew_join
from tillhouse.operators.key_sets import KeySet
from tillhouse.parallel import map_in_parallel
from tillhouse.schema import LINES, TABLES
from tillhouse.sources import files
from tillhouse.sources.inputs import has_table_copies, no_rows, read_table_copy
from tillhouse.sources.scratch import new_output_folder

log = logging.getLogger(__name__)

# Commit metadata key for the version at which the warehouse was last rebuilt.
FRESH_START = "fresh_start"
# Patch column that is true when a key's rows should be deleted instead of upserted.
TOMBSTONE_COLUMN = "_removed"
_PATCH_NO = "_patch_no"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Part:
    """A reference to rows already written to the warehouse folder. ``path`` is None if there were no rows."""

    path: str | None
    ddl: str


Changes = Mapping[str, DataFrame | Part]


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the warehouse after this one opened it."""


class Warehouse(Mapping[str, DataFrame]):
    """A warehouse snapshot plus staged changes, as a mapping from table name to DataFrame.

    A new warehouse is initialized from the file copies in ``source``, or is empty without one. It
    references those files rather than duplicating them, so only changes are written. Besides the
    twelve declared tables it stores any others that jobs commit, such as quarantine tables and reports.
    As long as it contains only such auxiliary tables, a later job may still supply the source.

    ``folder`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        source: str | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_output_folder(spark, "warehouse")
        if version is None:
            version = (
                files.count_glob_matches(spark, f"{folder}/versions/*.json")
                if folder
                else 0
            )
        self.version = version
        manifest = {"source": None, "tables": {}, "marks": {}}
        if version:
            manifest = json.loads(files.read_text(spark, self._version_file(version)))
        self._source: str | None = manifest["source"]
        is_initialized = (
            self._source
            or FRESH_START in manifest["marks"]
            or TABLES.keys() & manifest["tables"]
        )
        if source and not is_initialized and has_table_copies(spark, source):
            self._source = files.qualify_path(spark, source)
        self._tables: dict[str, dict] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]
        self._patched_keys: dict[tuple[str, ...], KeySet] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES | self._tables)

    def __len__(self) -> int:
        return len(TABLES | self._tables)

    def __contains__(self, name: object) -> bool:
        return name in TABLES or name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        ddl = TABLES[name].ddl if name in TABLES else self._tables[name]["ddl"]
        table_df = None
        for kind, layers in groupby(self.layers(name), key=lambda layer: layer[0]):
            paths = [path for _, path in layers]
            if kind == "patch":
                table_df = self._patched(table_df, ddl, paths)
            else:
                df = (
                    read_table_copy(self.spark, self._source, name)
                    if kind == "source"
                    else self._read(ddl, *paths)
                )
                table_df = df if table_df is None else table_df.unionByName(df)
        return no_rows(self.spark, ddl) if table_df is None else table_df

    def latest(self) -> "Warehouse":
        """Open the latest committed version, excluding staged changes."""
        return Warehouse(self.spark, self.folder, self._source)

    def at_version(self, version: int) -> "Warehouse":
        """Open the warehouse as of ``version``. Version 0 is the initial state."""
        return Warehouse(self.spark, self.folder, self._source, version)

    def extended(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the named table, or return ``df`` if the table does not exist yet."""
        return df.unionByName(self[name]) if name in self else df

    def layers(self, name: str) -> list[tuple[str, str | None]]:
        """Return a table's layers, oldest first, as ``(kind, path)`` where kind is source, rows or patch."""
        if name in self._tables:
            return [tuple(layer) for layer in self._tables[name]["layers"]]
        return [("source", None)] if self._source and name in TABLES else []

    def stage(
        self,
        *,
        replace: Changes | None = None,
        append: Changes | None = None,
        patch: Tables | None = None,
    ) -> dict[str, DataFrame]:
        """Write changes that are visible to this instance immediately and to other readers after the next commit.

        ``patch`` upserts on the first column, replacing all stored rows with a matching key while
        writing only the patch rows. The profit margin is recomputed for order lines. Returns the
        written rows by table, including any extra columns that the table itself does not expose.
        """
        changes = [
            (mode, name, data)
            for mode, tables in (
                ("replace", replace),
                ("append", append),
                ("patch", patch),
            )
            for name, data in (tables or {}).items()
        ]
        written = map_in_parallel(
            self.spark, lambda change: self._write_change(*change), changes
        )
        self._tables.update(
            {
                name: {"ddl": part.ddl, "layers": layers}
                for name, part, layers in written
            }
        )
        return {name: self.read_part(part) for name, part, _ in written}

    def commit(
        self, *, marks: Mapping[str, Any] | None = None, **changes
    ) -> dict[str, DataFrame]:
        """Stage any additional ``changes`` and commit everything staged as the next version.

        ``marks`` is commit metadata for tracking progress. It is committed atomically with the data,
        so a restarted job can tell exactly what has been processed.
        """
        previous_tables = dict(self._tables)
        written = self.stage(**changes)
        manifest = {
            "source": self._source,
            "tables": self._tables,
            "marks": {**self.marks, **(marks or {})},
        }
        try:
            files.create_file(
                self.spark,
                self._version_file(self.version + 1),
                json.dumps(manifest).encode(),
            )
        except FileExistsError as error:
            self._tables = previous_tables
            raise ConcurrentCommitError(
                f"{self.folder} has changed; run the job again"
            ) from error
        self.version, self.marks = self.version + 1, manifest["marks"]
        log.info("Published version %d of %s", self.version, self.folder)
        return written

    def start_over(self, keep: Iterable[str] = ()) -> "Warehouse":
        """Stage a reset that clears job progress and all tables except those in ``keep``. Returns ``self``."""
        self._tables = {
            name: self._tables[name] for name in keep if name in self._tables
        }
        self._source, self.marks = None, {FRESH_START: self.version + 1}
        return self

    def clear(self, names: Iterable[str]) -> None:
        """Stage a truncation of the given declared tables. No files are deleted."""
        self._tables |= {
            name: {"ddl": TABLES[name].ddl, "layers": []} for name in names
        }

    def split(
        self, df: DataFrame, partition_expr: Column, partition_values: Iterable
    ) -> dict[Any, Part]:
        """Write ``df`` in one pass, partitioned by ``partition_expr``. Returns one part per value, ready to stage."""
        path = f"data/split-{uuid4().hex}"
        routed_df = df.withColumn("route", partition_expr)
        routed_df.write.partitionBy("route").parquet(f"{self.folder}/{path}")
        ddl = df.schema.toNullable().toDDL()
        partition_paths = {value: f"{path}/route={value}" for value in partition_values}
        return {
            value: Part(
                path if files.exists(self.spark, f"{self.folder}/{path}") else None, ddl
            )
            for value, path in partition_paths.items()
        }

    def read_part(self, part: Part) -> DataFrame:
        return (
            self._read(part.ddl, part.path)
            if part.path
            else no_rows(self.spark, part.ddl)
        )

    def _write_change(
        self, mode: str, name: str, data: DataFrame | Part
    ) -> tuple[str, Part, list]:
        """Write one change. Returns the table name, the written part and the table's updated layers."""
        layers = [] if mode == "replace" else self.layers(name)
        if isinstance(data, DataFrame) and name == LINES.name:
            data = with_profit_margin(data)
        if isinstance(data, Part):
            part = data
        elif mode == "patch":
            patch_part = self._write(
                name, data.withColumn(_PATCH_NO, F.lit(len(layers)))
            )
            part = Part(
                patch_part.path, data.drop(TOMBSTONE_COLUMN).schema.toNullable().toDDL()
            )
        else:
            part = self._write(name, data)
        if part.path:
            layers.append(("patch" if mode == "patch" else "rows", part.path))
        return name, part, layers

    def _patched(
        self, base_df: DataFrame | None, ddl: str, paths: list[str]
    ) -> DataFrame:
        """Merge consecutive patches into ``base_df`` on read, using a single key lookup for all of them."""
        patches_df = self._read(
            f"{ddl}, {_PATCH_NO} int, {TOMBSTONE_COLUMN} boolean", *paths
        ).fillna({_PATCH_NO: 0})
        key, latest_df = patches_df.columns[0], patches_df
        if len(paths) > 1:
            max_patch_df = patches_df.groupBy(key).agg(
                F.max(_PATCH_NO).alias(_PATCH_NO)
            )
            latest_df = skew_join(
                patches_df, max_patch_df, [key, _PATCH_NO], "left_semi"
            )
        upserts_df = latest_df.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(
            _PATCH_NO, TOMBSTONE_COLUMN
        )
        if base_df is None:
            return upserts_df
        if (cache_key := tuple(paths)) not in self._patched_keys:
            self._patched_keys[cache_key] = KeySet(patches_df, [key])
        return self._patched_keys[cache_key].missing(base_df).unionByName(upserts_df)

    def _write(self, name: str, df: DataFrame) -> Part:
        if name in TABLES and (
            missing_columns := TABLES[name].types.items() - set(df.dtypes)
        ):
            raise ValueError(
                f"rows for {name} lack the columns {sorted(missing_columns)}"
            )
        path = f"data/{name}-{uuid4().hex}"
        df.write.parquet(f"{self.folder}/{path}")
        return Part(path, df.schema.toNullable().toDDL())

    def _read(self, ddl: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010d}.json"


def read_tables(spark: SparkSession, folder: str) -> Warehouse:
    """Read the tables from a folder that holds either a warehouse or file copies of its tables."""
    return Warehouse(spark, folder, source=folder)
