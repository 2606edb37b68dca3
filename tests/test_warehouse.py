"""Tests for warehouse commits, versioning and scratch storage."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import row_multiset
from tillhouse.plans.changes import warehouse_changes
from tillhouse.plans.create import create_warehouse
from tillhouse.plans.maintenance import compact_warehouse
from tillhouse.schema import TABLES
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.scratch import materialize, scratch_scope, shared_folder
from tillhouse.sources.warehouse import (
    TOMBSTONE_COLUMN,
    ConcurrentCommitError,
    Warehouse,
)


def make_regions(spark, *rows):
    return literal_rows(spark, rows, TABLES["region"].ddl)


def local_files(df):
    return sorted(Path(urlparse(file).path) for file in df.inputFiles())


def test_staged_changes_are_visible_to_other_readers_only_after_commit(
    spark, make_source, target
):
    source = make_source()
    warehouse = Warehouse(spark, target, source)
    warehouse.stage(append={"region": make_regions(spark, (3, "East"))})
    assert (warehouse["region"].count(), warehouse.latest()["region"].count()) == (3, 2)
    warehouse.commit(marks={"done": [1]})
    reopened = Warehouse(spark, target)
    assert (reopened["region"].count(), reopened.marks) == (3, {"done": [1]})
    assert reopened.at_version(0)["region"].count() == 2


def test_failed_write_commits_no_tables(spark, make_source, target):
    warehouse = Warehouse(spark, target, make_source())
    failing_df = warehouse["country"].withColumn(
        "country_name", F.raise_error(F.lit("disk full")).cast("string")
    )
    with pytest.raises(PySparkException):
        warehouse.commit(replace={"region": make_regions(spark), "country": failing_df})
    assert (warehouse.latest().version, warehouse["region"].count()) == (0, 2)


def test_second_concurrent_commit_is_rejected(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.commit(append={"region": make_regions(spark, (1, "First"))})
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit(append={"region": make_regions(spark, (1, "Second"))})
    assert Warehouse(spark, target)["region"].collect() == [(1, "First")]


def test_latest_patch_per_key_upserts_or_deletes_rows(
    spark, make_source, target, written_rows
):
    warehouse = Warehouse(spark, target, make_source())
    warehouse.commit(patch={"region": make_regions(spark, (1, "Arctic"), (3, "East"))})
    warehouse.commit(patch={"region": make_regions(spark, (3, "Orient"))})
    assert row_multiset(warehouse["region"]) == row_multiset(
        [(1, "Arctic"), (2, "South"), (3, "Orient")]
    )
    assert row_multiset(
        warehouse_changes(spark, target).select("row_key", "change")
    ) == row_multiset([("3", "lost"), ("3", "gained")])
    warehouse.commit(
        patch={
            "region": make_regions(spark, (1, None), (2, None)).withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            )
        }
    )
    assert warehouse["region"].collect() == [(3, "Orient")]
    assert [row_count for _, row_count in written_rows] == [2, 1, 2]


def test_profit_margin_is_recomputed_on_write(spark, make_source, target):
    warehouse = Warehouse(spark, target, make_source())
    warehouse.commit(
        replace={
            "order_product": warehouse["order_product"].withColumn(
                "profit", F.col("sales")
            )
        }
    )
    assert row_multiset(
        warehouse["order_product"].select("profit_margin")
    ) == row_multiset([(Decimal(100),)] * 3)


def test_commit_rejects_schema_mismatch(spark, target):
    with pytest.raises(ValueError, match="region_id"):
        Warehouse(spark, target).commit(
            append={"region": literal_rows(spark, [("North",)], "region_name string")}
        )


def test_created_warehouse_is_self_contained_and_overwritten_on_rerun(
    spark, make_source, target
):
    source = make_source()
    create_warehouse(spark, source, target)
    create_warehouse(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert warehouse["order_product"].count() == 3
    assert all(
        Path(target) in file.parents
        for name in TABLES
        for file in local_files(warehouse[name])
    )


def test_compaction_preserves_and_sorts_rows(spark, source, target):
    source_warehouse = Warehouse(spark, source=source)
    row_counts = {
        row.table_name: row.row_count
        for row in compact_warehouse(spark, source, target).collect()
    }
    compacted_warehouse = Warehouse(spark, target)
    for name in TABLES:
        rows = row_multiset(compacted_warehouse[name])
        assert (rows, rows.total()) == (
            row_multiset(source_warehouse[name]),
            row_counts[name],
        )
    columns = [
        pq.read_table(file)["customer_id"]
        for file in local_files(compacted_warehouse["order"])
    ]
    keys = [key for column in columns for key in column.drop_null().to_pylist()]
    assert keys == sorted(keys)


def test_scratch_scope_drops_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = local_files(materialize(spark.range(3)))
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    assert urlparse(shared_folder(spark)).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
