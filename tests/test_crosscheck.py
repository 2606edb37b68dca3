"""Check that every job with a reference SQL query returns exactly the same result as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.compare import row_multiset, connect, get_physical_plan
from tillhouse.crosscheck import has_sql, sql_for
from tillhouse.jobs import JOBS

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


@pytest.fixture(scope="module")
def runs(request, spark, source):
    """Run the selected jobs concurrently, since a single job on a small input leaves most cores idle.

    A job fails if the plan for its result, or for any table or checkpoint it writes, contains a Cartesian product,
    nested loop join or scalar Python UDF.
    """
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def check_plan(df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
        )
        return df

    def write_with_plan_check(writer, path):
        check_plan(writer._df)
        original_write(writer, path)

    def run_job(name):
        result_df = check_plan(JOBS[name](spark, source))
        return result_df, result_df.collect()

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        monkeypatch.setattr(
            dataframe_cls, "checkpoint", lambda df: original_checkpoint(check_plan(df))
        )
        return {
            name: pool.submit(run_job, name) for name in JOBS if name in selected_jobs
        }


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if has_sql(job)])
def test_job_matches_reference_sql(runs, source, name):
    result_df, rows = runs[name].result()
    expected = connect(source).execute(sql_for(JOBS[name]))

    expected_dtypes = [
        (column, str(dtype).lower()) for column, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == [
        (column, _SPARK_TYPES.get(dtype, dtype)) for column, dtype in expected_dtypes
    ]
    assert row_multiset(rows) == row_multiset(expected.fetchall())
