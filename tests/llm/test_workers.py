import os
import sys
from pathlib import Path

import numpy as np
import pytest

from tillhouse.llm import workers

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_texts(spark):
    """Yield 24 MB of synthetic text in one partition, with the session's Arrow batch byte limit unset."""
    spark.conf.unset(BATCH_SETTING)
    yield spark.range(0, 2_400, 1, 1).selectExpr(
        "rpad(string(id), 10000, ' word') AS text"
    )
    spark.conf.unset(BATCH_SETTING)


def test_arrow_batch_size_is_bounded_for_long_texts(long_texts):
    annotated_df = workers.annotate(
        long_texts,
        lambda texts: [[texts.buffers()[2].size] * len(texts)],
        "held bigint",
    )
    mapped_df = workers.map_chunks(
        long_texts,
        lambda batch: [[batch["text"].buffers()[2].size] * len(batch)],
        "held bigint",
    )
    for result_df in (annotated_df, mapped_df):
        row_count, max_buffer_bytes = result_df.selectExpr(
            "count(*)", "max(held)"
        ).first()
        assert row_count == 2_400
        assert max_buffer_bytes < 10_000_000


def test_session_batch_limit_is_not_overridden(spark, long_texts):
    spark.conf.set(BATCH_SETTING, "20m")
    workers.annotate(long_texts, lambda texts: [texts], "copy string")
    assert spark.conf.get(BATCH_SETTING) == "20m"


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the resident size from /proc"
)
def test_release_memory_reduces_rss_of_fragmented_heap():
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    arrays = [np.ones(8_000) for _ in range(2_000)]
    del arrays[::2]
    rss_before = get_rss_bytes()
    workers.release_memory()
    assert rss_before - get_rss_bytes() > 30_000_000
