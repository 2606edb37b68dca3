import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, table


@pytest.fixture
def odd(spark):
    return table(spark, EDGE_CASE_ROWS)


@pytest.fixture
def nothing(spark):
    return table(spark, [])
