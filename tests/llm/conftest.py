import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="package")
def odd_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="package")
def no_docs(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
