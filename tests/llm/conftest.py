import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_corpus(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    """Return a multi-file edge-case corpus with null columns that collide with the operators' internal column names."""
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    with_clashing_columns(
        create_documents_df(spark, edge_case_documents())
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return create_documents_df(spark, [])
