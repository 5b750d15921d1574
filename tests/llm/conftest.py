import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def sample_documents(spark: SparkSession, sample_archive: str) -> DataFrame:
    return spark.read.parquet(f"{sample_archive}/documents.parquet")
