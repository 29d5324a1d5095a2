from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from playtrail.llm.queries import ship_package_to_workers


@pytest.fixture(scope="session")
def spark(spark: SparkSession) -> SparkSession:
    ship_package_to_workers(spark)
    return spark


@pytest.fixture
def documents(spark: SparkSession, sample_folder: str) -> DataFrame:
    return spark.read.parquet(f"{sample_folder}/documents.parquet")
