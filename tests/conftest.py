"""Shared pytest fixtures: a local SparkSession and the test datasets."""

import os

import pytest

from playtide.jobs.build import build_warehouse
from playtide.plans.warehouse import load_warehouse_at_collection_end
from playtide.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny_store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def tiny_build(spark, tiny_data, tiny_store):
    return build_warehouse(
        load_warehouse_at_collection_end(spark, tiny_data), tiny_store, run_id="first"
    )
