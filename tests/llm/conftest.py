import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(small_dir) -> list[dict]:
    return pq.read_table(f"{small_dir}/documents.parquet").to_pylist()


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", "3")
