"""Compare the corpus jobs that produce exact results against their reference SQL."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import jobs, sql
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.documents import SCHEMA, make_documents, make_random_text

SQL_BY_JOB = {
    jobs.repeated_bytes: sql.REPEATED_BYTES,
    jobs.repeated_passages: sql.REPEATED_PASSAGES,
    jobs.similar_embeddings: sql.SIMILAR_EMBEDDINGS,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    """Write synthetic documents and embeddings that fall on either side of each threshold."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    passage = make_random_text(1, 35)
    short_passage = make_random_text(2, 34)
    texts = [None, "", " \n", "la " * 80, "é" * 25, f"x{'é' * 26}", "y" * 49, "y" * 49]
    texts += [
        passage,
        f"{make_random_text(3, 9)}\t{passage}\n{short_passage}",
        short_passage,
        passage,
    ]
    pq.write_table(
        pa.Table.from_pylist(make_documents(texts), SCHEMA),
        data_dir / "documents.parquet",
    )

    chain = [
        [math.cos(angle), math.sin(angle)] for angle in (0.9, 0.0, 0.6, 0.3, 1.25, 0.0)
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [1.0],
        *chain,
    ]
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    columns = {"vec_id": range(len(vectors)), "embedding": embedding}
    pq.write_table(pa.table(columns), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(request, spark, job, folder):
    data_dir = request.getfixturevalue(folder)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(SQL_BY_JOB[job]).to_arrow_table()
    assert_same_rows(job(spark, data_dir), expected)
