from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm import bpe
from shelfcast.llm.jobs import read_vocabulary
from tests.llm.documents import (
    make_document,
    make_edge_case_documents,
    make_random_text,
    table,
    words_of,
)

DOCUMENT_STAGES = corpus_pipeline.STAGES[:-1]


def test_pipeline_chains_stages_and_skips_completed_ones(
    spark, tmp_path, monkeypatch, capsys
):
    long_text = make_random_text(20, 3000)
    rows = [
        make_document(i, make_random_text(100 + i, 200), source="big")
        for i in range(30)
    ]
    rows += [
        # The email address is synthetic test data.
        make_document(
            30, f"{make_random_text(30, 80)} jane [at] example [dot] org", source="a"
        ),
        make_document(31, long_text, source="big"),
        make_document(32, f"{long_text} more", source="a"),
        make_document(33, "too short", source="a"),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")
    filtered, deduplicated, masked, mixed = (
        spark.read.parquet(f"{tmp_path}/run/{name}").orderBy("doc_id").collect()
        for name, _ in DOCUMENT_STAGES
    )
    assert [row.doc_id for row in filtered] == list(range(33))
    assert deduplicated == filtered[:32]
    assert masked[:30] + masked[31:] == deduplicated[:30] + deduplicated[31:]
    assert masked[30].text == f"{make_random_text(30, 80)} <EMAIL>"
    assert masked[30].n_chars == len(masked[30].text)
    assert set(mixed) <= set(masked) and mixed.count(masked[30]) == 3
    word_counts = [
        sum(len(words_of(row.text)) for row in stage_rows)
        for stage_rows in (masked, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=1500)
    decoded = tokens.select("doc_id", bpe.decode("token_ids", read_vocabulary(spark)))
    assert sorted(decoded.collect()) == [
        (row.doc_id, row.text.encode()) for row in mixed
    ]

    def fail_if_called(*_):
        pytest.fail("a finished stage ran again")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, fail_if_called) for name, _ in corpus_pipeline.STAGES],
    )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run").count() == len(
        mixed
    )
    corpus_pipeline.main(["--data", str(tmp_path), "--output", f"{tmp_path}/run"])
    printed_counts = [int(count) for count in capsys.readouterr().out.split()[1::2]]
    assert printed_counts == [33, 32, 32, len(mixed), len(mixed)]

    spark.sql("SELECT 0L AS doc_id, 1 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    with pytest.raises(ValueError, match="holds a run of"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/run")


@pytest.mark.parametrize(("name", "stage"), DOCUMENT_STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    result = stage(spark, table(spark, make_edge_case_documents()), str(tmp_path))
    assert result.dtypes == table(spark, [], clashing=False).dtypes
    rows = result.collect()
    assert rows and all(row.asDict() in make_edge_case_documents() for row in set(rows))
    assert stage(spark, table(spark, []), str(tmp_path)).collect() == []


def test_tokenize_preserves_all_rows(spark):
    actual = corpus_pipeline.tokenize(
        spark, table(spark, make_edge_case_documents()), ""
    ).collect()
    expected = Counter(
        (row["doc_id"], bool(row["text"])) for row in make_edge_case_documents()
    )
    assert Counter((row.doc_id, row.n_tokens > 0) for row in actual) == expected
    assert corpus_pipeline.tokenize(spark, table(spark, []), "").collect() == []
