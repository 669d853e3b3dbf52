from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.jobs import source_mix
from shelfcast.llm.mixing import apply_mix, plan_mix
from tests.llm.documents import (
    make_document,
    make_edge_case_documents,
    make_random_text,
    table,
    words_of,
)


def allocate_budget(sizes: dict, weights: dict, budget: float) -> dict:
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def assert_valid_plan(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    for source, target in allocate_budget(sizes, weights, sum(sizes.values())).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        copy_counts = {row.copies for row in source_rows if row.size}
        assert not copy_counts or max(copy_counts) <= min(3, min(copy_counts) + 1)


def test_caps_targets_at_three_epochs_and_redistributes_excess(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_counts = {
        "B": 2,
        "a": 200,
        "b": 30,
        "c": 21,
        "～": 9,
        "\U0001f600": 40,
        None: 12,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        make_document(i, make_random_text(i, 5 + i % 23), source=source)
        for i, source in enumerate(sources)
    ]
    docs = table(spark, [*rows, make_document(-1, "", source="empty")])
    plan = plan_mix(docs, (5, 2, 1)).collect()
    assert_valid_plan(plan)
    assert {row.copies for row in plan} == {0, 1, 2, 3}
    assert set(plan_mix(docs.coalesce(1), (5, 2, 1)).collect()) == set(plan)


def test_sampling_is_weighted_by_quality(spark):
    rows = [make_document(i, make_random_text(i, 10)) for i in range(2000)] + [
        make_document(-1, "x", source="other")
    ]
    quality = F.when(F.col("doc_id") % 2 == 0, 9.0).when(F.col("doc_id") > 100, 1.0)
    plan = plan_mix(table(spark, rows), {"web": 1}, budget=2000, quality=quality)
    sampled_ids = [row.doc_id for row in plan.filter("copies > 0").collect()]
    assert len(sampled_ids) == 200
    assert 0.82 < sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 200 < 0.97
    assert not any(doc_id % 2 and doc_id < 100 for doc_id in sampled_ids)


def test_edge_case_rows_are_deduplicated_and_replicated_per_plan(spark):
    docs = table(spark, make_edge_case_documents())
    plan = plan_mix(docs, (5, 2, 1))
    rows = plan.collect()
    assert_valid_plan(rows)
    assert len(rows) == len(make_edge_case_documents()) - 1
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.size) for row in rows for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(words_of(row.text))) for row in mixed.collect())
        == expected
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(table(spark, []), (5, 2, 1)).collect() == []


def test_source_mix_job_meets_each_target(spark, small_dir, corpus):
    rows = source_mix(spark, small_dir).collect()
    word_counts = {doc["doc_id"]: len(words_of(doc["text"])) for doc in corpus}
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_valid_plan(rows)
