import random
from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from shelfcast.llm.jobs import quality_rule_ablations, quality_verdicts
from shelfcast.llm.quality_rules import (
    CURRENT_POLICY,
    POLICIES,
    RULES,
    QualityPolicy,
    apply_policy,
    compute_rule_ablations,
    evaluate_rules,
)
from tests.llm.documents import (
    make_documents,
    make_edge_case_documents,
    make_random_text,
    table,
    words_of,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = make_random_text(0, 100)

# Each text is constructed to fail exactly one rule.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": make_random_text(0, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "## "),
    "few_lettered_words": CLEAN_TEXT
    + "".join(f" {number}" for number in range(100, 160)),
    "repeated_lines": CLEAN_TEXT + "\nmenu" * 3,
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "shouting": CLEAN_TEXT.upper(),
    "broken_encoding": CLEAN_TEXT.replace("é", "\ufffd"),
    "abusive": f"{make_random_text(0, 1000)} Stupid, worthless idiot!",
    "too_many_words": make_random_text(0, 100_001),
    "dense_abuse": f"{CLEAN_TEXT} Stupid idiot!",
}


def reference_base_metrics(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a", "é\U0001f600", "#", " ", " ", "\n", "\r\n", "\u00a0", "a b\n"]
    texts = ["".join(rng.choices(parts, k=i % 60)) for i in range(600)]
    rows = make_edge_case_documents() + make_documents(texts)
    actual = (
        evaluate_rules(table(spark, rows)).select("doc_id", *BASE_METRICS).collect()
    )
    assert Counter(actual) == Counter(
        (r["doc_id"], *reference_base_metrics(r["text"])) for r in rows
    )


def test_rules_set_distinct_bits_and_policies_enforce_only_their_rules(spark):
    docs_df = table(
        spark, make_documents([*map(FAILING_TEXTS_BY_RULE.get, RULES), CLEAN_TEXT])
    )
    results_df = evaluate_rules(docs_df).orderBy("doc_id")
    rule_masks = [1 << bit for bit in range(len(RULES))]
    assert [row.failed_rules for row in results_df.collect()] == [*rule_masks, 0]
    for policy in POLICIES:
        verdicts = (
            apply_policy(results_df, policy).select("kept", "policy_version").collect()
        )
        assert verdicts == [
            (rule not in policy.rules, policy.version) for rule in (*RULES, None)
        ]


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_blue"):
        QualityPolicy(3, ["too_blue"]).mask


def test_filtering_on_kept_evaluates_udf_once(spark):
    filtered_df = apply_policy(
        evaluate_rules(table(spark, make_documents([CLEAN_TEXT])))
    ).filter("kept")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_handles_null_text_empty_text_and_empty_table(spark):
    verdicts_df = apply_policy(evaluate_rules(table(spark, make_documents([None, ""]))))
    assert verdicts_df.select("failed_rules", "kept").collect() == [(1, False)] * 2
    assert compute_rule_ablations(evaluate_rules(table(spark, []))).collect() == []


def test_quality_jobs_match_reference(spark, small_dir, corpus):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, small_dir).collect()
    }
    for doc in corpus:
        row, expected = rows_by_id[doc["doc_id"]], reference_base_metrics(doc["text"])
        assert tuple(row[name] for name in BASE_METRICS) == expected
        assert row.base_failed == (expected[0] < 50 or 2 * expected[4] > expected[0])
        assert not (row.base_failed and row.kept)

    failures = [
        {rule for bit, rule in enumerate(RULES) if row.failed_rules >> bit & 1}
        for row in rows_by_id.values()
    ]
    enforced = set(CURRENT_POLICY.rules)
    ablations = quality_rule_ablations(spark, small_dir).collect()
    assert {row.rule for row in ablations} == RULES.keys()
    for row in ablations:
        assert row.failed == sum(row.rule in failed for failed in failures)
        assert row.kept_without == sum(
            not failed & (enforced - {row.rule}) for failed in failures
        )
        assert row.kept_with == sum(
            not failed & (enforced | {row.rule}) for failed in failures
        )


def test_keeps_clean_documents_and_drops_low_quality_or_toxic_ones(spark, medium_dir):
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, medium_dir).collect()
    }
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    good_rows = [
        rows_by_id[row["doc_id"]]
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    bad_rows = [
        rows_by_id[row["doc_id"]]
        for row in labels
        if row["toxic"] or not row["quality"]
    ]
    assert fmean(row.kept for row in good_rows if not row.base_failed) >= 0.97
    assert fmean(row.kept for row in bad_rows) <= 0.15
