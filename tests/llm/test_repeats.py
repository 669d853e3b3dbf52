import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm.jobs import repeated_bytes, repeated_passages
from shelfcast.llm.recompression import recompress, remove_repeated_passages
from shelfcast.llm.suffix_array import remove_repeated_bytes, suffix_array
from shelfcast.llm.texts import split_words
from tests.llm.documents import (
    id_sort_key,
    make_documents,
    make_edge_case_documents,
    make_random_text,
    table,
    words_of,
)
from tests.usage import measure_resource_usage


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode()


def as_words(text: str | None) -> tuple[str, ...]:
    return tuple(words_of(text))


def compute_removal_masks(
    rows: list[dict], tokenize, window: int, keep_first: bool
) -> dict:
    """Return a per-token removal mask for each (doc_id, text) by enumerating every window."""
    tokens_by_doc = {
        (row["doc_id"], row["text"]): tokenize(row["text"]) for row in rows
    }
    occurrences = defaultdict(list)
    for key, tokens in tokens_by_doc.items():
        for start in range(len(tokens) - window + 1):
            occurrences[tokens[start : start + window]].append((key, start))
    masks = {key: [False] * len(tokens) for key, tokens in tokens_by_doc.items()}
    for matches in (matches for matches in occurrences.values() if len(matches) > 1):
        min_sort_key = min(id_sort_key(doc_id) for (doc_id, _), _ in matches)
        for key, start in matches:
            if id_sort_key(key[0]) > min_sort_key or not keep_first:
                masks[key][start : start + window] = [True] * window
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def apply_removal_mask(tokens, mask: list[bool]) -> list:
    return [token for token, is_removed in zip(tokens, mask) if not is_removed]


def assert_byte_dedup_matches_reference(
    spark, rows: list[dict], window: int, keep_first: bool, **options
) -> None:
    expected = compute_removal_masks(rows, as_bytes, window, keep_first)
    actual = remove_repeated_bytes(
        table(spark, rows), window, keep_first, **options
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (r["doc_id"], r["text"]) for r in rows
    )
    for row in actual:
        mask = expected[row.doc_id, row.text]
        assert (row.n_units, row.n_removed) == (len(mask), sum(mask))
        assert row.removed == mask_to_spans(mask)
        assert row.kept_bytes == bytes(apply_removal_mask(as_bytes(row.text), mask))


def assert_word_dedup_matches_reference(
    spark, rows: list[dict], window: int, keep_first: bool, **options
) -> None:
    expected = compute_removal_masks(rows, as_words, window, keep_first)
    actual = remove_repeated_passages(
        table(spark, rows), window, keep_first, **options
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (r["doc_id"], r["text"]) for r in rows
    )
    for row in actual:
        mask = expected[row.doc_id, row.text]
        assert (row.n_units, row.n_removed) == (len(mask), sum(mask))
        assert row.removed == mask_to_spans(mask)
        assert row.kept_text == " ".join(apply_removal_mask(as_words(row.text), mask))


def make_repetitive_documents(alphabet: list[str], count: int) -> list[dict]:
    """Generate documents mixing shared, random and periodic segments of varying length."""
    rng = random.Random(0)
    source = rng.choices(alphabet, k=1500)

    def make_segment() -> list[str]:
        start = rng.randrange(len(source))
        length = rng.randrange(90)
        pattern = source[start : start + rng.randint(1, 3)]
        candidates = source[start : start + length], rng.choices(alphabet, k=length)
        return rng.choice([*candidates, *candidates, (pattern * length)[:length]])

    return make_documents(
        "".join(token for _ in range(i % 5) for token in make_segment())
        for i in range(count)
    )


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@given(*[st.lists(st.sampled_from(["a", "bb", "c"]), max_size=40)] * 3)
def test_passage_interior_symbols_are_context_independent(prefix, passage, suffix):
    def get_interior_symbols(words: list[str], start: int) -> set[tuple]:
        levels = recompress(split_words(pa.array([" ".join(words)])), window=40)
        symbols = (
            symbol for level in levels for symbol in zip(*map(np.ndarray.tolist, level))
        )
        shifted = (
            (name, size, first - start, last - start)
            for name, size, first, last in symbols
        )
        return {
            symbol for symbol in shifted if symbol[2] >= 0 and symbol[3] < len(passage)
        }

    assert get_interior_symbols(
        prefix + passage + suffix, len(prefix)
    ) == get_interior_symbols(passage, 0)


def test_recompression_builds_symbols_spanning_many_words():
    levels = list(
        recompress(split_words(pa.array([make_random_text(0, 2000)])), window=35)
    )
    assert max(level.size.max(initial=0) for level in levels) > 100


# A small shard size turns many anchors into hot keys.
@pytest.mark.parametrize(
    ("window", "keep_first", "shard_bytes"), [(50, True, 80), (7, False, 10**6)]
)
def test_byte_dedup_matches_reference(spark, window, keep_first, shard_bytes):
    assert_byte_dedup_matches_reference(
        spark,
        make_repetitive_documents([*"abcd é\x00"], 120),
        window,
        keep_first,
        shard_bytes=shard_bytes,
    )


@pytest.mark.parametrize(
    ("window", "keep_first", "shard_bytes"), [(35, False, 110), (6, True, 10**6)]
)
def test_word_dedup_matches_reference(spark, window, keep_first, shard_bytes):
    rows = make_repetitive_documents(
        ["a ", "a\n\t", "A ", "bé ", "unusually-long "], 120
    )
    assert_word_dedup_matches_reference(
        spark, rows, window, keep_first, shard_bytes=shard_bytes
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_dedup_handles_edge_case_and_empty_tables(spark, rows):
    assert_byte_dedup_matches_reference(spark, rows, 50, keep_first=True)
    assert_word_dedup_matches_reference(spark, rows, 35, keep_first=False)


def test_repeated_bytes_job_matches_reference(spark, small_dir, corpus):
    expected = set()
    for (doc_id, text), mask in compute_removal_masks(
        corpus, as_bytes, 50, keep_first=True
    ).items():
        digest = hashlib.sha256(
            bytes(apply_removal_mask(as_bytes(text), mask))
        ).hexdigest()
        expected.add((doc_id, len(mask), sum(mask), len(mask_to_spans(mask)), digest))
    assert set(repeated_bytes(spark, small_dir).collect()) == expected


def test_repeated_passages_job_matches_reference(spark, small_dir, corpus):
    expected = set()
    for (doc_id, text), mask in compute_removal_masks(
        corpus, as_words, 35, keep_first=False
    ).items():
        digest = hashlib.sha256(
            " ".join(apply_removal_mask(as_words(text), mask)).encode()
        ).hexdigest()
        expected.add((doc_id, len(mask), sum(mask), digest))
    assert set(repeated_passages(spark, small_dir).collect()) == expected


def test_shuffled_rows_scale_with_document_count_not_repeat_count(spark):
    # Synthetic documents built from random sentences, each of which recurs in a few others.
    rng = random.Random(0)
    sentences = [rng.randbytes(60).hex() for _ in range(2000)]
    docs_df = table(
        spark, make_documents("".join(rng.choices(sentences, k=60)) for _ in range(100))
    )
    usage = measure_resource_usage(
        spark, lambda: remove_repeated_bytes(docs_df).collect()
    )
    assert (
        usage.shuffled_rows < 20 * 100 + 10 * spark.sparkContext.defaultParallelism**2
    )


def test_fragments_larger_than_input_are_processed_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfcast.llm.repeats.TEXT_BYTES_PER_BUCKET", 1500)
    assert_byte_dedup_matches_reference(
        spark,
        make_repetitive_documents([*"abcd "], 120),
        30,
        keep_first=True,
        shard_bytes=2000,
    )


def test_partition_key_collisions_do_not_mix_removed_spans(spark, monkeypatch):
    monkeypatch.setattr(
        "shelfcast.llm.repeats._home", lambda: F.expr("doc % 2 AS home")
    )
    assert_byte_dedup_matches_reference(
        spark, make_repetitive_documents([*"abcd "], 60), 50, keep_first=False
    )
