import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfcast.llm.gray_index import gray_rank, find_near_pairs
from shelfcast.llm.jobs import similar_documents
from shelfcast.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
)
from shelfcast.sources.records import create_dataframe
from tests.llm.documents import (
    make_document,
    id_sort_key,
    make_edge_case_documents,
    make_random_text,
    table,
)
from tests.llm.graphs import reference_connected_components


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return {(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance}


def compute_expected_groups(rows: list[dict]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: id_sort_key(row["doc_id"]))
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    roots = reference_connected_components(len(rows), find_close_pairs(fingerprints, 3))
    ids = [row["doc_id"] for row in rows]
    return [
        (doc_id, fingerprint, ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]


def make_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return list(dict.fromkeys(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 77, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("distance", [0, 3, 9])
def test_index_finds_each_near_pair_within_a_bucket_once(distance):
    fingerprints = make_clustered_fingerprints(700) + [0, 0, 0]
    batches = find_near_pairs(
        np.array(fingerprints, np.uint64), np.arange(len(fingerprints)) % 2, distance
    )
    actual = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    expected = [
        (i, j) for i, j in find_close_pairs(fingerprints, distance) if i % 2 == j % 2
    ]
    assert sorted(actual) == sorted(expected)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes_df = create_dataframe(
        spark, enumerate(signed), "node bigint, fingerprint bigint"
    )
    edges = find_hamming_links(nodes_df, 3, cell_size=12).collect()
    assert len(edges) < len(fingerprints)
    expected = reference_connected_components(
        len(fingerprints), find_close_pairs(fingerprints, 3)
    )
    assert reference_connected_components(len(fingerprints), edges) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = make_random_text(20, 3000)
    rows = make_edge_case_documents() + [
        make_document(20, long_text),
        make_document(21, long_text.title() + " x"),
    ]
    rows += [
        make_document(22, f"{long_text} more"),
        make_document(23, "ONE"),
        make_document(24, "a b c d"),
    ]
    docs_df = table(spark, rows)
    expected = compute_expected_groups(rows)
    actual = find_near_duplicate_groups(docs_df).collect()
    unsigned = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert Counter(unsigned) == Counter(expected)
    assert {row.doc_id: row.component_id for row in actual}[22] == 20

    deduped_df = drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, root in expected
        if doc_id == root
    }
    assert deduped_df.columns == docs_df.columns
    assert Counter(
        (r.doc_id, reference_simhash(r.text)) for r in deduped_df.collect()
    ) == Counter(representatives)


def test_drop_near_duplicates_handles_empty_table(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_similar_documents_job_matches_reference(spark, small_dir, corpus):
    expected = [
        (i, f"{fingerprint:016x}", root, i == root)
        for i, fingerprint, root in compute_expected_groups(corpus)
    ]
    assert sorted(similar_documents(spark, small_dir).collect()) == expected
