"""Shared pipeline for both substring deduplication methods: find and remove repeated text windows.

Shuffling every window would cost many times the corpus size. Each method therefore assigns every
window an *anchor*, a key that depends only on its content and is usually shared by its neighbours:

1. Consecutive windows with the same anchor form a *segment*. Only an 8-byte *mark* (an anchor hash
   and a document hash) is shuffled per segment, to find the segments with a duplicate anchor. No
   other window can repeat, so this filter has no false negatives.
2. The text covered by a candidate segment is a *fragment*. Fragments are bucketed by anchor, which
   co-locates equal windows. Within a bucket, fragments are deduplicated and split into shards.
3. The method finds exact window matches within each shard.
4. Matches are mapped back to every occurrence of each fragment and removed from the texts.

A large corpus has about a hundred marks, fragments and matches per document, so they are packed
into *bundles*, one row per source and destination bucket. Fragments overlap and can exceed the
corpus size, so they are shuffled in multiple passes, each of which releases its shuffle files.

Skew is handled in four ways: exact duplicate texts are deduplicated before step 1, each batch sends
only one mark per anchor to that anchor's bucket, the fragments of a hot anchor are deduplicated
before partitioning, and an anchor with too many distinct fragments is compared window by window.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.statistics import total
from shelfcast.llm import arrays
from shelfcast.llm.frames import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    aggregate_for_skew_join,
    make_chunked_udf,
    temp_column_name,
    materialize,
    with_struct_fields,
    join_results,
)
from shelfcast.llm.texts import TextUnits
from shelfcast.operators.joins import broadcast_if_small

# Target input text size per bucket and fragment size per shard. A shard of this size can be sorted
# within the CPU cache.
TEXT_BYTES_PER_BUCKET = 16 * 2**20
SHARD_BYTES = 2**17

# An anchor group is oversized if its distinct fragments would fill more than this many shards.
_OVERSIZED_SHARD_FACTOR = 8

# Hot anchors are detected from a 1-in-N sample of segments, and their number is capped. This only
# selects an anchor's execution path and does not affect its matches.
_SAMPLE_INTERVAL = 64
_MAX_HOT_ANCHORS = 2**18

_MAX_SEGMENT_LENGTH = 256
_ALL_WINDOWS = 2**31 - 1
_LOW_32_MASK = 2**32 - 1
_DOC_KEY_FIELDS = [(name, "<i8") for name in DOC_KEY]
_SEGMENT_DTYPE = np.dtype([("anchor", "<u4"), ("start", "<i4"), ("count", "<i2")])
_OCCURRENCE_DTYPE = np.dtype([*_DOC_KEY_FIELDS, *_SEGMENT_DTYPE.descr, ("size", "<i4")])
_REMOVAL_DTYPE = np.dtype([*_DOC_KEY_FIELDS, ("first", "<i4"), ("stop", "<i4")])
_REPEATED_RUN_SCHEMA = (
    "anchor bigint, name bigint, first bigint, stop bigint, earliest bigint"
)


class MatchStrategy(NamedTuple):
    """Strategy for matching windows of ``window`` units.

    ``anchors`` returns an unsigned 64-bit anchor for the window at each unit, and a flag for whether
    the window adds another occurrence of the previous window's anchor. Only then can a segment
    repeat within itself. ``classes`` assigns zero-based IDs to the windows at the given units; two
    windows share an ID if and only if they are equal.
    """

    window: int
    split: Callable[[pa.Array], TextUnits]
    anchors: Callable[[TextUnits, int], tuple[np.ndarray, np.ndarray]]
    classes: Callable[[TextUnits, np.ndarray, int], np.ndarray]


def remove_repeats(
    docs: DataFrame,
    method: MatchStrategy,
    keep_first: bool,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add the columns ``n_units``, ``n_removed``, ``removed`` (spans of units) and ``kept_bytes``.

    With ``keep_first``, a window is removed if it also occurs in a document with a smaller ID.
    Otherwise, every occurrence of a window that occurs at least twice is removed.
    """
    if method.window < 1:
        raise ValueError("a window must hold at least one unit")
    texts = select_with_key(docs, F.col("text").cast("binary").alias("text"))
    digests = materialize(
        texts.selectExpr(*DOC_KEY, "sha2(text, 256) AS digest", "length(text) AS size")
    )
    duplicates = materialize(_find_exact_duplicates(digests))
    later_duplicates = duplicates.where(F.col("doc") > F.col("earliest"))
    unique_texts = texts.join(
        broadcast_if_small(later_duplicates.select(DOC_KEY)), DOC_KEY, "left_anti"
    )

    num_buckets = _estimate_num_partitions(
        digests, F.col("size"), TEXT_BYTES_PER_BUCKET
    )
    tags = materialize(_find_shared_tags(unique_texts, method, num_buckets))
    candidates = materialize(_with_candidate_segments(unique_texts, tags, method))
    (shuffle_bytes,) = candidates.agg(total("load")).first()
    num_passes = max(
        math.ceil(shuffle_bytes / (num_buckets * TEXT_BYTES_PER_BUCKET)), 1
    )
    hot_anchors = _find_hot_anchors(
        candidates,
        max(_OVERSIZED_SHARD_FACTOR * shard_bytes, shuffle_bytes / _MAX_HOT_ANCHORS),
    )

    ranges = duplicates.select(
        *DOC_KEY, "earliest", _pack_range(F.lit(0), F.lit(_ALL_WINDOWS)).alias("range")
    )
    if len(hot_anchors):
        ranges = ranges.union(
            _find_hot_anchor_ranges(candidates, hot_anchors, method, shard_bytes)
        )
    if keep_first:
        ranges = ranges.where(F.col("doc") > F.col("earliest"))
    removal_dfs = [ranges.select(*DOC_KEY, F.array("range").alias("windows"))]
    for pass_idx in range(num_passes):
        anchor_pass = _AnchorPass(num_buckets, pass_idx, num_passes, hot_anchors)
        removal_dfs.append(
            materialize(
                _find_removal_ranges(
                    candidates, anchor_pass, method, keep_first, shard_bytes
                )
            )
        )
    ranges_col = temp_column_name()
    # Repartition first to skip map-side aggregation, since collect_list does not reduce the data.
    removals = (
        reduce(DataFrame.union, removal_dfs).repartition(*DOC_KEY).groupBy(DOC_KEY)
    )
    removals = materialize(
        removals.agg(F.flatten(F.collect_list("windows")).alias(ranges_col))
    )
    remove_udf = make_chunked_udf(
        partial(_remove_windows, method=method),
        "n_units bigint, n_removed bigint, removed array<struct<start bigint, end bigint>>, "
        "kept_bytes binary",
    )
    return with_struct_fields(
        join_results(docs, removals),
        remove_udf(F.col("text").cast("binary"), ranges_col),
    ).drop(ranges_col)


def _estimate_num_partitions(df: DataFrame, size: Column, partition_size: int) -> int:
    (total_size,) = df.agg(total(size)).first()
    return max(
        math.ceil(total_size / partition_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _pack_range(first: Column, stop: Column) -> Column:
    """Pack a window range into one integer, which is much cheaper to aggregate than a struct."""
    return F.shiftleft(first.cast("bigint"), 32) + stop


def _fragment_id() -> Column:
    """Return a hash that distinguishes an anchor's fragments, even if the anchor is their plain hash."""
    return F.xxhash64("anchor", "fragment")


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return documents with duplicate text, with each group's smallest ID as ``earliest``."""
    min_max_aggs = F.min("doc").alias("earliest"), F.max("doc").alias("last")
    groups = aggregate_for_skew_join(digests, "digest", *min_max_aggs).where(
        "earliest < last"
    )
    return digests.join(groups, "digest").select(*DOC_KEY, "earliest").distinct()


def _home() -> Column:
    """Return ``home``, the 32-bit document key hash used to join a mark back to its document."""
    return F.xxhash64(*DOC_KEY).bitwiseAND(_LOW_32_MASK).alias("home")


def _split_uint64(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = values.view(np.int64)
    return values >> 32 & _LOW_32_MASK, values & _LOW_32_MASK


def _find_shared_tags(
    texts: DataFrame, method: MatchStrategy, num_buckets: int
) -> DataFrame:
    """Return the ``tags`` of duplicate anchors for each document hash (``home``).

    A mark packs a tag (the upper half of an anchor's hash) with a document hash. The lower half of
    the anchor's hash selects the bucket, and shared marks are then repartitioned by document hash.
    Tag or document hash collisions only add extra fragments to compare.
    """

    def emit_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = []
            for rows in arrays.split_batches([batch], "text"):
                segments = _build_segments(method.split(rows["text"]), method)
                chunks.append(
                    (
                        segments.anchor,
                        rows["home"].to_numpy()[segments.text],
                        segments.periodic,
                    )
                )
            yield from _route_by_anchor(*map(np.concatenate, zip(*chunks)), num_buckets)

    def filter_shared_marks(bundles: pa.Table) -> pa.Table:
        tags, doc_hashes = _split_uint64(
            _unpack_sorted_marks(bundles.filter(~pc.field("shared")))
        )
        is_duplicate = _in_longer_run(arrays.run_start_mask(tags))
        known_shared = _split_uint64(
            _unpack_sorted_marks(bundles.filter(pc.field("shared")))
        )
        tags = np.append(tags[is_duplicate], known_shared[0])
        doc_hashes = np.append(doc_hashes[is_duplicate], known_shared[1])
        return pa.table(
            _pack_by_route(
                tags << 32 | doc_hashes, doc_hashes % num_buckets, shared=True
            )
        )

    bundle_schema = "bucket bigint, items binary, shared boolean"
    # A mark's routing depends on its batch, so sort to ensure a retried task builds the same batches.
    return (
        texts.sortWithinPartitions(DOC_KEY)
        .select(_home(), "text")
        .mapInArrow(emit_marks, bundle_schema)
        .repartition(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(filter_shared_marks, bundle_schema)
        .groupBy("bucket")
        .applyInArrow(_group_tags_by_home, "home bigint, tags binary")
    )


class _Segments(NamedTuple):
    """Runs of ``count`` windows in a ``text``, beginning at unit ``start``. Only a ``periodic``
    segment can repeat within itself."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _build_segments(units: TextUnits, method: MatchStrategy) -> _Segments:
    anchors, anchor_repeats = method.anchors(units, method.window)
    stops = np.maximum(units.first[1:] - method.window + 1, units.first[:-1])
    is_start = np.append(arrays.run_start_mask(anchors), True)
    is_start[units.first] = is_start[stops] = True
    boundaries = np.flatnonzero(is_start)
    text_idx = arrays.segment_ids(np.searchsorted(boundaries, units.first))
    lengths = np.where(boundaries[:-1] < stops[text_idx], np.diff(boundaries), 0)
    periodic = np.zeros(len(boundaries), bool)
    periodic[
        np.searchsorted(boundaries, np.flatnonzero(anchor_repeats), "right") - 1
    ] = True

    segments_per_run = -(-lengths // _MAX_SEGMENT_LENGTH)
    run_idx = arrays.segment_ids(arrays.lengths_to_offsets(segments_per_run))
    offsets = arrays.concat_ranges(0, segments_per_run) * _MAX_SEGMENT_LENGTH
    starts = boundaries[run_idx] + offsets
    counts = np.minimum(lengths[run_idx] - offsets, _MAX_SEGMENT_LENGTH)
    return _Segments(
        text_idx[run_idx], starts, counts, anchors[starts], periodic[run_idx]
    )


def _in_longer_run(is_start: np.ndarray) -> np.ndarray:
    return ~(is_start & np.roll(is_start, -1))


def _route_by_anchor(
    anchors: np.ndarray, doc_hashes: np.ndarray, periodic: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket only the first mark of each anchor by anchor hash, so hot anchors cause no skew. Marks
    known to be shared (periodic, or duplicated within the batch) are bucketed by document hash.
    """
    tags, bucket_ids = _split_uint64(arrays.mix64(anchors))
    bucket_ids %= num_buckets
    order = arrays.stable_argsort(bucket_ids, tags)
    marks = (tags << 32 | doc_hashes)[order]
    bucket_ids = bucket_ids[order]
    is_first = arrays.run_start_mask(bucket_ids, marks >> 32)
    yield _pack_by_route(marks[is_first], bucket_ids[is_first], shared=False)
    known_shared = marks[_in_longer_run(is_first) | periodic[order]]
    yield _pack_by_route(
        known_shared, (known_shared & _LOW_32_MASK) % num_buckets, shared=True
    )


def _to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _records_to_binary(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(records.view(np.uint8), offsets * records.itemsize)


def _records_from_binary(
    packed: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded records from all rows and the row index of each record."""
    data, offsets = arrays.flatten_bytes(packed)
    records = data.view(dtype)
    return records, arrays.segment_ids(offsets // records.itemsize)


def _pack_by_route(
    records: np.ndarray, bucket_ids: np.ndarray, **flags: bool
) -> pa.RecordBatch:
    order = arrays.stable_argsort(bucket_ids)
    offsets = arrays.run_offsets(bucket_ids[order])
    columns = {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "items": _records_to_binary(records.take(order), offsets),
    }
    columns |= {name: np.full(len(offsets) - 1, flag) for name, flag in flags.items()}
    return pa.record_batch(columns)


def _unpack_records(
    bundles: pa.Table, dtype: np.dtype | type, column: str = "items"
) -> np.ndarray:
    data, _ = arrays.flatten_bytes(bundles[column].combine_chunks())
    return data.view(dtype)


def _unpack_sorted_marks(bundles: pa.Table) -> np.ndarray:
    return np.sort(_unpack_records(bundles, np.int64))


def _group_tags_by_home(bundles: pa.Table) -> pa.Table:
    tags, doc_hashes = _split_uint64(_unpack_records(bundles, np.int64))
    sorted_pairs = np.sort(doc_hashes << 32 | tags)
    doc_hashes, tags = _split_uint64(sorted_pairs[arrays.run_start_mask(sorted_pairs)])
    offsets = arrays.run_offsets(doc_hashes)
    return pa.table(
        {
            "home": doc_hashes[offsets[:-1]],
            "tags": _records_to_binary(tags.astype("<u4"), offsets),
        }
    )


def _with_candidate_segments(
    texts: DataFrame, tags: DataFrame, method: MatchStrategy
) -> DataFrame:
    """Return texts with the segments (``stretches``) whose tag is listed for their document hash. Tags
    act as anchors from here on. ``load`` is their shuffle size in bytes; ``probes`` is a sample of them.
    """

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in arrays.split_batches(batches, "text"):
            units = method.split(rows["text"])
            segments = _build_segments(units, method)
            segments = segments._replace(
                anchor=_split_uint64(arrays.mix64(segments.anchor))[0]
            )
            shared_tags, row_idx = _records_from_binary(rows["tags"], np.uint32)
            shared_idx = np.flatnonzero(
                pd.Index(segments.text << 32 | segments.anchor).isin(
                    row_idx << 32 | shared_tags
                )
            )
            text_idx, starts, counts, anchors, _ = (
                column[shared_idx] for column in segments
            )
            stops = starts + counts + (method.window - 1)
            shuffle_bytes = (
                units.bounds[stops]
                - units.bounds[starts]
                + np.int64(_OCCURRENCE_DTYPE.itemsize)
            )
            starts = starts - units.first[text_idx]
            sample_hashes = arrays.mix64(
                (rows["content"].to_numpy()[text_idx] ^ starts).view(np.uint64)
            )
            sample_idx = np.flatnonzero(sample_hashes % _SAMPLE_INTERVAL == 0)
            samples = arrays.to_struct_array(
                anchor=anchors[sample_idx], load=shuffle_bytes[sample_idx]
            )
            offsets = np.searchsorted(text_idx, np.arange(len(rows) + 1))
            yield pa.record_batch(
                {name: rows[name] for name in (*DOC_KEY, "text")}
                | {
                    "stretches": _records_to_binary(
                        _to_records(_SEGMENT_DTYPE, anchors, starts, counts), offsets
                    ),
                    "load": arrays.reduce_segments(shuffle_bytes, offsets),
                    "probes": arrays.to_list_array(
                        samples, np.searchsorted(sample_idx, offsets)
                    ),
                }
            )

    samples_field = "probes array<struct<anchor bigint, load bigint>>"
    schema = (
        f"{DOC_KEY_SCHEMA}, text binary, stretches binary, load bigint, {samples_field}"
    )
    tagged_texts = texts.select("*", _home()).join(tags.hint("shuffle_hash"), "home")
    return tagged_texts.mapInArrow(select_candidates, schema)


def _find_hot_anchors(candidates: DataFrame, threshold_bytes: float) -> np.ndarray:
    sampled_sizes = (
        candidates.select(F.inline("probes"))
        .groupBy("anchor")
        .agg(F.sum("load").alias("load"))
    )
    hot_anchors = sampled_sizes.where(
        F.col("load") * _SAMPLE_INTERVAL > threshold_bytes
    ).collect()
    return np.array([row.anchor for row in hot_anchors], np.uint32)


def _extract_fragments(
    batch: pa.RecordBatch,
    method: MatchStrategy,
    anchor_filter: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, pa.Array]:
    """Return the occurrences and fragments of the segments whose anchor passes ``anchor_filter``."""
    occurrences, fragments = [], []
    for rows in arrays.split_batches([batch], "text"):
        units = method.split(rows["text"])
        segments, text_idx = _records_from_binary(rows["stretches"], _SEGMENT_DTYPE)
        selected_idx = np.flatnonzero(anchor_filter(segments["anchor"].copy()))
        anchors, starts, counts = (
            segments[name][selected_idx] for name in _SEGMENT_DTYPE.names
        )
        text_idx = text_idx[selected_idx]
        first = units.first[text_idx] + starts
        fragments.append(units.excerpts(first, first + counts + (method.window - 1)))
        keys = (rows[name].to_numpy()[text_idx] for name in DOC_KEY)
        occurrences.append(
            _to_records(
                _OCCURRENCE_DTYPE,
                *keys,
                anchors,
                starts,
                counts,
                arrays.row_lengths(fragments[-1]),
            )
        )
    return np.concatenate(occurrences), pa.concat_arrays(fragments)


class _AnchorPass(NamedTuple):
    """Selects and buckets the anchors for pass ``turn`` of ``passes``, excluding hot anchors."""

    buckets: int
    turn: int
    passes: int
    frequent: np.ndarray

    def takes(self, anchors: np.ndarray) -> np.ndarray:
        return (anchors % self.passes == self.turn) & ~pd.Index(anchors).isin(
            self.frequent
        )

    def bucket(self, anchors: np.ndarray) -> np.ndarray:
        return anchors.astype(np.int64) // self.passes % self.buckets


def _find_removal_ranges(
    candidates: DataFrame,
    anchor_pass: _AnchorPass,
    method: MatchStrategy,
    keep_first: bool,
    shard_bytes: int,
) -> DataFrame:
    """Run one pass and return the ranges of ``windows`` to remove from each document."""

    def emit_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, fragments = _extract_fragments(
                batch, method, anchor_pass.takes
            )
            bucket_ids = anchor_pass.bucket(occurrences["anchor"])
            order = arrays.stable_argsort(bucket_ids, occurrences["anchor"])
            data, offsets = arrays.flatten_bytes(fragments.take(order))
            packed = arrays.to_binary_array(
                data, offsets[arrays.run_offsets(bucket_ids[order])]
            )
            yield _pack_by_route(
                occurrences.take(order), bucket_ids[order]
            ).append_column("fragments", packed)

    def match_bucket(bundles: pa.Table) -> pa.Table:
        occurrences = _unpack_records(bundles, _OCCURRENCE_DTYPE)
        data = _unpack_records(bundles, np.uint8, "fragments")
        fragments = arrays.to_binary_array(
            data, arrays.lengths_to_offsets(occurrences["size"])
        )
        occurrence_idx, first, stop, earliest = _match_occurrences(
            occurrences, fragments, method, shard_bytes
        )
        doc, content, start = (
            occurrences[name][occurrence_idx] for name in (*DOC_KEY, "start")
        )
        removals = _to_records(
            _REMOVAL_DTYPE, doc, content, start + first, start + stop
        )
        if keep_first:
            removals = removals.compress(doc > earliest)
        return pa.table(
            _pack_by_route(
                removals, (removals["doc"] ^ removals["content"]) % anchor_pass.buckets
            )
        )

    return (
        candidates.select(*DOC_KEY, "text", "stretches")
        .mapInArrow(emit_fragments, "bucket bigint, items binary, fragments binary")
        .repartition(anchor_pass.buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(match_bucket, "bucket bigint, items binary")
        .groupBy("bucket")
        .applyInArrow(_merge_removal_ranges, f"{DOC_KEY_SCHEMA}, windows array<bigint>")
    )


def _min_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    minimums = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, np.ascontiguousarray(values))
    return minimums


def _match_occurrences(
    occurrences: np.ndarray,
    fragments: pa.Array,
    method: MatchStrategy,
    shard_bytes: int,
) -> tuple[np.ndarray, ...]:
    """Return :func:`_find_repeated_runs` results per occurrence. Needs all occurrences of each anchor."""
    codes, fragments = arrays.factorize(fragments)
    representative_idx = np.empty(len(fragments), np.int64)
    representative_idx[codes] = np.arange(len(occurrences))
    representatives = occurrences.take(representative_idx)
    has_duplicates = np.zeros(len(fragments), bool)
    for name in (*DOC_KEY, "start"):
        has_duplicates[codes[occurrences[name] != representatives[name][codes]]] = True
    earliest = _min_by_group(occurrences["doc"], codes, len(fragments))

    # Fast path: if an anchor's only fragment is duplicated, its windows repeat exactly where it does.
    order = arrays.stable_argsort(representatives["anchor"])
    is_resolved = (
        ~_in_longer_run(arrays.run_start_mask(representatives["anchor"][order]))
        & has_duplicates[order]
    )
    resolved_idx = order[is_resolved]
    order = order[~is_resolved]
    runs = [
        (
            resolved_idx,
            np.zeros_like(resolved_idx),
            representatives["count"][resolved_idx],
            earliest[resolved_idx],
        )
    ]
    anchor_offsets = arrays.run_offsets(representatives["anchor"][order])
    shard_ids = (
        arrays.lengths_to_offsets(representatives["size"][order])[anchor_offsets[:-1]]
        // shard_bytes
    )
    for start, stop in pairwise(anchor_offsets[arrays.run_offsets(shard_ids)]):
        shard = order[start:stop]
        fragment_idx, *rest = _find_repeated_runs(
            fragments.take(shard), earliest[shard], has_duplicates[shard], method
        )
        runs.append((shard[fragment_idx], *rest))

    fragment_idx, *columns = map(np.concatenate, zip(*runs))
    counts = np.bincount(fragment_idx, minlength=len(fragments))
    run_idx = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts)[codes], counts[codes]
    )
    run_idx = arrays.stable_argsort(fragment_idx)[run_idx]
    return arrays.segment_ids(arrays.lengths_to_offsets(counts[codes])), *(
        column[run_idx] for column in columns
    )


def _find_repeated_runs(
    fragments: pa.Array,
    earliest: np.ndarray,
    has_duplicates: np.ndarray,
    method: MatchStrategy,
) -> tuple[np.ndarray, ...]:
    """Find runs of repeated windows in a shard. Return each run's fragment index, first window,
    exclusive stop, and the smallest ID of a document containing its windows."""
    units = method.split(fragments)
    fragment_idx, starts = units.windows(method.window)
    class_ids = method.classes(units, starts, method.window)
    earliest = _min_by_group(earliest[fragment_idx], class_ids, len(class_ids))[
        class_ids
    ]
    is_repeated = (np.bincount(class_ids)[class_ids] > 1) | has_duplicates[fragment_idx]

    offsets = arrays.run_offsets(fragment_idx, earliest, is_repeated)
    runs = np.flatnonzero(is_repeated[offsets[:-1]])
    run_starts = offsets[runs]
    first = starts[run_starts] - units.first[fragment_idx[run_starts]]
    return (
        fragment_idx[run_starts],
        first,
        first + np.diff(offsets)[runs],
        earliest[run_starts],
    )


def _merge_removal_ranges(bundles: pa.Table) -> pa.Table:
    """Merge adjacent removal ranges and return one row per document."""
    removals = _unpack_records(bundles, _REMOVAL_DTYPE)
    keys = [pd.factorize(removals[name].copy())[0] for name in DOC_KEY]
    removals = removals.take(arrays.stable_argsort(*keys, removals["first"]))
    is_start = arrays.run_start_mask(*(removals[name] for name in DOC_KEY))
    is_start[1:] |= removals["first"][1:] != removals["stop"][:-1]
    windows = (
        removals["first"][is_start].astype(np.int64) << 32
        | removals["stop"][np.roll(is_start, -1)]
    )
    keys = {name: removals[name][is_start] for name in DOC_KEY}
    offsets = arrays.run_offsets(*keys.values())
    doc_keys = {name: values[offsets[:-1]] for name, values in keys.items()}
    return pa.table(doc_keys | {"windows": arrays.to_list_array(windows, offsets)})


def _find_hot_anchor_ranges(
    candidates: DataFrame,
    hot_anchors: np.ndarray,
    method: MatchStrategy,
    shard_bytes: int,
) -> DataFrame:
    """Return each ``range`` of repeated windows for anchors with too many occurrences for one bucket.
    Each occurrence is a row, so Spark can aggregate map-side and split skewed join partitions.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, fragments = _extract_fragments(
                batch, method, lambda anchors: pd.Index(anchors).isin(hot_anchors)
            )
            columns = {
                name: records[name].astype(np.int64)
                for name in (*DOC_KEY, "start", "anchor")
            }
            yield pa.record_batch(columns | {"fragment": fragments})

    schema = f"{DOC_KEY_SCHEMA}, start bigint, anchor bigint, fragment binary"
    occurrences = materialize(
        candidates.select(*DOC_KEY, "text", "stretches").mapInArrow(
            emit_occurrences, schema
        )
    )
    matches = materialize(
        _match_fragments(
            materialize(_deduplicate_fragments(occurrences)), method, shard_bytes
        )
    )
    matched_occurrences = occurrences.withColumn("name", _fragment_id()).join(
        matches.hint("shuffle_hash"), ["anchor", "name"]
    )
    windows = _pack_range(
        F.col("start") + F.col("first"), F.col("start") + F.col("stop")
    )
    return matched_occurrences.select(*DOC_KEY, "earliest", windows.alias("range"))


def _deduplicate_fragments(occurrences: DataFrame) -> DataFrame:
    occurrence_id = F.xxhash64(*DOC_KEY, "start")
    return occurrences.groupBy("anchor", "fragment").agg(
        F.min("doc").alias("earliest"),
        (F.min(occurrence_id) < F.max(occurrence_id)).alias("recurs"),
    )


def _match_fragments(
    fragments: DataFrame, method: MatchStrategy, shard_bytes: int
) -> DataFrame:
    """Return the runs of repeated windows in each fragment, with each run's ``earliest`` document."""
    fragments = fragments.withColumn("name", _fragment_id())
    shards = _estimate_num_partitions(fragments, F.length("fragment"), shard_bytes)
    anchor_sizes = fragments.groupBy("anchor").agg(
        F.sum(F.length("fragment")).alias("load")
    )
    oversized = materialize(
        anchor_sizes.where(
            F.col("load") > _OVERSIZED_SHARD_FACTOR * shard_bytes
        ).select("anchor")
    )
    if oversized.isEmpty():
        return _match_by_shard(fragments, method, shards)
    oversized = broadcast_if_small(oversized)
    oversized_matches = _match_oversized_groups(
        fragments.join(oversized, "anchor"), method
    )
    return _match_by_shard(
        fragments.join(oversized, "anchor", "left_anti"), method, shards
    ).union(oversized_matches)


def _match_oversized_groups(fragments: DataFrame, method: MatchStrategy) -> DataFrame:
    """Find matches in anchor groups too large for one shard by grouping on individual windows."""
    schema = f"{_REPEATED_RUN_SCHEMA}, recurs boolean, window binary"
    windows = materialize(
        fragments.mapInArrow(partial(_explode_windows, method=method), schema)
    )
    is_repeated = (F.max("recurs") | (F.count("*") > 1)).alias("repeated")
    groups = aggregate_for_skew_join(
        windows, "window", F.min("earliest").alias("earliest"), is_repeated
    )
    matches = windows.drop("earliest").join(groups.where("repeated"), "window")
    return matches.select("anchor", "name", "first", "stop", "earliest")


def _explode_windows(
    batches: Iterator[pa.RecordBatch], method: MatchStrategy
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.split_batches(
        batches, "fragment", 1 + arrays.LARGE_CHUNK_SIZE // method.window
    ):
        units = method.split(rows["fragment"])
        fragment_idx, starts = units.windows(method.window)
        first = starts - units.first[fragment_idx]
        yield pa.record_batch(
            {name: rows[name].take(fragment_idx) for name in ("anchor", "name")}
            | {"first": first, "stop": first + 1}
            | {name: rows[name].take(fragment_idx) for name in ("earliest", "recurs")}
            | {"window": units.excerpts(starts, starts + method.window)}
        )


def _match_by_shard(
    fragments: DataFrame, method: MatchStrategy, shards: int
) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        fragment_stats = (shard[name].to_numpy() for name in ("earliest", "recurs"))
        fragment_idx, *runs = _find_repeated_runs(
            shard["fragment"].combine_chunks(), *fragment_stats, method
        )
        fragment_keys = {
            name: shard[name].take(fragment_idx) for name in ("anchor", "name")
        }
        return pa.table(fragment_keys | dict(zip(("first", "stop", "earliest"), runs)))

    sharded = fragments.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    return sharded.groupBy("shard").applyInArrow(match_shard, _REPEATED_RUN_SCHEMA)


def _remove_windows(
    texts: pa.Array, windows: pa.Array, method: MatchStrategy
) -> pa.Array:
    units = method.split(texts)
    packed, offsets = arrays.flatten_lists(windows)
    text_idx = arrays.segment_ids(offsets)
    starts = units.first[text_idx] + (packed >> 32)
    stops = units.first[text_idx] + (packed & _ALL_WINDOWS) + (method.window - 1)
    stops = np.minimum(stops, units.first[text_idx + 1])
    valid_idx = np.flatnonzero(stops - starts >= method.window)
    order = valid_idx[arrays.stable_argsort(starts[valid_idx])]
    text_idx = text_idx[order]
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])

    is_start = arrays.run_start_mask(text_idx)
    is_start[1:] |= starts[1:] > max_stops[:-1]
    text_idx = text_idx[is_start]
    starts = starts[is_start]
    stops = max_stops[np.roll(is_start, -1)]
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))

    boundaries = units.bounds[np.column_stack([starts, stops]).ravel()]
    lengths = np.diff(boundaries, prepend=0, append=len(units.data))
    kept_bytes = units.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    kept_offsets = (
        units.bounds[units.first] - arrays.lengths_to_offsets(lengths[1::2])[offsets]
    )
    spans = arrays.to_struct_array(
        start=starts - units.first[text_idx], end=stops - units.first[text_idx]
    )
    return arrays.to_struct_array(
        n_units=units.counts,
        n_removed=arrays.reduce_segments(stops - starts, offsets),
        removed=arrays.to_list_array(spans, offsets),
        kept_bytes=arrays.to_binary_array(kept_bytes, kept_offsets),
    )
