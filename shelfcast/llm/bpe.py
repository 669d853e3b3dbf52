"""Byte-level byte-pair encoding (BPE) and decoding from a rank file. Requires no shuffle."""

import heapq
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.frames import make_chunked_udf, sanitized_text, with_struct_fields
from shelfcast.llm.pretokenizer import Pretokenizer

# A task stops adding pieces to its cache once the cache holds this many tokens.
MAX_CACHED_TOKENS = 500_000

# Longer pieces are rare and are merged individually with a heap, since vectorized rounds would
# take quadratic time.
_SHORT_PIECE_BYTES = 96
_NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: ``tokens`` holds each id's bytes, and id ``pairs`` map to ``merged`` ids."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read ``<base64 token> <rank>`` lines. Ranks are the ids and must be contiguous from 0."""
        lines = spark.read.csv(path, "token string, rank int", sep=" ", mode="FAILFAST")
        table = (
            lines.select(F.unbase64("token").alias("token"), "rank")
            .toArrow()
            .sort_by("rank")
        )
        if table["rank"].to_pylist() != list(range(len(table))):
            raise ValueError(f"the ranks in {path} do not count up from 0")
        return cls.of(table["token"].to_pylist())

    @classmethod
    def of(cls, tokens: list[bytes]) -> "Vocabulary":
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        byte_tokens = [bytes([value]) for value in range(256)]
        if not token_to_id.keys() >= set(byte_tokens):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = {
            (token_to_id[token[:split]] << 32) | token_to_id[token[split:]]: token_id
            for token, token_id in token_to_id.items()
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        }
        return cls(
            pa.array(tokens, pa.binary()),
            np.array([token_to_id[byte_token] for byte_token in byte_tokens]),
            np.array(list(merges), np.int64),
            np.array([*merges.values(), _NO_MERGE]),
        )

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids, merging the lowest-rank pair first (leftmost on ties)."""
        data, offsets = arrays.flatten_bytes(pieces)
        lengths = np.diff(offsets)
        is_short = lengths <= _SHORT_PIECE_BYTES
        # The id of the token that starts at each byte, or -1 inside a token.
        ids = self.byte_ids[data]
        self._merge_in_rounds(ids, offsets[:-1][is_short], lengths[is_short])
        for piece_index in np.flatnonzero(~is_short):
            piece_slice = slice(offsets[piece_index], offsets[piece_index + 1])
            ids[piece_slice] = self._merge_by_heap(ids[piece_slice].tolist())
        starts = np.flatnonzero(ids >= 0)
        return arrays.to_list_array(
            ids[starts].astype(np.int32), np.searchsorted(starts, offsets)
        )

    def _merge_in_rounds(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge ``ids`` in place, applying one merge per piece per round until none remain."""

        def get_rank(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self.merged[
                self._pair_index.get_indexer((ids[left] << 32) | ids[right])
            ]

        positions = arrays.concat_ranges(starts, counts)
        ranks = np.append(get_rank(positions[:-1], positions[1:]), _NO_MERGE)
        while len(counts):
            offsets = arrays.lengths_to_offsets(counts)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = (best_pairs >> 32) < _NO_MERGE
            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = ranks[left], -1
            # Pairs that cross a piece boundary get a rank here, but it is reset in the next round.
            ranks[left - 1] = get_rank(positions[left - 1], positions[left])
            ranks[left] = get_rank(
                positions[left], positions.take(left + 2, mode="clip")
            )
            keep_mask = np.repeat(can_merge, counts)
            keep_mask[left + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            counts = counts[can_merge] - 1

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        end = len(ids)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_rank(left: int) -> int:
            if left < 0 or ids[left] < 0 or next_pos[left] == end:
                return _NO_MERGE
            return self._merges.get((ids[left] << 32) | ids[next_pos[left]], _NO_MERGE)

        heap = sorted((get_rank(left), left) for left in range(end))
        while heap[0][0] < _NO_MERGE:
            merged_id, left = heapq.heappop(heap)
            if merged_id == get_rank(left):
                right = next_pos[left]
                ids[left], ids[right] = merged_id, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for position in (prev_pos[left], left):
                    heapq.heappush(heap, (get_rank(position), position))
        return ids


class _Encoder:
    """Per-task encoder with a piece cache. The cache is seeded with the vocabulary, since a piece
    that is already a token is never split, and new pieces are added until it is full.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer.build()
        vocab_size = len(vocabulary.tokens)
        self._slots = dict(zip(vocabulary.tokens.to_pylist(), range(vocab_size)))
        self._ids = arrays.to_list_array(
            np.arange(vocab_size, dtype=np.int32), np.arange(vocab_size + 1)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        pieces = self._pretokenizer.split(texts)
        codes, distinct_pieces = arrays.factorize(pieces.values)
        ids, piece_offsets = arrays.flatten_lists(
            self._encode(distinct_pieces).take(codes)
        )
        doc_offsets = piece_offsets[pieces.first]
        byte_offsets = arrays.lengths_to_offsets(
            arrays.row_lengths(self._vocabulary.tokens)[ids]
        )
        byte_offsets = byte_offsets[:-1] - np.repeat(
            byte_offsets[doc_offsets[:-1]], np.diff(doc_offsets)
        )
        return arrays.to_struct_array(
            token_ids=arrays.to_list_array(ids, doc_offsets),
            token_offsets=arrays.to_list_array(
                byte_offsets.astype(np.int32), doc_offsets
            ),
        )

    def _encode(self, pieces: pa.Array) -> pa.Array:
        keys = pieces.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self._slots.get, keys, repeat(-1)), np.int64, len(keys))
        cache_misses = np.flatnonzero(slots < 0)
        slots[cache_misses] = len(self._ids) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._ids, self._vocabulary.merge(pieces.take(cache_misses))]
        )
        if len(self._ids.values) < MAX_CACHED_TOKENS:
            self._slots.update(zip(keys[cache_misses], slots[cache_misses].tolist()))
            self._ids = ids
        return ids.take(slots)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``token_offsets`` columns.

    Offsets are token start positions in the UTF-8 bytes, so any token range can be mapped back to
    its source text. No special tokens are added. Null or empty text yields no tokens.
    """
    return with_struct_fields(docs, _encode_text(vocabulary))


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode lists of token ids to bytes. Null lists and null ids decode to empty bytes, and an
    out-of-vocabulary id raises an error."""
    return make_chunked_udf(partial(_decode, tokens=vocabulary.tokens), "binary")(
        token_ids
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Round-trip each text, adding ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit
    integers, as stored in a token file) and the ``decoded`` bytes.

    Equivalent to :func:`encode` followed by :func:`decode`, but runs both in one Python worker.
    """
    tokens = vocabulary.tokens

    def pack_and_decode(encoded: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_lists(encoded.field("token_ids"))
        return arrays.to_struct_array(
            n_tokens=np.diff(offsets),
            packed_ids=arrays.to_binary_array(
                ids.astype("<u4").view(np.uint8), 4 * offsets
            ),
            decoded=_decode(encoded.field("token_ids"), tokens),
        )

    schema = "n_tokens bigint, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs, F.arrow_udf(pack_and_decode, schema)(_encode_text(vocabulary))
    )


def _encode_text(vocabulary: Vocabulary) -> Column:
    schema = "token_ids array<int>, token_offsets array<int>"
    return make_chunked_udf(_Encoder(vocabulary), schema, arrays.LARGE_CHUNK_SIZE)(
        sanitized_text()
    )


def _decode(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    token_bytes = tokens.take(token_ids.flatten()).fill_null(b"")
    return pc.binary_join(
        arrays.to_list_array(
            token_bytes, arrays.lengths_to_offsets(arrays.row_lengths(token_ids))
        ),
        b"",
    )
