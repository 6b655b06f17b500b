"""Byte-level BPE encoding and decoding as column functions, using a rank-based vocabulary.

Text is pre-tokenized into pieces with a regex. Within a piece, the leftmost adjacent pair with the lowest
rank is merged until no pair forms a token. A segment tree over the byte positions keeps that pair at its root,
and a merge updates three leaves, so even an n-byte piece without whitespace takes only O(n log n) time.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.llm.batches import (
    BatchFunction,
    to_object_array,
    to_list_array,
    map_values,
    replace_list_values,
)
from trailmart.llm.columns import to_valid_text, expand_struct

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Per-task memory budget for the cache of encoded pieces, and the Python overhead per cache entry.
CACHE_BYTES, CACHE_ENTRY_BYTES = 64 * 2**20, 120
# Minimum number of similar-length pieces for vectorized merging to be worthwhile.
MANY_PIECES = 32
# Characters of a text to pre-tokenize at a time, to limit memory use. Pieces are never split across blocks.
BLOCK_CHARS = 2**20


class Vocabulary:
    """BPE `tokens` in rank order (rank = token id) and a split pattern. All 256 single bytes must be tokens."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = list(tokens)
        self.pattern = pattern
        self._none = len(tokens)
        self._ranks = ranks = {token: rank for rank, token in enumerate(tokens)}
        if len(ranks) < len(tokens) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError("tokens must be distinct and include every single byte")
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (2**62, self._none)]
        ).T.copy()

    @classmethod
    def from_rank_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local file with a base64 token and its rank on each line. `folder` defaults to $TOKENIZER_DIR."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        if sorted(by_rank) != list(range(len(by_rank))):
            raise ValueError(f"the ranks in {name} must count from 0 without gaps")
        return cls([by_rank[rank] for rank in range(len(by_rank))], pattern)

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Return each piece's token ids as packed 32-bit integers. Pieces that are already tokens skip merging."""
        encoded, by_width = {}, defaultdict(dict)
        for piece in pieces:
            if (raw := piece.encode()) in self._ranks:
                encoded[piece] = np.int32(self._ranks[raw]).tobytes()
            else:
                by_width[1 << (len(raw) - 1).bit_length()][piece] = raw
        for width, group in by_width.items():
            if len(group) >= MANY_PIECES:
                encoded.update(
                    zip(group, self._merge_many(list(group.values()), width))
                )
            else:
                encoded.update(
                    (piece, self._merge(raw, width)) for piece, raw in group.items()
                )
        return encoded

    def _merge(self, piece: bytes, width: int) -> bytes:
        """Apply BPE merges to one piece.

        Leaf i holds rank * width + i for the pair starting at byte i, so ties resolve to the leftmost pair.
        """
        size = len(piece)
        ranks = self._ranks
        sentinel = self._none
        succ = list(range(1, size + 2))
        pred = list(range(-1, size))

        def get_priority(pos: int) -> int:
            return (
                ranks.get(piece[pos : succ[succ[pos]]], sentinel)
                if succ[pos] < size
                else sentinel
            ) * width + pos

        tree = (
            [0] * width
            + [get_priority(pos) for pos in range(size)]
            + [sentinel * width] * (width - size)
        )
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < sentinel * width:
            pos = tree[1] % width
            right = succ[pos]
            pred[succ[right]], succ[pos], succ[right] = pos, succ[right], size + 1
            for changed in (right, pos, max(pred[pos], 0)):
                node = width + changed
                priority = get_priority(changed)
                while node and tree[node] != priority:
                    tree[node] = priority
                    node, priority = node // 2, min(priority, tree[node ^ 1])
        return np.array(
            [ranks[piece[pos:end]] for pos, end in enumerate(succ) if end <= size],
            np.int32,
        ).tobytes()

    def _merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Vectorized version of `_merge`, with one row per piece in each array."""
        positions = np.arange(width + 1)
        sentinel = self._none
        rows = np.arange(len(pieces))
        ids = np.full((len(pieces), width + 1), sentinel)
        ids[positions < np.array([*map(len, pieces)])[:, None]] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        succ, pred = (
            np.tile((positions + step).clip(0, width), (len(pieces), 1))
            for step in (1, -1)
        )
        tree = np.empty((len(pieces), 2 * width), np.int64)
        tree[:, width:] = (
            self._rank_of(ids[:, :-1], ids[:, 1:]) * width + positions[:-1]
        )
        level_starts = [width >> depth for depth in range(1, width.bit_length())]
        for level_start in level_starts:
            children = tree[:, 2 * level_start : 4 * level_start]
            tree[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        while len(rows := rows[tree[rows, 1] < sentinel * width]):
            merged, pos = np.divmod(tree[rows, 1], width)
            right = succ[rows, pos]
            next_pos = succ[rows, right]
            ids[rows, pos], ids[rows, right], succ[rows, pos], pred[rows, next_pos] = (
                merged,
                sentinel,
                next_pos,
                pos,
            )
            changed = np.stack([pred[rows, pos], pos, right])
            nodes = width + changed
            tree[rows, nodes] = (
                self._rank_of(ids[rows, changed], ids[rows, succ[rows, changed]])
                * width
                + changed
            )
            for _ in level_starts:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(
                    tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1]
                )
        packed = ids[ids != sentinel].astype(np.int32).tobytes()
        ends = (4 * (ids != sentinel).sum(axis=1).cumsum()).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token formed by each pair of ids, or the sentinel rank if there is none."""
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._none
        )


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add a `token_ids` column encoding the full text, without special tokens. Does not shuffle.

    Null or empty text produces no tokens. Rows are encoded independently, so duplicate rows get identical ids
    and empty input produces empty output.
    """
    return docs.withColumn(
        "token_ids",
        map_values(
            to_valid_text(text), "array<int>", lambda: _make_encoder(vocabulary)
        ),
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. Null ids produce no bytes; unknown ids raise an error."""
    ids = F.coalesce(F.col(token_ids).cast("array<int>"), F.array())
    tokens = vocabulary.tokens
    return docs.withColumn(
        "decoded", map_values(ids, "binary", lambda: _make_decoder(tokens))
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two."""

    def make_round_trip_fn() -> BatchFunction:
        encoder = _make_encoder(vocabulary)
        decoder = _make_decoder(vocabulary.tokens)
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder(ids)], ["token_ids", "decoded"]
        )

    return expand_struct(
        docs,
        map_values(
            to_valid_text(text),
            "token_ids array<int>, decoded binary",
            make_round_trip_fn,
        ),
    )


def _make_encoder(vocabulary: Vocabulary) -> BatchFunction:
    pattern, cache, cached_bytes = regex.compile(vocabulary.pattern), {}, 0

    def encode_blocks(blocks: list[list[str]]) -> list[bytes]:
        nonlocal cached_bytes
        if cached_bytes > CACHE_BYTES:
            cache.clear()
            cached_bytes = 0
        encoded = vocabulary.encode_pieces(set().union(*blocks).difference(cache))
        cache.update(encoded)
        cached_bytes += (
            CACHE_ENTRY_BYTES * len(encoded)
            + sum(map(len, encoded))
            + sum(map(len, encoded.values()))
        )
        return [b"".join(map(cache.get, pieces)) for pieces in blocks]

    def encode_long_text(text: str) -> bytes:
        blocks = groupby(
            pattern.finditer(text, concurrent=False),
            lambda match: match.start() // BLOCK_CHARS,
        )
        return b"".join(
            encode_blocks([[match[0] for match in matches]])[0] for _, matches in blocks
        )

    def encode_batch(batch: pa.Array) -> pa.Array:
        texts = to_object_array(batch)
        short_ids = iter(
            encode_blocks(
                [
                    pattern.findall(text, concurrent=False)
                    for text in texts
                    if len(text) <= BLOCK_CHARS
                ]
            )
        )
        packed = (
            next(short_ids) if len(text) <= BLOCK_CHARS else encode_long_text(text)
            for text in texts
        )
        return to_list_array([np.frombuffer(ids, np.int32) for ids in packed], np.int32)

    return encode_batch


def _make_decoder(tokens: list[bytes]) -> BatchFunction:
    id_to_token = pa.array(tokens, pa.binary())
    return lambda ids: pc.binary_join(
        replace_list_values(ids, id_to_token.take(ids.flatten()).fill_null(b"")), b""
    )
