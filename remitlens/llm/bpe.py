"""Byte-pair encoding and decoding with a pair occurrence index.

Naive BPE rescans each word for its best pair after every merge. This implementation stores the distinct words
of a batch in a single linked list of symbols and indexes the positions of every mergeable pair.
Merges are applied in ascending rank order, each to all its positions at once, and only the pairs adjacent
to a merge are reindexed.
"""

import heapq
import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitlens.functions.columns import ColumnOrName
from remitlens.llm.batches import (
    Kernel,
    WordCache,
    Words,
    apply_arrow_kernel,
    from_bytes,
    join_segments,
    lengths_to_offsets,
    to_bytes,
)
from remitlens.llm.columns import sanitize_utf8

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Token ids are packed into binary values as little-endian uint32, the layout that trainers memory-map.
ID_TYPE = np.dtype("<u4")

# Each rank takes a fixed number of array operations, so large batches amortize the overhead.
_BATCH_BYTES = 8 * 1024**2

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# These characters behave the same in all Unicode versions and are unchanged by NFC normalization.
_PLAIN_WORD = r"^[\x{21}-\x{7E}\x{A1}-\x{24F}]*$"

_SENTINEL = -1


class MergeTable:
    """Rank lookup table for ``(left, right, merged)`` rules, given in rank order with ids below ``tokens``.

    Uses row-displacement perfect hashing: each left id is assigned an offset at which its row of right ids
    does not collide with any other row.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]], tokens: int):
        self.rules = np.array(rules, np.int32)
        self._left, self._right, merged = self.rules.T.copy()
        ranks = np.arange(len(rules))
        creation_ranks = np.full(tokens, _SENTINEL)
        creation_ranks[merged] = ranks
        if (creation_ranks[self.rules[:, :2]].max(axis=1) >= ranks).any():
            raise ValueError(
                "a merge uses a token that a later merge makes, so ranks cannot be applied in order"
            )

        self._table = np.zeros(
            8 << len(rules).bit_length(), np.min_scalar_type(len(rules))
        )
        self._offsets = np.zeros(tokens, np.int32)
        occupied = np.zeros(len(self._table), bool)
        rng = np.random.default_rng(0)
        by_left = self._left.argsort()
        for row in sorted(
            np.split(by_left, np.flatnonzero(np.diff(self._left[by_left])) + 1),
            key=len,
            reverse=True,
        ):
            while occupied[
                slots := self._slots(self._left[row], self._right[row])
            ].any():
                self._offsets[self._left[row[0]]] = rng.integers(len(self._table))
            occupied[slots], self._table[slots] = True, row

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the pairs that match a merge rule."""
        ranks = self._table.take(self._slots(left, right))
        matches = (
            (self._left.take(ranks) == left) & (self._right.take(ranks) == right)
        ).nonzero()[0]
        return matches, ranks.take(matches)

    def _slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self._offsets.take(left) + right) & (len(self._table) - 1)


class Vocabulary:
    """A lower-casing byte-level BPE vocabulary with word ends, read from a file of the tokenizers library.

    ``path`` is read by the submitting process only, and defaults to a file in the folder ``$TOKENIZER_DIR``.
    """

    def __init__(self, path: str | os.PathLike | None = None):
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        model = spec["model"]
        word_suffix = spec["model"].get("end_of_word_suffix")
        if (
            not word_suffix
            or spec["decoder"]
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                "only lower-casing BPE vocabularies with word ends and no decoder are supported"
            )
        ids = model["vocab"]
        pre_tokenizer = spec["pre_tokenizer"]["pretokenizers"][0]

        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        self.byte_ids = np.array(
            [
                [ids[char + suffix] for char in _bytes_to_unicode()]
                for suffix in ("", word_suffix)
            ],
            np.int32,
        )
        rules = [
            (ids[left], ids[right], ids[left + right])
            for left, right in model["merges"]
        ]
        self.merges = MergeTable(rules, len(self.tokens))
        self.piece_pattern = pre_tokenizer["pattern"]["Regex"]
        empty_vocab = {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        self.splitter_json = json.dumps(
            spec | empty_vocab | {"pre_tokenizer": pre_tokenizer}
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids into space-separated tokens, skipping unknown ids."""
        data, offsets = to_bytes(encoded)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"token ids must take {ID_TYPE.itemsize} bytes each")
        ids = data.view(ID_TYPE)
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        return join_segments(
            tokens.drop_null(), valid_offsets[offsets // ID_TYPE.itemsize], " "
        )


class Encoder:
    """BPE encoder for one partition that caches each word's token ids across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = Tokenizer.from_str(vocabulary.splitter_json)
        self._piece_or_space = regex.compile(" |" + vocabulary.piece_pattern)
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = regex.compile(
            "(" + ("|".join(map(regex.escape, special_tokens)) or r"\b\B") + ")"
        )
        self._word_ids = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of packed token ids."""
        words = Words.of(texts)
        return join_segments(
            self._word_ids(words.distinct).take(words.codes), words.offsets, b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        has_special = pc.match_substring_regex(words, self._special.pattern)
        is_plain = pc.and_not(
            pc.match_substring_regex(words, _PLAIN_WORD), has_special
        ).to_numpy(zero_copy_only=False)
        pieces, counts = zip(
            self._split_plain(words.filter(is_plain)),
            self._split_any(words.filter(~is_plain)),
        )
        encoded = pa.concat_arrays(pieces).dictionary_encode()
        piece_ids = self._encode_pieces(encoded.dictionary).take(encoded.indices)
        word_ids = join_segments(
            piece_ids, lengths_to_offsets(np.concatenate(counts)), b""
        )
        return word_ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _split_plain(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize all words in one pass. Return the pieces, which merges never cross, and their count per word."""
        line = " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(self._piece_or_space.findall(line), pa.string())
        is_space = pc.equal(matches, " ").to_numpy(zero_copy_only=False)
        return (
            matches.filter(~is_space),
            np.diff(np.flatnonzero(is_space), prepend=-1) - 1,
        )

    def _split_any(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize like :meth:`_split_plain`, using the Unicode tables the vocabulary was built with."""
        normalize = self._splitter.normalizer.normalize_str
        split = self._splitter.pre_tokenizer.pre_tokenize_str

        def pre_tokenize(part: str) -> list[str]:
            return (
                [part]
                if part in self._vocabulary.special_ids
                else [piece for piece, _ in split(normalize(part))]
            )

        pieces = [
            [x for part in self._special.split(word) for x in pre_tokenize(part)]
            for word in words.to_pylist()
        ]
        piece_lists = pa.array(pieces, pa.list_(pa.string()))
        return piece_lists.flatten(), np.diff(piece_lists.offsets.to_numpy())

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = to_bytes(pieces)
        inner_ids, final_ids = self._vocabulary.byte_ids
        symbols = inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = final_ids[data[last_positions]]
        merged = PairIndex(symbols, last_positions, self._vocabulary.merges).merge_all()
        is_token = merged != _SENTINEL
        encoded = from_bytes(
            merged[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
        )
        for token, token_id in self._vocabulary.special_ids.items():
            encoded = pc.if_else(
                pc.equal(pieces, token), ids_to_bytes([token_id]), encoded
            )
        return encoded


class PairIndex:
    """A linked list of symbols with an index from each merge rank to the start positions of its pair.

    ``last_positions`` marks the last symbol of each piece. Pairs never cross these boundaries.
    """

    def __init__(
        self, symbols: np.ndarray, last_positions: np.ndarray, merges: MergeTable
    ):
        # Append a sentinel symbol that matches no merge rule; ``_SENTINEL`` links point to it.
        self._symbols = np.append(symbols, np.int32(_SENTINEL))
        positions = np.arange(len(self._symbols), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[last_positions] = self._next[_SENTINEL] = self._previous[
            last_positions + 1
        ] = _SENTINEL
        self._merges = merges
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(positions)

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with -1 replacing any symbol merged into its left neighbor."""
        while self._active:
            rank = heapq.heappop(self._active)
            self._merge(
                np.concatenate(self._positions.pop(rank)),
                *self._merges.rules[rank].tolist(),
            )
        return self._symbols[:-1]

    def _merge(self, starts: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols = self._symbols
        # Earlier merges leave stale positions in the index; drop them lazily when their rank is processed.
        starts = starts.compress(symbols.take(starts) == left)
        starts = starts.compress(symbols.take(self._next.take(starts)) == right)
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.sort(starts))
        right_positions = self._next.take(starts)
        next_positions = self._next.take(right_positions)
        symbols.put(starts, merged)
        symbols.put(right_positions, _SENTINEL)
        self._next.put(starts, next_positions)
        self._previous.put(next_positions, starts)
        prev_positions = self._previous.take(starts)
        self._enter(
            np.concatenate(
                [
                    starts,
                    prev_positions.compress(symbols.take(prev_positions) != merged),
                ]
            )
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other of the sorted ``starts`` in each run of equal symbols, leftmost first, to avoid overlaps."""
        indices = np.arange(len(starts))
        is_run_start = self._previous[starts] != np.roll(starts, 1)
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _enter(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs at ``starts`` by rank."""
        matches, ranks = self._merges.find(
            self._symbols.take(starts), self._symbols.take(self._next.take(starts))
        )
        if not len(matches):
            return
        order = ranks.argsort(kind="stable")
        ranks = ranks.take(order)
        starts = starts.take(matches).take(order)
        boundaries = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, begin, end in zip(
            ranks[boundaries].tolist(), boundaries, [*boundaries[1:], len(ranks)]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(starts[begin:end])


def encode(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Tokenize the full text into a binary ``ids`` column of packed ``ID_TYPE`` values. Null text yields no tokens.

    The ids match those of the ``tokenizers`` library with no special tokens added; special tokens already in the
    text map to their ids. If ``decoded`` is true, the output of :func:`decode` is added in the same pass.
    """

    def make_kernel() -> Kernel:
        encoder = Encoder(vocabulary)

        def kernel(texts: pa.Array) -> list[pa.Array]:
            ids = encoder(texts)
            return [ids, vocabulary.decode(ids)] if decoded else [ids]

        return kernel

    schema = "ids binary, decoded string" if decoded else "ids binary"
    return apply_arrow_kernel(
        df, sanitize_utf8(text_col), schema, make_kernel, _BATCH_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` column of space-separated tokens, keeping special tokens and skipping null or unknown ids."""
    input_col = F.coalesce(ids_col, F.lit(b""))
    return apply_arrow_kernel(
        df,
        input_col,
        "decoded string",
        lambda: lambda batch: [vocabulary.decode(batch)],
    )


def token_count(ids_col: ColumnOrName = "ids") -> Column:
    """Return the number of tokens in each value of a packed token id column."""
    return (F.octet_length(ids_col) / ID_TYPE.itemsize).cast("long")


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids to the packed binary format."""
    return np.asarray(ids, ID_TYPE).tobytes()


def ids_from_bytes(data: bytes) -> list[int]:
    """Deserialize token ids from the packed binary format."""
    return np.frombuffer(data, ID_TYPE).tolist()


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in a byte-level vocabulary, substituting for space and unprintable bytes."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(substitutes))
        for byte in range(256)
    ]
