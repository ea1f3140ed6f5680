"""A common encode/decode interface for byte-level BPE and SentencePiece tokenizers.

No special tokens or prefixes are added. Special token strings in the input are read as plain text.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nextbuy.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    flatten_bytes,
    to_python_list,
)
from nextbuy.llm.tokenizing import is_plain_byte_level, find_word_ends

_SEGMENTS_PER_CALL = 512
_MAX_REMEMBERED_BYTES = 10 << 20

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Serialized protobuf for "normalizer_spec { add_dummy_prefix: false }", appended to a model.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Vocabulary(ABC):
    def __init__(self, token_bytes: Sequence[bytes]) -> None:
        self._token_bytes = pa.array(token_bytes, pa.large_binary())
        self.token_sizes = np.array(list(map(len, token_bytes)))
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))

    def __len__(self) -> int:
        return len(self.token_sizes)

    @staticmethod
    def of(content: bytes) -> Vocabulary:
        """Load a vocabulary from a ``tokenizers`` byte-level BPE file or a SentencePiece model."""
        return (
            _ByteLevelVocabulary(content)
            if content.startswith(b"{")
            else _SentencePieceVocabulary(content)
        )

    @abstractmethod
    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes before which a split leaves the token ids unchanged."""

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and the bounds of each segment, caching recent segments."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._known, self._known_ids = self._known[:0], self._known_ids[:0]
        cache_idx = pc.index_in(segments, self._known).fill_null(-1).to_numpy().copy()
        uncached = segments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached))
        starts = range(0, len(uncached), _SEGMENTS_PER_CALL)
        batches = [
            self._encode(uncached[start : start + _SEGMENTS_PER_CALL])
            for start in starts
        ]
        new_ids = [
            pa.LargeListArray.from_arrays(bounds, ids) for ids, bounds in batches
        ]
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        encoded = self._known_ids.take(cache_idx)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each segment's token ids to bytes."""
        data, token_bounds = flatten_bytes(self._token_bytes.take(ids))
        return to_binary_array(data, token_bounds[bounds])

    @abstractmethod
    def _encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a small batch of uncached segments, with the same output format as ``encode``."""


class _ByteLevelVocabulary(Vocabulary):
    def __init__(self, content: bytes) -> None:
        config = json.loads(content) | {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
        }
        if not is_plain_byte_level(config):
            raise ValueError(
                "a JSON tokenizer must be plain byte-level BPE to be aligned"
            )
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
        )
        tokens = (
            id_to_token.get(i, "").translate(byte_decoder)
            for i in range(max(id_to_token) + 1)
        )
        super().__init__([token.encode("latin-1", "replace") for token in tokens])

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        splits = np.zeros(len(data), bool)
        splits[find_word_ends(data)] = True
        # A newline between two visible characters is always a separate token.
        splits[1:] |= (
            splits[:-1] & (data[:-1] == ord("\n")) & (data[1:].view(np.int8) > ord(" "))
        )
        return splits

    def _encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        [encoding] = self._tokenizer.encode_batch_fast(
            [to_python_list(segments)], is_pretokenized=True, add_special_tokens=False
        )
        ids, (_, byte_bounds) = np.array(encoding.ids, np.int32), flatten_bytes(
            segments
        )
        return ids, np.searchsorted(sizes_to_bounds(self.token_sizes[ids]), byte_bounds)


class _SentencePieceVocabulary(Vocabulary):
    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content + _NO_DUMMY_PREFIX)
        super().__init__(list(map(self._bytes_of, range(self._model.get_piece_size()))))
        data, bounds = flatten_bytes(self._token_bytes)
        self._is_within_a_piece = np.zeros(1 << 16, bool)
        self._is_within_a_piece[np.delete(_byte_pairs(data), bounds[1:-1] - 1)] = True

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        is_char_start = data >> 6 != 0b10
        is_char_start[1:] &= ~self._is_within_a_piece[_byte_pairs(data)]
        return is_char_start

    def _encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._model.encode(to_python_list(segments), num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), np.int32), sizes_to_bounds(
            list(map(len, encoded))
        )

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
