"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    shiftleft,
    struct,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from nextbuy.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    expand_indices,
    flatten_bytes,
    select_id_and_text,
    to_python_list,
    slice_batches,
)
from nextbuy.llm.segments import SEGMENT_SLICE_BYTES, SegmentCache
from nextbuy.llm.words import in_range, is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_FIELDS = "piece int, start bigint, length bigint, ids binary"
_WORDS_PER_CALL = 512

# Bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33

# Letter lookup table for code points that take one or two bytes in UTF-8.
_IS_LETTER = np.array([chr(code).isalpha() for code in range(0x800)])


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split sequences longer than ``max_length``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only a document's first piece can be
    shorter than ``max_length``. ``tokenizer_file`` must be in the ``tokenizers`` library format.

    A null or empty text yields one piece containing ``eos_token_id``. Document ids are passed
    through, so rows with null or duplicate ids keep their pieces. Other columns are dropped, and
    empty input yields empty output. Each text is tokenized whole, so memory grows with its length.
    """
    if max_length < 1:
        raise ValueError(f"a piece must hold at least one token, not {max_length}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = select_id_and_text(docs, id_column, text_column)
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, ["text"], SEGMENT_SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id)
            sizes = np.diff(bounds) + 1
            doc_idx, piece_idx = expand_indices(-(-sizes // max_length))
            end = (sizes[doc_idx] - 1) % max_length + 1 + piece_idx * max_length
            start = np.maximum(end - max_length, 0)
            piece_tokens = to_binary_array(ids, sizes_to_bounds(end - start))
            metadata = (
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
            )
            yield pa.record_batch([*metadata, piece_tokens], schema.names)

    return texts.mapInArrow(tokenize_partition, schema)


def tokenize_into_ordered_pieces(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, max_length: int = 1024
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and add a ``position`` that increases in source file order.

    Spark does not read input splits in file order, so they are numbered through a broadcast lookup
    table. That table is no longer than the split list Spark already holds to plan the scan.
    """
    split_cols = input_file_name().alias("file"), input_file_block_start().alias(
        "first_byte"
    )
    with_split = docs.select("doc_id", "text", *split_cols)
    splits = (
        with_split.select(length("file").alias("n"), "file", "first_byte")
        .distinct()
        .toArrow()
    )
    splits = splits.sort_by([(name, "ascending") for name in splits.column_names])
    split_ids = docs.sparkSession.createDataFrame(
        splits.set_column(0, "n", [np.arange(len(splits))])
    )
    with_split_id = with_split.join(broadcast(split_ids), ["file", "first_byte"])
    keyed_docs = with_split_id.select(struct("doc_id", "n").alias("doc_id"), "text")
    pieces = tokenize_into_pieces(keyed_docs, tokenizer_file, eos_token_id, max_length)
    row_idx = monotonically_increasing_id() % (1 << _ROW_BITS)
    position = shiftleft("doc_id.n", _ROW_BITS) + row_idx
    return pieces.withColumns({"doc_id": col("doc_id.doc_id"), "position": position})


class Encoder:
    """Tokenizer wrapper that caches encodings per word when that cannot change the token ids.

    This is safe for plain byte-level BPE, which pre-tokenizes with a fixed regex before merging.
    All other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = is_plain_byte_level(json.loads(tokenizer_json))
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if self._by_word:
            encode = partial(_encode_words, tokenizer, _token_bytes(tokenizer))
        else:
            encode = partial(_encode_texts, tokenizer)
        self._memo = SegmentCache(encode, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        data, bounds = flatten_bytes(texts)
        splits = find_word_ends(data) if self._by_word else bounds[:0]
        for token in self._added:
            contains_token = pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
            if contains_token.any():
                splits = splits[
                    ~contains_token[np.searchsorted(bounds, splits, "right") - 1]
                ]
        encoded, segment_bounds = self._memo.results(data, bounds, splits)
        id_bytes, byte_bounds = flatten_bytes(encoded)
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            byte_bounds[segment_bounds] // TOKEN_ID_DTYPE.itemsize,
        )


def is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer is guaranteed to split.

    These are ASCII non-letters after a letter, and whitespace after a visible ASCII character.
    """
    offsets = (
        np.flatnonzero((data[2:] < 0x80) & ~in_range(data[2:] | 0x20, "a", "z")) + 2
    )
    lead = data[offsets - 2].astype(np.uint16)
    prev = data[offsets - 1]
    two_byte_code = np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | prev & 0x3F, 0)
    after_letter = _IS_LETTER[np.where(prev < 0x80, prev, two_byte_code)]
    return offsets[after_letter | (is_space(data[offsets]) & in_range(prev, "!", "~"))]


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: list[str]
) -> list[bytes]:
    """Encode words in batches, then use byte offsets to split the token ids by word."""
    flat_ids = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        [encoding] = tokenizer.encode_batch_fast(
            [words[start : start + _WORDS_PER_CALL]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        flat_ids += encoding.ids
    ids = np.array(flat_ids, TOKEN_ID_DTYPE)
    _, word_bounds = flatten_bytes(pa.array(words, pa.large_string()))
    id_bounds = np.searchsorted(sizes_to_bounds(token_bytes[ids]), word_bounds)
    return to_python_list(to_binary_array(ids, id_bounds))


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()
