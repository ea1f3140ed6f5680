from __future__ import annotations

import json
import math
import zlib
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextbuy.llm import jobs, recipe
from nextbuy.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from nextbuy.llm.tokenizing import (
    Encoder,
    tokenize_into_pieces,
    tokenize_into_ordered_pieces,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

TOKENIZER_FILE = recipe.tokenizer_path(recipe.PACKING_TOKENIZER)


def reference_pieces(
    documents, capacity: int, tokenizer_file: str = TOKENIZER_FILE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def collect_validated_sequences(packed: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence ID, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@pytest.fixture(scope="module")
def encoders():
    return Encoder(Path(TOKENIZER_FILE).read_text()), Tokenizer.from_file(
        TOKENIZER_FILE
    )


_TEXT_FRAGMENTS = [
    *"aZéß漢🙂×1²'.|<\x00\x1c\x85\xa0  \t\n",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, tokenizer = encoders
    ids, offsets = word_encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_custom_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(Path(TOKENIZER_FILE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    documents = list(enumerate(["one,two.three", *EDGE_CASE_TEXTS]))
    tokenizer_file = str(tmp_path / "other.json")
    pieces = tokenize_into_pieces(make_corpus(spark, documents), tokenizer_file, 2, 8)
    assert_rows_equal(pieces, reference_pieces(documents, 8, tokenizer_file))


def test_swapping_shortest_piece_for_pair_uses_fewer_bins_than_first_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    bins = [
        sorted(lengths[piece] for piece in pieces)
        for pieces in best_two_fit(lengths, 10)
    ]
    assert bins == [[2, 3, 5], [2, 4, 4]]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_every_piece_is_packed_once_within_capacity(lengths):
    bins = list(best_two_fit(lengths, 20))
    assert sorted(piece for pieces in bins for piece in pieces) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[piece] for piece in pieces) <= 20 for pieces in bins)


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(unpacked.pop(unpacked.index(length)))
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            current_bin += [
                unpacked.pop(unpacked.index(length)) for length in best_pair
            ]
        bins.append(current_bin)
    return bins


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_two_fit_matches_reference_implementation(lengths):
    bins = [
        [lengths[piece] for piece in pieces] for pieces in best_two_fit(lengths, 20)
    ]
    assert bins == reference_best_two_fit(lengths, 20)


def test_packing_is_independent_of_row_order_and_partitioning(spark):
    def pack_and_collect(pieces, **options) -> list:
        sequences = collect_validated_sequences(
            pack_pieces(pieces, 20, **options).collect(), 20
        ).values()
        return sorted(
            [(piece.length, piece.key) for piece in sequence] for sequence in sequences
        )

    pieces = spark.range(300).selectExpr(
        "id AS key", "pmod(hash(id), 20) + 1 AS length"
    )
    with_duplicates = pieces.union(pieces.filter("key < 40")).selectExpr(
        "*", "map(1, key) AS extra"
    )
    shuffled = with_duplicates.repartition(3).sortWithinPartitions("length")
    assert pack_and_collect(with_duplicates, pieces_per_shard=50) == pack_and_collect(
        shuffled, pieces_per_shard=50
    )
    expected = reference_best_two_fit([row.length for row in pieces.collect()], 20)
    assert sorted(
        [length for length, _ in sequence] for sequence in pack_and_collect(pieces)
    ) == sorted(expected)


def test_sequences_preserve_file_order_and_contain_no_duplicate_pieces(spark, tmp_path):
    documents = [(n % 60, " a" * (n % 60 // 3)) for n in range(120)]
    for part, (start, stop) in enumerate([(0, 10), (10, 90), (90, 120)]):
        columns = dict(zip(["doc_id", "text"], zip(*documents[start:stop])))
        pq.write_table(pa.table(columns), tmp_path / f"part-{9 + part}.parquet")
    pieces = tokenize_into_ordered_pieces(
        spark.read.parquet(str(tmp_path)), TOKENIZER_FILE, 2, 16
    )
    for shard_size in (30, 1000):
        packed = (
            pack_pieces(pieces, 16, shard_size, "position")
            .orderBy("position")
            .collect()
        )
        assert [tuple(row)[:5] for row in packed] == reference_pieces(documents, 16)
        rank = {
            row.position: n for n, row in enumerate(r for r in packed if r.length < 16)
        }
        for sequence_id, sequence in collect_validated_sequences(packed, 16).items():
            assert sequence_id == sequence[0].position
            assert len({piece[:2] for piece in sequence}) == len(sequence)
            assert (
                np.ptp([rank.get(piece.position, 0) for piece in sequence]) < shard_size
            )


def test_sample_pieces_match_tokenizer_and_pack_near_optimally(spark, data_root):
    documents = read_sample_rows(f"{data_root}/sf0.01", "documents", "doc_id", "text")
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in reference_pieces(documents, 1024)
    ]
    packed = jobs.sequence_packing(spark, f"{data_root}/sf0.01")
    assert_rows_equal(packed.drop("sequence_id", "offset"), expected)
    min_sequences = math.ceil(sum(piece[3] for piece in expected) / 1024)
    assert (
        len(collect_validated_sequences(packed.collect(), 1024)) <= 1.01 * min_sequences
    )


def test_packs_and_assembles_edge_case_rows_across_shards(spark, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        generate_text(0, 20_000),
    ]
    documents = [
        *enumerate(texts + [generate_text(n, n % 7) for n in range(60)]),
        (None, "x"),
        (3, "x"),
    ]
    pieces = with_clashing_columns(
        tokenize_into_pieces(make_corpus(spark, documents), TOKENIZER_FILE, 2, 16)
    )
    packed = pack_pieces(pieces, 16, pieces_per_shard=20)
    actual = packed.select("doc_id", "piece", "start", "length", "ids")
    assert_rows_equal(actual, reference_pieces(documents, 16))
    expected = [
        (
            sequence_id,
            b"".join(p.ids for p in sequence),
            [p.doc_id for p in sequence],
            [p.offset for p in sequence],
        )
        for sequence_id, sequence in collect_validated_sequences(
            packed.collect(), 16
        ).items()
    ]
    assert_rows_equal(assemble_sequences(packed), expected)
    assert pack_pieces(
        tokenize_into_pieces(make_corpus(spark, []), TOKENIZER_FILE, 2)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 16"):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), 16)
