import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from darkhours.llm import jobs, packing
from darkhours.llm.tokenization import Encoder, pack_token_ids
from tests.llm.corpora import edge_case_rows, table, row_multiset

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary"


@pytest.fixture(scope="module")
def tokenize(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def validated_sequence_lengths(pieces, capacity):
    """Return each sequence's token count, asserting its pieces are contiguous and fit the capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@given(st.lists(st.integers(1, 20), max_size=60))
@settings(deadline=None, database=None)
def test_first_fit_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert packing.first_fit(sizes, 20) == expected


def test_first_fit_rejects_oversized_piece():
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.first_fit([21], 20)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(tokenizer_dir, name):
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encode = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(3)
    fragments = [
        *map(chr, range(0x180)),
        *" " * 60,
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    fragments += [
        "J̌",
        "́",
        "ΟΔΟΣ",
        "字",
        "😀",
        " ",
        "　",
        "word",
        "it's",
        "x" * 80,
    ] * 5
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text.encode()) == pack_token_ids(expected), ascii(text)


def test_sample_tokens_are_packed_exactly_once_with_low_padding(
    spark, sample_dir, tokenize
):
    expected = []
    for doc_id, text, *_ in jobs.read_table(spark, sample_dir, "documents").collect():
        ids = tokenize(text)
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(pack_token_ids(piece)), len(ids))
            )
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert row_multiset(piece[:5] for piece in pieces) == row_multiset(expected)
    lengths = validated_sequence_lengths(pieces, 4096)
    assert len(lengths) <= sum(lengths) // 4096 + 2


def test_grouped_packing_is_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(4)
    rows = [(n, 0, rng.randint(1, 60), b"") for n in range(2000)]
    baseline, reordered = (
        packing.pack_pieces(
            table(spark, input_rows, PIECES_SCHEMA).repartition(num_partitions),
            100,
            100,
        ).collect()
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert row_multiset(baseline) == row_multiset(reordered)
    assert np.mean(validated_sequence_lengths(baseline, 100)) > 98


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [
        (n, 0, size, pack_token_ids([n] * size)) for n, size in ((1, 6), (2, 1), (3, 4))
    ]
    packed_df = packing.pack_pieces(table(spark, rows, PIECES_SCHEMA), 8)
    sequences = packing.assemble_sequences(packed_df, pad_id=9, capacity=8).collect()
    assert {row.ids: [piece.doc_id for piece in row.pieces] for row in sequences} == {
        pack_token_ids([1, 1, 1, 1, 1, 1, 2, 9]): [1, 2],
        pack_token_ids([3, 3, 3, 3]): [3],
    }


def test_packing_handles_edge_cases_and_empty_input(odd, nothing, tokenize):
    pieces = packing.pack_pieces(jobs.tokenize_documents(odd)).collect()
    validated_sequence_lengths(pieces, 4096)
    assert row_multiset(
        (piece.doc_id, piece.start, piece.ids) for piece in pieces
    ) == row_multiset(
        (doc_id, start, pack_token_ids(ids[start : start + 4096]))
        for doc_id, ids in (
            (doc_id, tokenize(text)) for doc_id, text in edge_case_rows()
        )
        for start in range(0, len(ids), 4096)
    )
    assert not row_multiset(packing.pack_pieces(jobs.tokenize_documents(nothing)))
