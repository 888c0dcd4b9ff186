"""Tests for tokenization, sequence planning and packing."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import table
from wattmix.llm import packing, queries
from wattmix.llm.corpus import read_documents
from wattmix.llm.packing_plan import plan_sequences
from wattmix.llm.tokens import TOKEN_ID_DTYPE, load_encoder, get_tokenizer_path

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZ9.'é漢😀", "  ", "'s", "the"]
FRAGMENTS += ["[", "]", "[ ]", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return load_encoder(path), Tokenizer.from_file(path)


def compute_expected_pieces(rows, max_length):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text, *_ in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0],
            TOKEN_ID_DTYPE,
        )
        boundaries = [
            0,
            *range(len(ids) % max_length or max_length, len(ids) + 1, max_length),
        ]
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def sequence_lengths(pieces):
    lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(max_examples=500, deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts, num_half_empty = Counter(), 0
    for pieces, num_sequences in plan_sequences(counts, 40):
        assert 0 < sum(pieces.elements()) <= 40 and num_sequences > 0
        assigned_counts.update(
            {length: count * num_sequences for length, count in pieces.items()}
        )
        num_half_empty += num_sequences * (sum(pieces.elements()) <= 20)
    assert assigned_counts == counts and num_half_empty <= 1


@pytest.mark.parametrize(
    "lengths",
    [[40, 40, 30, 30, 30, 30], [52, 52, 17, 17, 16, 16, 15, 15]],
    ids=["pair", "triple"],
)
def test_complementary_lengths_fill_gaps_missed_by_best_fit(lengths):
    assert (
        sum(pattern.sequences for pattern in plan_sequences(Counter(lengths), 100)) == 2
    )


def test_plan_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_sequences({9: 1}, 8)


def test_sample_corpus_packs_into_near_minimal_sequence_count(spark, medium_dir):
    actual = queries.packed_pieces(spark, medium_dir).collect()
    expected = list(
        compute_expected_pieces(read_documents(spark, medium_dir).collect(), 2048)
    )
    assert sorted(row[:5] for row in actual) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    lengths = sequence_lengths(actual)
    assert max(lengths) == 2048 and len(lengths) <= -(-sum(lengths) // 2048) + 1


def test_edge_case_rows_round_trip_through_assembled_sequences(odd_docs):
    packed_df = packing.pack_documents(odd_docs, get_tokenizer_path(), 256)
    pieces = packed_df.collect()
    assert max(sequence_lengths(pieces)) == 256
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    recovered = Counter()
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        recovered[
            *row[:4], sequence.ids[4 * row.offset : 4 * (row.offset + row.length)]
        ] += 1
    assert recovered == Counter(compute_expected_pieces(EDGE_CASE_ROWS, 256))


def test_skewed_lengths_are_packed_without_gaps(crowded):
    rows = [(n, 0, 3 if n % 4 else 1) for n in range(2000)]
    packed_df = packing.pack_pieces(
        table(crowded, "doc_id bigint, piece int, length int", rows), 10
    )
    assert sequence_lengths(packed_df.collect()) == [10] * 500
