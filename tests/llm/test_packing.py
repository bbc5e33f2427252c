import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from unittest.mock import patch

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from matinee.llm.jobs import TOKENIZER_FILE, pack_documents
from matinee.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
)
from matinee.llm.tokens import TOKEN_DTYPE, CachingEncoder, tokenise_into_pieces
from matinee.session import create_small_df
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpora import make_documents, prose

PIECES_SCHEMA = "doc_id long, piece int, length long"
CAPACITY = 30
TEXT_FRAGMENTS = [*"  \n\tab1.é😀\u00a0\u3000\x85\x1f", "'s", "'", "<|endoftext|>"]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return CachingEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def expected_pieces(doc_id, text):
    ids = np.array(
        [*tokenizer().encode(text, add_special_tokens=False).ids, 0], TOKEN_DTYPE
    )
    ends = range(len(ids), 0, -2048)[::-1]
    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())


def length_histogram(lengths):
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_pattern_lengths(patterns):
    return [
        length
        for contents, sequences, _ in patterns
        for length, count in contents
        for _ in range(count * sequences)
    ]


@cache
def fewest_sequences(lengths, rooms=()):
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    choices = [
        (*rooms[:i], space - first, *rooms[i + 1 :])
        for i, space in enumerate(rooms)
        if space >= first
    ]
    return min(
        fewest_sequences(rest, tuple(sorted(choice)))
        for choice in [*choices, (*rooms, CAPACITY - first)]
    )


def test_packs_all_pieces_contiguously_with_near_optimal_sequence_count(
    spark, corpus, texts
):
    result = pack_documents(spark, corpus).toArrow()
    expected = [piece for row in texts for piece in expected_pieces(*row)]
    assert_rows(
        result.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    seq_lens = defaultdict(int)
    for row in result.sort_by("offset").to_pylist():
        assert row["offset"] == seq_lens[row["sequence_id"]]
        seq_lens[row["sequence_id"]] += row["length"]
    assert all(n_tokens <= 2048 for n_tokens in seq_lens.values())
    assert (
        sorted(seq_lens) == list(range(len(seq_lens)))
        and len(seq_lens) <= sum(seq_lens.values()) / 2048 * 1.002 + 1
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@hypothesis.settings(deadline=None, max_examples=200)
@hypothesis.given(parts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)), min_size=1))
def test_caching_encoder_matches_tokenizer(name, parts):
    strings = ["".join(fragments) for fragments in parts]
    ids, ends = encoder(name).encode(pa.array(strings))
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in strings
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, ends[:-1])] == expected


def test_cached_words_are_reused_with_different_punctuation():
    caching_encoder = CachingEncoder(tokenizer().to_str())
    text = "tea, cake.\ntea.\ncake, tea"
    caching_encoder.encode(pa.array(["tea tea", "cake cake", ",", ".", "\n"]))
    with patch.object(caching_encoder, "_tokenizer", None):
        ids, _ = caching_encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("content", ["a.", "ab", "\nb", "b\n", ".1"])
@pytest.mark.parametrize("option", ["normalized", "single_word", "lstrip"])
def test_text_splitting_respects_added_tokens(content, option):
    extended_tokenizer = Tokenizer.from_file(tokenizer_path())
    extended_tokenizer.add_tokens([AddedToken(content, **{option: True})])
    strings = list(
        map("".join, np.random.default_rng(0).choice([*"aabb1._' \n\né"], (2_000, 8)))
    )
    ids, ends = CachingEncoder(extended_tokenizer.to_str()).encode(pa.array(strings))
    expected = [
        extended_tokenizer.encode(text, add_special_tokens=False).ids
        for text in strings
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, ends[:-1])] == expected


@hypothesis.settings(deadline=None, max_examples=500)
@hypothesis.given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 14), max_size=9))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    fixed, counts = reduce_by_dominance(length_histogram(lengths))
    remaining = np.repeat(np.arange(CAPACITY + 1), counts).tolist()
    assert Counter(expand_pattern_lengths(fixed) + remaining) == Counter(
        lengths
    ) and all(pattern.room >= 0 for pattern in fixed)
    optimum = fewest_sequences(tuple(sorted(lengths, reverse=True)))
    assert (
        sum(pattern.sequences for pattern in fixed)
        + fewest_sequences(tuple(remaining[::-1]))
        == optimum
    )


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, counts = reduce_by_dominance(
        length_histogram([28, 20, 20, 10, 10, 13, 9, 8])
    )
    assert [sorted(expand_pattern_lengths([pattern])) for pattern in fixed] == [
        [28],
        [10, 10, 20, 20],
        [8, 9, 13],
    ]
    assert not counts.any()


@hypothesis.given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=CAPACITY
        )
        if best_fit < CAPACITY:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    patterns = best_fit_decreasing(length_histogram(lengths))
    assert sorted(
        pattern.room for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(free_space)
    assert Counter(expand_pattern_lengths(patterns)) == Counter(lengths)


def test_assembled_sequences_decode_to_original_texts(spark):
    strings = [prose(seed, 3 + seed) for seed in range(20)]
    pieces = tokenise_into_pieces(
        make_documents(spark, strings), tokenizer_path(), capacity=128
    )
    decoded = {}
    for row in assemble_sequences(pack_pieces(pieces, capacity=128)).collect():
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, TOKEN_DTYPE), np.cumsum(row.lengths)),
        ):
            decoded[doc_id] = tokenizer().decode(ids[:-1].tolist())
    assert decoded == dict(enumerate(strings))


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    pieces = create_small_df(
        spark, [(i, 0, 7 if i % 3 else i % 30 + 1) for i in range(3000)], PIECES_SCHEMA
    )
    wide_df = pieces.selectExpr(
        "*", *(f"1 AS {name}" for name in ("row", "part", "first", "size", "offset"))
    )
    repacked = pack_pieces(wide_df.repartition(5), capacity=CAPACITY).select(
        *pieces.columns, "sequence_id", "offset"
    )
    assert to_sorted_rows(pack_pieces(pieces, capacity=CAPACITY)) == to_sorted_rows(
        repacked
    )


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(
            create_small_df(spark, [(1, 0, length)], PIECES_SCHEMA), capacity=CAPACITY
        )
