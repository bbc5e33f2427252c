"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from matinee.functions.batches import positions_within_runs, to_list_array
from matinee.llm.corpus import repartition_if_small, text_or_empty
from matinee.llm.text_blocks import split_bytes, flatten_to_bytes, slices_by_size

TOKEN_DTYPE = np.dtype("<u4")

_BLOCK_BYTES = 2**22
_CHUNKS_PER_CALL = 2**10
_CACHE_BYTES = 2**25
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). Every piece after a document's first has exactly ``capacity`` tokens. Null or empty
    text yields one piece containing the end token. Rows are processed independently, even with null or duplicate ids.

    ``tokenizer_file`` is a JSON file in the `tokenizers` format. Executors do not need access to it.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(broadcast_tokenizer.value)
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], _BLOCK_BYTES):
                ids, end_offsets = encoder.encode(batch["text"][row_slice])
                token_counts = np.diff(end_offsets, prepend=0) + 1
                text_indices = np.repeat(
                    np.arange(len(token_counts)), (token_counts - 1) // capacity + 1
                )
                piece = positions_within_runs(text_indices)
                end = (token_counts[text_indices] - 1) % capacity + 1 + piece * capacity
                length = np.minimum(end, capacity)
                packed = np.insert(ids, end_offsets, end_id).view(np.uint8)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(text_indices),
                        "piece": piece.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": split_bytes(
                            packed,
                            np.append(0, np.cumsum(length)) * TOKEN_DTYPE.itemsize,
                        ).cast(pa.binary()),
                    }
                )

    columns = col("doc_id").cast("long").alias("doc_id"), make_valid_utf8(
        text_or_empty()
    ).alias("text")
    texts = repartition_if_small(docs).select(*columns)
    return texts.mapInArrow(
        tokenise_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word, with the same output as tokenising whole texts.

    A byte-level tokenizer always splits at a space before a word, on both sides of a newline before a word, and at
    the end of an alphanumeric run. Texts are chunked at these boundaries, so a word still hits the cache next to
    different punctuation. For any other tokenizer, each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word, self._ends_word = _word_boundary_masks(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the end offset of each text."""
        data, text_offsets = flatten_to_bytes(texts)
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(data)] = self._ends_word[byte_pairs]
        starts_word = np.append(self._starts_word[byte_pairs], False)
        # Trailing whitespace in one text must not be attached to the first word of the next.
        starts_word[text_offsets - 1] = False
        starts = np.flatnonzero(starts_word)
        is_boundary[starts] = True
        is_boundary[starts[data[starts] == ord("\n")] + 1] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        if self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        n_cached = len(self._chunks)
        # Dictionary codes are assigned in order of first appearance, so cached chunks keep their codes.
        encoded = pa.concat_arrays(
            [self._chunks, split_bytes(data, chunk_offsets)]
        ).dictionary_encode()
        self._chunks = encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, *self._tokenise(self._chunks[n_cached:])]
        )
        ids_by_chunk = self._ids.take(encoded.indices[n_cached:])
        return (
            np.asarray(ids_by_chunk.values, TOKEN_DTYPE),
            np.asarray(ids_by_chunk.offsets, np.int64)[
                np.searchsorted(chunk_offsets, text_offsets[1:])
            ],
        )

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _tokenise(self, chunks: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            words = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(words)
            )
            yield to_list_array(np.array(encoding.ids, TOKEN_DTYPE), token_counts)


def _word_boundary_masks(tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Return two byte-pair masks of splits that preserve token ids: before the pair, and between its two bytes."""
    pre_tokenizer = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    start_mask, end_mask = np.zeros((2, 256, 256), bool)
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        is_byte_level
        and tokenizer.normalizer is None
        and not any(token.rstrip or " " in token.content for token in added_tokens)
    ):
        start_mask[ord(" "), ord("!") :] = True
        start_mask[ord("\n"), ord("!") :] = not any(
            "\n" in token.content for token in added_tokens
        )
        start_mask[
            :,
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ],
        ] = False
        if not any(token.single_word for token in added_tokens):
            is_alnum = np.array([chr(byte).isalnum() for byte in range(128)])
            end_mask[:128, :128] = np.outer(is_alnum, ~is_alnum)
        for token in added_tokens:
            for pair in pairwise(token.content.encode()):
                end_mask[pair] = False
    return start_mask.ravel(), end_mask.ravel()
