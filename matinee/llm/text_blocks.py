"""Flat NumPy representations of the texts in an Arrow batch, for vectorised word-level processing."""

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from matinee.llm.corpus import text_or_empty

MAX_BLOCK_TEXTS = 2**12
_BLOCK_BYTES = 2**19
# Maps each byte to its normalised value, or to 0 if it is a term delimiter.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class Words(NamedTuple):
    """A block's words in order: text index (``owner``), byte length (``size``) and ``distinct`` index (``code``)."""

    owner: np.ndarray
    size: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 32-bit hash of each word. Unlike dictionary codes, hashes are stable across blocks."""
        return np.fromiter(
            map(xxhash.xxh32_intdigest, self.distinct.to_numpy(False)), np.uint32
        )[self.code]

    def long_hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word, wide enough to use as its identifier."""
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, self.distinct.to_numpy(False)), np.uint64
        )
        return hashes.view(np.int64)[self.code]

    def stems(self, size: int) -> "Words":
        """Return the first ``size`` bytes of each word, skipping shorter words."""
        long_enough = self.size >= size
        encoded = pc.binary_slice(self.distinct, 0, size).dictionary_encode()
        codes = np.asarray(encoded.indices, np.int64)[self.code[long_enough]]
        return Words(
            self.owner[long_enough],
            np.full(len(codes), size),
            codes,
            encoded.dictionary,
        )


class TextBlock:
    """Concatenated texts, each terminated by a newline so that no word or line crosses a text boundary."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        self.bytes, self.bounds = flatten_to_bytes(self.texts)

    def __len__(self) -> int:
        return len(self.texts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each of the byte ``positions``, which must be in ascending order."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds))
        )

    def tally(self, text_indices: np.ndarray) -> np.ndarray:
        """Count the occurrences of each text's index in ``text_indices``."""
        return np.bincount(text_indices, minlength=len(self))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int64)

    @cached_property
    def in_word(self) -> np.ndarray:
        """Boolean mask of the bytes that are not ASCII whitespace."""
        return (self.bytes != ord(" ")) & (
            (self.bytes < ord("\t")) | (self.bytes > ord("\r"))
        )

    @cached_property
    def words(self) -> Words:
        """Words split on ASCII whitespace, without normalisation."""
        return self.split(self.bytes, self.in_word)

    @cached_property
    def spelling(self) -> np.ndarray:
        """Normalised bytes, with A-Z lowercased and non-alphanumeric ASCII characters replaced by 0."""
        return np.frombuffer(
            self.bytes.tobytes().translate(_NORMALISATION_TABLE), np.uint8
        )

    @cached_property
    def terms(self) -> Words:
        """Words split on non-alphanumeric ASCII characters, with A-Z lowercased."""
        return self.split(self.spelling, self.spelling > 0)

    def split(self, data: np.ndarray, word_mask: np.ndarray) -> Words:
        """Split ``data`` into words, one per run of bytes selected by ``word_mask``, which must exclude newlines."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2]
        sizes = boundaries[1::2] - boundaries[::2]
        encoded = split_bytes(
            data[word_mask], np.append(0, np.cumsum(sizes))
        ).dictionary_encode()
        return Words(
            self.owners(starts),
            sizes,
            np.asarray(encoded.indices, np.int64),
            encoded.dictionary,
        )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null ``texts``, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a column into slices of whole texts that start within ``target_bytes`` of each other."""
    lengths = (
        np.asarray(pc.binary_length(texts), np.int64) + _BLOCK_BYTES // MAX_BLOCK_TEXTS
    )
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // target_bytes, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def measure_texts(
    compute_metrics: Callable[[TextBlock], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
) -> Column:
    """Apply ``compute_metrics`` to each block of texts and return one struct of type ``schema`` per document."""

    @arrow_udf(schema)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        blocks = (
            TextBlock(texts[row_slice])
            for row_slice in slices_by_size(texts, _BLOCK_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(compute_metrics(block)).to_struct_array()
                for block in blocks
            ]
        )

    # The UDF is deterministic. Marking it nondeterministic stops Spark re-evaluating it for a filter on its result.
    return metrics_udf.asNondeterministic()(make_valid_utf8(text_or_empty()))
