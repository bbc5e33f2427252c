"""Hashed word and character n-gram features, and bounded sampling of labelled rows for training linear models."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from matinee.functions.batches import to_list_array
from matinee.llm.corpus import text_or_empty
from matinee.llm.text_blocks import TextBlock, measure_texts
from matinee.operators.ranking import top_per_group

_BUCKET_BITS = 17
_NGRAM_FAMILIES = 4
_STRIP_ROWS = 64
_SAMPLE_PARTS = 16
_MULTIPLIER = np.uint32(0x9E3779B1)

N_FEATURES = _NGRAM_FAMILIES << _BUCKET_BITS


class NgramConfig(NamedTuple):
    """Settings for the features extracted in addition to word unigrams and bigrams.

    ``characters`` is the character n-gram length. ``stems`` lists word prefix lengths in bytes, which let inflected
    forms of a word share a feature. With ``ignore_style``, unigrams and stems ignore case and punctuation.
    """

    characters: int
    stems: tuple[int, ...] = ()
    ignore_style: bool = False


class SparseRows:
    """A CSR-style sparse matrix with `N_FEATURES` columns. ``sizes`` is the number of stored entries in each row."""

    def __init__(self, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.sizes = sizes
        self.columns = columns
        self.values = values

    def _strips(self) -> Iterator[tuple[slice, slice]]:
        """Yield (row slice, entry slice) batches to keep intermediate arrays small."""
        offsets = np.append(0, np.cumsum(self.sizes))
        for start in range(0, len(self.sizes), _STRIP_ROWS):
            end = min(start + _STRIP_ROWS, len(self.sizes))
            yield slice(start, end), slice(offsets[start], offsets[end])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = np.zeros(len(self.sizes))
        for rows, entries in self._strips():
            sizes = self.sizes[rows]
            terms = weights.take(self.columns[entries]) * self.values[entries]
            products[rows][sizes > 0] = np.add.reduceat(
                terms, (np.cumsum(sizes) - sizes)[sizes > 0]
            )
        return products

    def weighted_sum(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        sums = np.zeros(N_FEATURES)
        for rows, entries in self._strips():
            terms = (
                np.repeat(row_weights[rows].astype(float), self.sizes[rows])
                * self.values[entries]
            )
            np.add.at(sums, self.columns[entries], terms)
        return sums

    def presence(self) -> "SparseRows":
        """Return a binary matrix with every stored entry set to 1."""
        return SparseRows(
            self.sizes, self.columns, np.broadcast_to(1.0, self.values.shape)
        )

    def where(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by ``row_mask``."""
        entries = np.repeat(row_mask, self.sizes)
        return SparseRows(
            self.sizes[row_mask], self.columns[entries], self.values[entries]
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return all rows, keeping only the entries in columns selected by ``column_mask``."""
        entries = np.flatnonzero(column_mask[self.columns])
        sizes = np.diff(np.searchsorted(entries, np.cumsum(self.sizes)), prepend=0)
        return SparseRows(sizes, self.columns[entries], self.values[entries])


class LabelledSample(NamedTuple):
    """Features and labels for a sample of documents. Duplicate texts have the same ``text_hash``."""

    features: SparseRows
    labels: np.ndarray
    text_hash: np.ndarray


def hashed_features(block: TextBlock, ngram_config: NgramConfig) -> SparseRows:
    """Hash each text's unigrams, bigrams, character n-grams and stems into square-rooted relative frequencies."""
    words = block.words
    word_hashes = block.words.hashes()
    # A bigram hash is the difference of its word hashes, so all bigrams that repeat a word share one feature.
    bigram_hashes = np.diff(word_hashes)

    code_points = np.frombuffer(
        block.bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_text_indices = np.repeat(
        np.arange(len(block), dtype=np.uint32), np.asarray(pc.utf8_length(block.texts))
    )
    char_ngram_hashes = code_points
    for shift in range(1, ngram_config.characters):
        char_ngram_hashes = char_ngram_hashes[:-1] * _MULTIPLIER + code_points[shift:]

    unigrams, unigram_hashes = (
        (block.terms, block.terms.hashes())
        if ngram_config.ignore_style
        else (words, word_hashes)
    )
    families = [
        [(unigrams.owner, unigram_hashes)],
        [(words.owner, bigram_hashes)],
        [(char_text_indices, char_ngram_hashes)],
        [
            (stems.owner, stems.hashes())
            for stems in map(unigrams.stems, ngram_config.stems)
        ],
    ]
    cells = np.concatenate(
        [
            _ngram_cell_indices(family, *part)
            for family, parts in enumerate(families)
            for part in parts
        ]
    )
    cells, counts = np.unique(cells, return_counts=True)
    text_family = cells >> _BUCKET_BITS
    values = np.sqrt(counts / np.bincount(text_family, counts)[text_family]).astype(
        np.float32
    )
    return SparseRows(
        block.tally(text_family // _NGRAM_FAMILIES),
        (cells % N_FEATURES).astype(np.int32),
        values,
    )


def _ngram_cell_indices(
    family: int, text_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the flat matrix index of each n-gram contained in one text. ``text_indices`` maps tokens to texts."""
    first = text_indices[: len(hashes)]
    last = text_indices[len(text_indices) - len(hashes) :]
    buckets = (hashes * _MULTIPLIER) >> (32 - _BUCKET_BITS)
    return (
        ((first.astype(np.uint32) * _NGRAM_FAMILIES + family) << _BUCKET_BITS) | buckets
    )[first == last]


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    ngram_config: NgramConfig,
) -> LabelledSample:
    """Sample up to ``max_rows`` labelled documents by id hash and collect their full-text features to the driver.

    Null labels and labels with no matching document are ignored. Duplicate ids resolve to the lowest label and the
    lexicographically first text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = top_per_group(texts, ["doc_id"], ["text"], 1)
    texts = texts.repartition(_SAMPLE_PARTS, "doc_id").sortWithinPartitions("doc_id")

    def extract_features(block: TextBlock) -> dict:
        matrix = hashed_features(block, ngram_config)
        return {
            "columns": to_list_array(matrix.columns, matrix.sizes),
            "values": to_list_array(matrix.values, matrix.sizes),
        }

    features = measure_texts(
        extract_features, "columns array<int>, values array<float>"
    )
    features_df = texts.select(
        "label", xxhash64("text").alias("text_hash"), features.alias("features")
    )
    table = features_df.select("label", "text_hash", "features.*").toArrow()
    sizes = np.asarray(pc.list_value_length(table["columns"]), np.int64)
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return LabelledSample(
        SparseRows(sizes, columns, values),
        np.array(table["label"]),
        np.array(table["text_hash"]),
    )
