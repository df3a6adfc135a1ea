"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages covering all its words. Labels are document-level; the model
learns which passages to attend to, so one bad passage can determine a long document's score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm import arrays
from kerbside.llm.attention import GatedAttention
from kerbside.llm.corpus import make_text_udf

# Dropping a good document costs more than keeping a bad one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3

_WORD_BUCKETS, _LONGEST_WORD = 128, 16
_REPEAT_LENGTHS = (2, 4)

# All non-ASCII bytes share one value. The last class covers characters outside the named classes.
_BYTE_VALUES = 129
_NAMED_CHAR_CLASSES = (ascii_lowercase + "\x80", ascii_uppercase, digits, ".,;:'\"()-")
_CHAR_CLASS_MATRIX = np.array(
    [[chr(b) in chars for chars in _NAMED_CHAR_CLASSES] for b in range(_BYTE_VALUES)]
)
_CHAR_CLASS_MATRIX = np.column_stack(
    (_CHAR_CLASS_MATRIX, ~_CHAR_CLASS_MATRIX.any(axis=1))
).astype(float)

_NUM_FEATURES = (
    sum(_CHAR_CLASS_MATRIX.shape)
    + _WORD_BUCKETS
    + _LONGEST_WORD
    + len(_REPEAT_LENGTHS)
    + 3
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier whose scores depend only on the text."""

    network: GatedAttention
    passage_words: int

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and per-passage ``attention`` weights.

        Null or empty text is scored as a single empty passage.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            passages, offsets = encode_passages(texts, self.passage_words)
            output = self.network.forward(passages, offsets)
            attention = arrays.to_list_array(output.attention, offsets)
            return arrays.to_struct_array(score=output.score, attention=attention)

        return make_text_udf(score_batch, "score double, attention array<double>")(text)

    def classify(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0)."""
        scored = docs.withColumn("score", self.assess("text").score)
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    passage_words: int = 64,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
) -> QualityModel:
    """Fit a model on the documents listed in ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    Training uses a deterministic random sample of whole documents, capped at ``max_documents`` and
    at ``max_passages`` in total. Documents that individually exceed the passage limit are skipped.
    Null ids and labels are ignored. For duplicate ids, labels are averaged and one text is used.
    Without labels, every score is 0.5.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sample = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    serialize = partial(
        _serialize_passage_features, passage_words=passage_words, most=max_passages
    )
    encode_udf = make_text_udf(serialize, "binary")
    cumulative_passages = F.sum(F.length("bag")).over(Window.orderBy(*sample_order)) / (
        2 * _NUM_FEATURES
    )
    bags = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", encode_udf("text").alias("bag"))
        .groupBy("doc_id", "label")
        .agg(F.min("bag").alias("bag"))
        .filter("bag IS NOT NULL")
        .withColumn("passages", cumulative_passages)
        .filter(F.col("passages") <= max_passages)
        .sortWithinPartitions(*sample_order)
        .toArrow()
    )
    network = GatedAttention(_NUM_FEATURES)
    if bags.num_rows:
        data, offsets = arrays.to_ragged_bytes(bags["bag"].combine_chunks())
        passages = data.view(np.float16).reshape(-1, _NUM_FEATURES)
        network.fit(passages, offsets // (2 * _NUM_FEATURES), bags["label"].to_numpy())
    return QualityModel(network, passage_words)


def encode_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature vector per passage, as a ragged array grouped by text.

    Each text is split evenly into passages of at most ``passage_words`` words. The features are the
    relative frequencies of bytes, byte classes, hashed words and word lengths; the fractions of
    consecutive duplicate words, words repeated within the passage and n-grams repeated within the
    text; and the passage length.
    """
    words, word_offsets = arrays.split_words(texts)
    word_counts = np.diff(word_offsets)
    text_idx = arrays.row_indices(word_offsets)
    offsets = arrays.lengths_to_offsets(np.maximum(-(-word_counts // passage_words), 1))
    position = arrays.positions_in_row(word_offsets)
    passage_idx = (
        offsets[text_idx]
        + position * np.diff(offsets)[text_idx] // word_counts[text_idx]
    )

    def compute_freqs(
        bins: np.ndarray, num_bins: int, rows: np.ndarray = passage_idx
    ) -> np.ndarray:
        counts = np.bincount(
            rows * num_bins + bins, minlength=offsets[-1] * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, byte_offsets = arrays.to_ragged_bytes(words)
    lengths = np.diff(byte_offsets)
    hashes = arrays.hash_words(words)
    byte_freqs = compute_freqs(
        np.minimum(data, _BYTE_VALUES - 1),
        _BYTE_VALUES,
        np.repeat(passage_idx, lengths),
    )
    repetition_keys = [arrays.combine_hashes(hashes, passage_idx)]
    for length in _REPEAT_LENGTHS:
        # Key n-grams that cross into the next text by position, so they never count as duplicates.
        ngrams = arrays.hash_ngrams(hashes, length)
        ngrams = np.where(
            position + length <= word_counts[text_idx], ngrams, position.view(np.uint64)
        )
        repetition_keys.append(arrays.combine_hashes(ngrams, text_idx))
    features = [
        byte_freqs,
        np.sqrt(byte_freqs @ _CHAR_CLASS_MATRIX),
        compute_freqs((hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS),
        compute_freqs(np.minimum(lengths, _LONGEST_WORD) - 1, _LONGEST_WORD),
        compute_freqs((hashes == np.roll(hashes, 1)) & (position > 0), 2)[:, 1],
        *(compute_freqs(_duplicate_mask(keys), 2)[:, 1] for keys in repetition_keys),
        np.sqrt(np.bincount(passage_idx, minlength=offsets[-1]) / passage_words),
    ]
    return np.column_stack(features).astype(np.float16), offsets


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    # Arrow assigns indices in order of first appearance, so only new values raise the running max.
    indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(indices), prepend=-1) == 0


def _serialize_passage_features(
    texts: pa.Array, passage_words: int, most: int
) -> pa.Array:
    """Return each text's features as bytes, or null if it has more than ``most`` passages."""
    passages, offsets = encode_passages(texts, passage_words)
    bags = arrays.to_binary_array(passages.ravel(), offsets * 2 * _NUM_FEATURES)
    return bags.take(pa.array(np.arange(len(bags)), mask=np.diff(offsets) > most))
