"""Substring deduplication using relative Lempel-Ziv parsing.

Each document is factorized against all preceding text, and long factors are duplicates. To avoid
an all-pairs comparison, the reference is partitioned into blocks by content:

1. A window's *anchor* is its minimizer (the minimum hash of its word n-grams), so equal windows
   have equal anchors. The windows that share one occurrence of an anchor form a *segment*.
2. A segment's long factors can only come from the block containing its anchor. A segment with a
   unique anchor has none, so its words are never shuffled.
3. A duplicate of an entire segment is a single factor. Segments are deduplicated before the
   shuffle, so even a passage with a billion copies causes no skew.
4. Each block is indexed, and its segments are factorized against the preceding text.

Hashes are used only for partitioning. Matching always compares the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm import arrays
from kerbside.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    wrap_with_doc_key,
    let,
    make_text_udf,
    unwrap_rows,
    workspace,
)
from kerbside.llm.relative_lz import ReferenceBlock
from kerbside.llm.spans import total_span_length, remove_spans, with_spans
from kerbside.sources.storage import Scratch
from kerbside.sources.tables import union_by_name

_SPAN_KEY = [*DOC_KEY, "start", "stop"]
_SEGMENTS_PER_BLOCK = 4096


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, segments_per_anchor: int = 1000
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that has an earlier occurrence.

    Earlier occurrences start in a previous document or earlier in the same one, always in the
    original input. Words are compared exactly and removed with their trailing whitespace. Adds
    ``spans`` (the removed word ranges) and ``n_removed``. Null, empty and short texts are unchanged.
    Rows with the same id and text are treated as one document and all receive the same result.

    An anchor with more than ``segments_per_anchor`` distinct segments is split across blocks by
    window. This bounds the block size without affecting the result.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    with workspace(docs.sparkSession, "passages") as scratch:
        texts = wrap_with_doc_key(docs).select(*DOC_KEY, "row.text")
        rows = with_spans(
            docs, _find_repeated_spans(texts, window, segments_per_anchor, scratch)
        )
    text, spans = F.col("row.text"), F.col("spans")
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G\s*{WORD_PATTERN}\s*"), 0
    )
    deduped_text = F.array_join(remove_spans(words_with_whitespace, spans), "")
    text = F.when(F.size(spans) > 0, deduped_text).otherwise(text)
    return unwrap_rows(rows, text=text, spans=spans, n_removed=total_span_length(spans))


def _find_repeated_spans(
    texts: DataFrame, window: int, max_per_anchor: int, scratch: Scratch
) -> DataFrame:
    """Return possibly overlapping spans that cover every window with an earlier occurrence."""
    segments = _find_shared_anchor_segments(texts, window, scratch)
    distinct_segments = scratch.materialize(
        _deduplicate_segments(_with_words(segments, texts))
    )

    hot_anchors = scratch.materialize(
        _find_frequent_anchors(distinct_segments, max_per_anchor)
    )
    windows = _explode_windows(
        distinct_segments.join(hot_anchors, "anchor", "semi"), window
    )
    distinct_windows = scratch.materialize(_deduplicate_segments(windows))

    matched_spans = (
        union_by_name(
            [distinct_segments.join(hot_anchors, "anchor", "anti"), distinct_windows]
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor", *_SPAN_KEY)
        .mapInArrow(
            partial(_factorize_batches, window=window),
            segments.select(_SPAN_KEY).schema,
        )
    )
    duplicate_spans = [
        original.select(_SPAN_KEY).join(deduped, _SPAN_KEY, "anti")
        for original, deduped in (
            (segments, distinct_segments),
            (windows, distinct_windows),
        )
    ]
    return union_by_name([matched_spans, *duplicate_spans])


def _find_shared_anchor_segments(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return segments whose anchor occurs more than once. The rest are only stored temporarily."""
    segment_udf = make_text_udf(
        partial(_split_into_segments, window=window),
        "array<struct<start: int, stop: int, anchor: bigint>>",
    )
    with Scratch(texts.sparkSession, "anchors") as anchor_scratch:
        segments = anchor_scratch.materialize(
            texts.select(*DOC_KEY, F.inline_outer(segment_udf("text"))).dropna()
        )
        shared_anchors = anchor_scratch.materialize(_find_frequent_anchors(segments, 1))
        return scratch.materialize(segments.join(shared_anchors, "anchor", "semi"))


def _split_into_segments(texts: pa.Array, window: int) -> pa.Array:
    """Split texts so each window is in exactly one segment and no segment has duplicate windows."""
    words, offsets = arrays.split_words(texts)
    # Shorter anchors produce fewer segments, but more of them share an anchor by chance.
    anchor_words = max(window * 2 // 5, 1)
    ngrams = arrays.hash_ngrams(arrays.hash_words(words), anchor_words).view(np.int64)
    minimizers = ngrams.copy()
    for shift in range(1, window - anchor_words + 1):
        np.minimum(minimizers[:-shift], ngrams[shift:], out=minimizers[:-shift])

    window_offsets = arrays.lengths_to_offsets(
        np.maximum(np.diff(offsets) - window + 1, 0)
    )
    text_idx = arrays.row_indices(window_offsets)
    start = arrays.positions_in_row(window_offsets).astype(np.int32)
    anchor = minimizers[offsets[text_idx] + start]
    starts_with_anchor = ngrams[offsets[text_idx] + start] == anchor
    runs = arrays.run_offsets(
        text_idx, anchor, np.cumsum(starts_with_anchor) - starts_with_anchor
    )
    first, last = runs[:-1], runs[1:] - 1
    segments = arrays.to_struct_array(
        start=start[first], stop=start[last] + window, anchor=anchor[first]
    )
    return arrays.to_list_array(segments, np.searchsorted(first, window_offsets))


def _find_frequent_anchors(segments: DataFrame, threshold: int) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > threshold)
        .select("anchor")
    )


def _with_words(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``words`` column containing each segment's words, joined by spaces."""

    def enrich_segments(words: Column) -> Column:
        def add_words(segment: Column) -> Column:
            segment_words = F.slice(
                words, segment.start + 1, segment.stop - segment.start
            )
            return segment.withField("words", F.array_join(segment_words, " "))

        return F.transform("wanted", add_words)

    doc_segments = F.collect_set(F.struct("start", "stop", "anchor")).alias("wanted")
    enriched = let(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), enrich_segments
    )
    return texts.join(segments.groupBy(*DOC_KEY).agg(doc_segments), DOC_KEY).select(
        *DOC_KEY, F.inline(enriched)
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_span = F.min(F.struct(*_SPAN_KEY)).alias("first")
    return (
        segments.groupBy("anchor", "words")
        .agg(first_span)
        .select("anchor", "words", "first.*")
    )


def _explode_windows(segments: DataFrame, window: int) -> DataFrame:
    """Explode segments into one segment per window, anchored by the hash of all its words."""
    words_sql = f"array_join(slice(split(words, ' '), step + 1, {window}), ' ')"
    return (
        segments.selectExpr(
            "*", f"explode(sequence(0, stop - start - {window})) AS step"
        )
        .selectExpr(*DOC_KEY, "start + step AS start", f"{words_sql} AS words")
        .withColumns({"stop": F.col("start") + window, "anchor": F.xxhash64("words")})
    )


def _factorize_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        words, word_offsets = arrays.split_words(block["words"])
        reference = ReferenceBlock(
            words.dictionary_encode().indices.to_numpy(), word_offsets
        )
        segments, offsets, lengths = reference.repeats(window)
        starts = block["start"].to_numpy()[segments] + offsets
        span_columns = [
            pa.array(values, pa.int32()) for values in (starts, starts + lengths)
        ]
        yield pa.record_batch(
            [*block.select(DOC_KEY).take(segments).columns, *span_columns], _SPAN_KEY
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sorted segments into blocks, keeping segments with the same anchor together."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_offsets = arrays.run_offsets(rows["anchor"].to_numpy())
        slices = arrays.iter_row_slices(anchor_offsets, _SEGMENTS_PER_BLOCK)
        blocks = [
            rows[anchor_offsets[start] : anchor_offsets[end]] for start, end in slices
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending
