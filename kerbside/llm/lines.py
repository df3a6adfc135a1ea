"""Line-level deduplication using a suffix array over the documents' line ids.

Adjacent suffixes that share at least ``n`` lines form an LCP interval, which lists all occurrences
of one run of lines. The shortest common prefix in the interval is the run's maximal length. The
first occurrence is kept and the rest are removed. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.corpus import (
    DOC_KEY,
    WHITE_SPACE,
    wrap_with_doc_key,
    let,
    unwrap_rows,
    workspace,
)
from kerbside.llm.doubling import (
    with_global_rank,
    build_suffix_and_lcp_arrays,
    with_preceding_max,
)
from kerbside.llm.spans import total_span_length, remove_spans, with_spans
from kerbside.sources.storage import Scratch

_SEGMENT_KEY = [*DOC_KEY, "stretch"]
_LINE_ID = ["high", "low"]
_INTERVAL_KEY = ["level", "opener"]


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 20, min_occurrences: int = 5
) -> DataFrame:
    """Remove long or frequent repeated runs of lines from ``text``, keeping the first occurrence.

    A run is long if it has at least ``min_lines`` lines or ``min_chars`` characters, and frequent
    if it occurs at least ``min_occurrences`` times, including the first. Common footers and closing
    braces are therefore removed regardless of length; only repeats that are both short and rare are
    kept. Occurrences are ordered by document, then by position, always based on the original input.

    Lines are trimmed of whitespace and compared by a 128-bit hash. Blank lines are not counted and
    are removed only when inside a removed run. Adds ``spans`` (the removed line ranges) and
    ``n_removed``. Null and empty texts are unchanged. Rows with the same id and text are treated as
    one document, and each receives the same result.
    """
    if min_lines < 1:
        raise ValueError("A run holds at least one line")
    with workspace(docs.sparkSession, "lines") as scratch:
        lines_df = _split_into_segments(
            _find_repeated_lines(docs, scratch), min_lines, min_chars
        )
        suffixes_df, lcp_df = build_suffix_and_lcp_arrays(
            scratch.materialize(lines_df), _SEGMENT_KEY, scratch
        )
        duplicate_spans_df = _find_duplicate_spans(
            suffixes_df, lcp_df, min_lines, min_occurrences, scratch
        )
        annotated_df = with_spans(docs, duplicate_spans_df)
    text, spans = F.col("row.text"), F.col("spans")
    deduplicated_text = let(
        F.split(text, "\n"), lambda lines: _remove_line_spans(lines, spans)
    )
    text = F.when(F.size(spans) > 0, deduplicated_text).otherwise(text)
    return unwrap_rows(
        annotated_df, text=text, spans=spans, n_removed=total_span_length(spans)
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _find_repeated_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the lines that occur more than once, with each line's id as ``rank``.

    Unique lines cannot be part of a repeated run, so they are excluded from the suffix array.
    """
    non_blank_lines = F.array_remove(
        F.transform(F.split("row.text", "\n"), _trim_line), ""
    )
    lines_df = wrap_with_doc_key(docs).select(
        *DOC_KEY, F.posexplode(non_blank_lines).alias("position", "line")
    )
    line_exprs = [
        "length(line) AS chars",
        "xxhash64(line) AS high",
        "xxhash64(1, line) AS low",
    ]
    lines_df = scratch.materialize(
        lines_df.selectExpr(*DOC_KEY, "position", *line_exprs)
    )
    repeated_df = lines_df.groupBy(*_LINE_ID).count().filter("count > 1").drop("count")
    return (
        lines_df.join(scratch.materialize(with_global_rank(repeated_df)), _LINE_ID)
        .drop(*_LINE_ID)
        .distinct()
    )


def _split_into_segments(
    lines_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Split the lines into contiguous segments, which are the sequences to index.

    ``remaining`` is the number of lines from the current line to the end of its segment. ``enough``
    is the number of lines a run starting there needs to reach ``min_lines`` or ``min_chars``.
    """
    segment_id = F.col("position") - F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy("position")
    )
    reverse_window = Window.partitionBy(*_SEGMENT_KEY).orderBy(F.desc("position"))
    min_run_length = F.lit(min_lines)
    for num_lines in reversed(range(1, min_lines)):
        num_chars = F.sum("chars").over(reverse_window.rowsBetween(1 - num_lines, 0))
        min_run_length = F.when(num_chars >= min_chars, num_lines).otherwise(
            min_run_length
        )
    return (
        lines_df.withColumn("stretch", segment_id)
        .withColumns(
            {"remaining": F.row_number().over(reverse_window), "enough": min_run_length}
        )
        .drop("chars")
    )


def _find_duplicate_spans(
    suffixes_df: DataFrame,
    lcp_df: DataFrame,
    min_lines: int,
    min_occurrences: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the spans of all but the first occurrence of each long or frequent run.

    LCP intervals nested deeper than ``min_lines`` are skipped, since shorter runs cover them.
    """
    location = F.struct(*DOC_KEY, "position")
    distinct_suffixes_df = suffixes_df.groupBy("rank", "remaining", "enough").agg(
        F.min(location).alias("first"), F.count("*").alias("occurrences")
    )
    start_markers = {
        f"opens_{depth}": F.when(F.col("shared") < depth, F.col("rank"))
        for depth in range(1, min_lines + 1)
    }
    interval_starts = F.array(
        *(F.coalesce(marker, prev_col) for prev_col, marker in start_markers.items())
    )
    members_df = scratch.materialize(
        with_preceding_max(distinct_suffixes_df.join(lcp_df, "rank"), **start_markers)
        .select("*", F.posexplode(interval_starts).alias("level", "opener"))
        .filter("level < remaining")
        .withColumn("run", F.expr("IF(rank = opener, remaining, shared)"))
        .selectExpr(
            *_INTERVAL_KEY,
            "rank",
            "first",
            "run",
            "occurrences",
            "level + 1 >= enough long",
        )
    )
    meets_threshold = F.bool_or("long") | (F.sum("occurrences") >= min_occurrences)
    intervals_df = (
        members_df.groupBy(*_INTERVAL_KEY)
        .agg(
            F.min("first").alias("first"),
            F.min("run").alias("run"),
            meets_threshold.alias("counts"),
        )
        .filter("counts")
        .drop("counts")
    )
    runs_df = members_df.select(*_INTERVAL_KEY, "rank").join(
        scratch.materialize(intervals_df), _INTERVAL_KEY
    )
    return (
        suffixes_df.join(runs_df, "rank")
        .filter(location != F.col("first"))
        .selectExpr(*DOC_KEY, "position AS start", "position + run AS stop")
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``lines`` and rejoin the text. Span offsets exclude blank lines."""

    def to_original_spans(non_blank_indices: Column) -> Column:
        def remap_span(span: Column) -> Column:
            start = non_blank_indices[span.start]
            stop = non_blank_indices[span.stop - 1] + 1
            return F.struct(start.alias("start"), stop.alias("stop"))

        return F.transform(spans, remap_span)

    non_blank_indices = F.array_compact(
        F.transform(lines, lambda line, i: F.when(_trim_line(line) != "", i))
    )
    return F.array_join(
        let(
            let(non_blank_indices, to_original_spans),
            lambda line_spans: remove_spans(lines, line_spans),
        ),
        "\n",
    )
