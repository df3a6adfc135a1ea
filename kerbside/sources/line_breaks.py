"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's multiline reader uses one task per file, because parsing a line requires knowing whether it
starts inside quotes. This module parses each chunk of lines from both quote states, producing a
state transition (``step``). Only these transitions are composed across the whole file, so a file
of any size can be read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.sources.storage import Scratch
from kerbside.sources.tables import union_by_name

_OPEN_QUOTED_CELL = r'"(?:[^"]++|"")*+'
# A quote only opens a quoted cell at the start of the cell. If a closing quote is not followed by
# a comma, the record ends at the end of that line.
_RECORD_PATTERN = rf'(?!\z)((?:[^"\n]++|(?<=[^,\n])"|{_OPEN_QUOTED_CELL}",)*+(?:{_OPEN_QUOTED_CELL}[^\n]*+)?+)(?:\n|\z)'
# Line appended to each chunk. It parses as a separate record unless the chunk ends inside quotes.
_SENTINEL = "."
# Per-chunk arrays are indexed by starting state: 0 is outside quotes, 1 is inside.
_QUOTE_STATES = (0, 1)
_CHUNK_KEY = ["chunk", "file_no"]
_CHUNK_LINES = 2_000


def concat_lines(
    lines_df: DataFrame, order_col: str, chunk_lines: int = _CHUNK_LINES
) -> DataFrame:
    """Concatenate every ``chunk_lines`` lines into one ``line_text``, grouped by the other columns.

    ``order_col`` orders the lines in the input and the chunks in the output.
    """
    if chunk_lines == 1:
        return lines_df
    group_cols = [
        name for name in lines_df.columns if name not in (order_col, "line_text")
    ]
    sorted_lines = F.sort_array(F.collect_list(F.struct(order_col, "line_text")))
    return (
        lines_df.groupBy(F.expr(f"{order_col} DIV {chunk_lines} AS chunk"), *group_cols)
        .agg(F.concat_ws("\n", sorted_lines.line_text).alias("line_text"))
        .withColumnRenamed("chunk", order_col)
    )


def join_quoted_lines(
    lines_df: DataFrame, chunk_lines: int = _CHUNK_LINES, scratch: Scratch | None = None
) -> DataFrame:
    """Return one row per record, with its full ``line_text`` and its position as ``line_no``.

    ``lines_df`` has ``file_no``, ``file_name``, ``line_no`` and ``line_text``, split on line feeds.
    Lines are processed in chunks of ``chunk_lines``, and a record may span any number of chunks.
    Chunks are read several times, so it is faster to materialize the output of ``concat_lines``
    and pass ``chunk_lines=1``.

    If ``scratch`` is given, the chunk states are materialized there first. Spark then knows their
    size and can broadcast them when small, which avoids shuffling the chunk text.
    """
    chunks_df = _build_chunks(lines_df, chunk_lines)
    states_df = (
        scratch.materialize(_resolve_chunk_states(chunks_df))
        if scratch
        else _resolve_chunk_states(chunks_df)
    )
    parts_df = (
        chunks_df.join(states_df, _CHUNK_KEY, "left")
        .select("*", F.posexplode(_split_chunk(F.col("entry"))).alias("place", "part"))
        .filter("place < ended OR exit = 1")
        .withColumn("part", F.expr("IF(place < entry, substr(part, 2), part)"))
        .selectExpr(
            "file_no",
            "file_name",
            "earlier + place + 1 AS line_no",
            f"IF(place < ended, part, left(part, length(part) - {len(_SENTINEL) + 1})) AS line_text",
            # Route headers with the few cross-chunk records so header lookups can skip other files.
            "IF(place = ended OR place < entry OR earlier + place = 0, chunk, NULL) AS cut_in",
        )
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("cut_in", "line_text")))
    reassembled_df = (
        parts_df.filter("cut_in IS NOT NULL")
        .groupBy("file_no", "file_name", "line_no")
        .agg(F.array_join(sorted_parts.line_text, "\n").alias("line_text"))
    )
    records_df = union_by_name(
        [parts_df.filter("cut_in IS NULL").drop("cut_in"), reassembled_df]
    )
    strip_cr = r"IF(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return records_df.withColumn("line_text", F.expr(strip_cr))


def _build_chunks(lines_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Build each chunk's ``text`` with the sentinel line appended."""
    # Coalesce the join keys, as a null key would silently drop the chunk.
    return concat_lines(lines_df, "line_no", chunk_lines).select(
        F.expr("coalesce(line_no, 0) AS chunk"),
        F.expr("coalesce(file_no, 0) AS file_no"),
        "file_name",
        F.concat_ws("\n", "line_text", F.lit(_SENTINEL)).alias("text"),
    )


def _split_chunk(entry_state: Column) -> Column:
    """Split a chunk's ``text`` into records, prepending a quote if it starts inside quotes."""
    return F.regexp_extract_all(
        F.concat(F.repeat(F.lit('"'), entry_state), "text"), F.lit(_RECORD_PATTERN)
    )


def _resolve_chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's ``entry`` and ``exit`` quote states and record counts.

    ``ended`` counts records that end in the chunk; ``earlier`` counts those that end before it.
    """
    parses = [F.col("readings")[state] for state in _QUOTE_STATES]
    transition = F.array(
        *((F.element_at(parts, -1) != _SENTINEL).cast("int") for parts in parses)
    )
    record_counts = F.array(*(F.size(parts) - 1 for parts in parses))
    file_window = Window.partitionBy("file_no").orderBy("chunk")
    return (
        chunks_df.withColumn(
            "readings",
            F.array(*(_split_chunk(F.lit(state)) for state in _QUOTE_STATES)),
        )
        .select(*_CHUNK_KEY, transition.alias("step"), record_counts.alias("ended"))
        .transform(_with_cumulative_state, file_window)
        .withColumn("exit", F.col("after")[0].cast("int"))
        .withColumn("entry", F.lag("exit", 1, 0).over(file_window))
        .selectExpr(*_CHUNK_KEY, "entry", "exit", "ended[entry] AS ended")
        .withColumn("earlier", F.sum("ended").over(file_window) - F.col("ended"))
    )


def _with_cumulative_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add the cumulative state as ``after``. Each transition keeps, flips or sets the state."""
    flip_count = F.count_if(F.expr("step[0] > step[1]")).over(order)
    last_set = F.last(
        F.expr("IF(step[0] = step[1], step[0] - swaps, NULL)"), True
    ).over(order)
    states = (
        (F.coalesce(last_set, F.lit(state)) + F.col("swaps")) % 2
        for state in _QUOTE_STATES
    )
    return rows.withColumn("swaps", flip_count).withColumn("after", F.array(*states))
