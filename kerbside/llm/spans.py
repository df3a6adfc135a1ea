"""Helpers for half-open document spans ``[start, stop)``, in units such as words or lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.corpus import DOC_KEY, wrap_with_doc_key, let
from kerbside.sources.storage import materialize


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return keyed ``docs`` with a sorted ``spans`` array, merging overlapping or adjacent spans."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("island", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOC_KEY, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )
    rows = wrap_with_doc_key(docs).join(materialize(merged, "spans"), DOC_KEY, "left")
    return rows.withColumn("spans", F.coalesce("spans", F.array()))


def total_span_length(spans: Column) -> Column:
    """Return the total length of the disjoint ``spans``."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def remove_spans(units: Column, spans: Column) -> Column:
    """Remove the elements of the ``units`` array covered by the sorted, disjoint ``spans``."""

    def slice_gaps(units: Column) -> Column:
        starts = F.array_prepend(spans.stop, 0)
        stops = F.array_append(spans.start, F.size(units))
        return F.zip_with(
            starts, stops, lambda start, stop: F.slice(units, start + 1, stop - start)
        )

    return F.flatten(let(units, slice_gaps))
