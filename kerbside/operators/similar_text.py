"""Fuzzy matching of strings within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fingerprint(text_sql: str) -> str:
    """Return SQL for a fixed-size hash, to avoid shuffling a long string once per character."""
    return f"unhex(sha2({text_sql}, 256))"


def link_texts_within_one_edit(texts: DataFrame) -> DataFrame:
    """Return edges (``source``, ``target``) between the fingerprints of similar ``text`` values.

    Two strings are connected if and only if a chain of single-character insertions, deletions and
    substitutions leads from one to the other through the input strings.

    Each string is expanded into patterns with a wildcard at each character and insertion point.
    Strings that share a pattern differ only at the wildcard, so there is at most one per character
    of the alphabet, and linking each to the smallest fingerprint connects them all.
    """
    pattern = "gap || ':' || left(text, gap) || substr(text, gap + 1 + skipped)"
    return (
        texts.select("text")
        .distinct()
        .selectExpr("text", f"{fingerprint('text')} AS source")
        .selectExpr("*", "explode(sequence(0, 2 * length(text))) AS half_step")
        .selectExpr(
            "text", "source", "int(half_step div 2) AS gap", "half_step & 1 AS skipped"
        )
        .selectExpr("source", f"{fingerprint(pattern)} AS pattern")
        .select(
            "source",
            F.min("source").over(Window.partitionBy("pattern")).alias("target"),
        )
        .filter("source != target")
    )
