"""Allow or block URLs using host-suffix and path-prefix rules.

Each URL is expanded into candidate lookup expressions, which are equi-joined to the rules on a
short hash prefix, so the rule list can be any size. Each match is then verified against the full
digest. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.corpus import unwrap_rows, workspace
from kerbside.sources.storage import materialize

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its matching ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches its
    host and all subdomains, ignoring ASCII case, if its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to the longer host, then to ``block``. A rule without a
    path matches every path, and a rule without a host or verdict is ignored.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. ``prefix_bytes`` does not affect the result.
    """
    parsed_pages = pages.select(
        _ascii_lower(
            F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_PATTERN, 1)
        ).alias("host"),
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATH_PATTERN, 2).alias(
            "path"
        ),
        F.struct("*").alias("row"),
    )
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower("host").alias("suffix"),
        F.coalesce("path", F.lit("")).alias("start"),
        "verdict",
    )
    precedence = F.struct(
        F.length("suffix") + F.length("start"),
        F.length("suffix"),
        F.col("verdict") == "block",
        "verdict",
        F.concat("suffix", "start").alias("rule"),
    )
    with workspace(pages.sparkSession, "urls") as scratch:
        rules = scratch.materialize(_with_hash_prefix(rules.distinct(), prefix_bytes))
        rule_lookup = rules.select(
            "prefix", F.col("digest").alias("listed"), precedence.alias("best")
        )
        best_matches = materialize(
            _with_hash_prefix(
                _expand_lookup_expressions(
                    parsed_pages.select("host", "path").distinct(), rules
                ),
                prefix_bytes,
            )
            .join(rule_lookup, "prefix")
            .groupBy("host", "path")
            .agg(
                F.max(F.when(F.col("digest") == F.col("listed"), F.col("best"))).alias(
                    "best"
                )
            ),
            "urls",
        )
    # Use a sort-merge join: URLs compress so well that broadcasting based on file size is unsafe.
    return unwrap_rows(
        parsed_pages.join(best_matches.hint("merge"), ["host", "path"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default)),
    )


def _expand_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into its candidate host ``suffix`` and path prefix (``start``) pairs.

    Only label counts and path lengths that occur in the rules are generated. Their number is
    bounded by the length of the longest rule, regardless of the rule count or URL length.
    """
    label_counts, path_lengths = rules.select(
        F.collect_set(F.size(F.split("suffix", r"\."))),
        F.collect_set(F.length("start")),
    ).first()

    def explode_sizes(max_size: Column, sizes: list[int]) -> Column:
        return F.explode(
            F.filter(F.lit(sorted(sizes)).cast("array<int>"), lambda n: n <= max_size)
        )

    return (
        urls.withColumn(
            "labels", explode_sizes(F.size(F.split("host", r"\.")), label_counts)
        )
        .withColumn("length", explode_sizes(F.length("path"), path_lengths))
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -labels) suffix",
            "left(path, length) start",
        )
    )


def _with_hash_prefix(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    # Hosts cannot contain "?", so distinct expressions never concatenate to the same string.
    digest = F.unhex(F.sha2(F.concat_ws("?", "suffix", "start"), 256))
    prefix = F.substring("digest", 1, prefix_bytes)
    return expressions.withColumn("digest", digest).withColumn("prefix", prefix)


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
