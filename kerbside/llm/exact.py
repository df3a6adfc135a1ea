"""Exact deduplication as a stateful stream over an append-only folder of Parquet files.

For every digest seen, the RocksDB state store holds the locator of the first occurrence, the id and
locator of the canonical row, and a count. State never expires and contains no text. When a digest
recurs, the first text is fetched by its locator and compared byte for byte.

The state is a streaming aggregation, so duplicates are pre-aggregated before the shuffle and no
Python runs on executors. Each micro-batch overwrites its own ledger partition, so retries are
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.corpus import WHITE_SPACE
from kerbside.sources.storage import Folder, Scratch, to_exact_glob, scratch_folder
from kerbside.sources.tables import union_by_name
from kerbside.streaming.state import disk_state_store

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR_TYPE = "struct<file: string, row: long>"
_CANONICAL_DOC_TYPE = (
    f"struct<shortness: int, unnamed: boolean, doc_id: long, locator: {_LOCATOR_TYPE}>"
)
# A ledger row is either an ingested record (with a locator) or a state update for a digest.
_LEDGER_SCHEMA = (
    f"digest string, doc_id long, locator {_LOCATOR_TYPE},"
    f" original {_LOCATOR_TYPE}, keeper {_CANONICAL_DOC_TYPE}, group_size long"
)


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest."""
    return F.sha2(content, 256)


class ExactDeduplicator:
    """Groups exact duplicates in ``source``, a Parquet file or folder with ``doc_id`` and ``text``.

    Comparison ignores ASCII whitespace and treats null as empty. Files may be added to the folder
    but not modified. The state and ledger are stored under ``root``, which defaults to scratch
    space. Later runs with the same ``root`` process only new files. A weaker ``digest`` produces
    the same groups, because hash collisions are resolved by comparing bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        root: str | None = None,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._digest = digest
        self._root = root or scratch_folder(spark, "exact")
        for table in ("ledger", "collisions"):
            Folder(spark, f"{self._root}/{table}").create()

    def catch_up(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Process all new files and return a deduplication result for every row ingested so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Each group
        keeps the longest raw text, breaking ties by lowest id, nulls last. Fully identical rows
        also count as duplicates, so exactly one row per group is kept.

        New files are processed in one micro-batch unless ``bytes_per_batch`` limits its size.
        Prefer fewer batches: each one rereads the older files that contain the first occurrences
        of its repeated digests.
        """
        read_options = (
            {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
        )
        reader = self._spark.readStream.schema(_SOURCE_SCHEMA).options(**read_options)
        records_df = self._described(reader.parquet(to_exact_glob(self._source)))
        first_locator = F.min(F.struct("seen", "locator")).locator.alias("original")
        by_digest = records_df.withColumn("seen", F.current_timestamp()).groupBy(
            "digest"
        )
        states_df = by_digest.agg(first_locator, *_group_aggregates())
        with disk_state_store(self._spark, self._root):
            query = (
                union_by_name(
                    [records_df.select("digest", "doc_id", "locator"), states_df]
                )
                .writeStream.outputMode("update")
                .foreachBatch(self._record)
                .option("checkpointLocation", f"{self._root}/state")
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()
        return self._decisions()

    def _described(self, source_df: DataFrame) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        content = reduce(
            lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
        )
        locator = "named_struct('file', _metadata.file_path, 'row', _metadata.row_index) AS locator"
        return source_df.select(
            "doc_id",
            F.length(text).alias("chars"),
            content.alias("content"),
            F.expr(locator),
        ).withColumn("digest", self._digest(F.col("content")))

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the ledger and record any digests with hash collisions."""
        ledger_path = f"{self._root}/ledger/batch={batch_id}"
        batch_df.write.mode("overwrite").parquet(ledger_path)
        with Scratch(self._spark, "hits") as scratch:
            collisions_df = self._collisions(*self._read_ledger(ledger_path), scratch)
            collisions_df.write.mode("overwrite").parquet(
                f"{self._root}/collisions/batch={batch_id}"
            )

    def _collisions(
        self, records_df: DataFrame, states_df: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Compare each digest match with its first occurrence and return the colliding digests."""
        originals_df = states_df.filter("group_size > 1").selectExpr(
            "digest", "original AS locator"
        )
        matches_df = records_df.join(originals_df, "digest", "semi").select(
            "digest", "locator"
        )
        locators_df = scratch.materialize(
            union_by_name([matches_df, originals_df]).distinct()
        )

        content_counts_df = (
            self._fetch(locators_df, scratch).groupBy("digest", "content").count()
        )
        # The fetched and expected counts differ if a row no longer matches its recorded digest.
        expected_df = locators_df.groupBy("digest").agg((-F.count("*")).alias("count"))
        error_message = F.lit(f"A file of {self._source} has changed since it was read")
        comparison_df = (
            union_by_name(
                [
                    content_counts_df.selectExpr("digest", "count", "1 AS texts"),
                    expected_df,
                ]
            )
            .groupBy("digest")
            .agg(F.sum("texts").alias("texts"), F.sum("count").alias("missing"))
        )
        has_collision = F.when(F.expr("missing = 0"), F.expr("texts > 1"))
        return comparison_df.filter(
            has_collision.otherwise(F.raise_error(error_message))
        ).select("digest")

    def _fetch(self, locators_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Fetch the source rows referenced by ``locator``, reading only the files containing them.

        Row indices are encoded as bitmaps, which are usually small enough for Spark to broadcast,
        avoiding a shuffle of the texts.
        """
        bitmap_keys = F.expr("xxhash64(locator.file) AS file"), F.expr(
            "locator.row DIV 64 AS word"
        )
        row_bit = "shiftleft(1L, int(locator.row % 64))"
        bitmaps_df = locators_df.groupBy(*bitmap_keys).agg(
            F.expr(f"bit_or({row_bit}) AS bits")
        )
        files = [
            row.file for row in locators_df.select("locator.file").distinct().collect()
        ]
        source_df = self._spark.read.schema(_SOURCE_SCHEMA).parquet(
            to_exact_glob(self._source)
        )
        records_df = self._described(
            source_df.filter(F.col("_metadata.file_path").isin(files))
        )
        return (
            records_df.select("*", *bitmap_keys)
            .join(scratch.materialize(bitmaps_df), ["file", "word"])
            .filter(f"bits & {row_bit} != 0")
        )

    def _read_ledger(self, path: str) -> tuple[DataFrame, DataFrame]:
        ledger_df = self._spark.read.schema(_LEDGER_SCHEMA).parquet(path)
        return (
            ledger_df.filter("group_size IS NULL").select(
                "digest", "doc_id", "locator"
            ),
            ledger_df.filter("group_size > 0").select(
                "digest", "original", "keeper", "group_size"
            ),
        )

    def _decisions(self) -> DataFrame:
        records_df, states_df = self._read_ledger(f"{self._root}/ledger")
        latest_states_df = states_df.groupBy("digest").agg(
            F.min("keeper").alias("keeper"), F.max("group_size").alias("group_size")
        )
        scratch = Scratch(self._spark, "decisions")
        decisions_df = records_df.join(scratch.materialize(latest_states_df), "digest")
        collisions_df = self._spark.read.schema("digest string").parquet(
            f"{self._root}/collisions"
        )
        if not collisions_df.isEmpty():
            colliding_df = self._fetch(
                records_df.join(collisions_df, "digest", "semi"), scratch
            )
            groups_df = scratch.materialize(
                colliding_df.groupBy("content").agg(*_group_aggregates())
            )
            non_colliding_df = decisions_df.join(collisions_df, "digest", "anti")
            decisions_df = union_by_name(
                [non_colliding_df, colliding_df.join(groups_df, "content")]
            )
        return decisions_df.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "digest",
        )


def _group_aggregates() -> list[Column]:
    sort_key = F.struct(-F.col("chars"), F.isnull("doc_id"), "doc_id", "locator").cast(
        _CANONICAL_DOC_TYPE
    )
    return [F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")]
