"""Restore archived lines (``file_name``, ``line_no``, ``line_text``) to text files.

Each delivery is written as a folder of ordered part files, so large ones are spread across tasks.
The folder is named after a hash of the delivery name, which may not itself be a valid path.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.files import Delivery
from kerbside.sources.storage import Folder
from kerbside.sources.tables import literal_df, union_by_name

_LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}


class Archive:
    """Deliveries archived in a table of lines, ordered by file name."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df
        self._first_lines = dict(
            sorted(lines_df.groupBy("file_name").min("line_no").collect())
        )

    def lay_out(self, output_dir: str, batches: int = 1) -> None:
        """Write the files to a new folder, partitioned into consecutive ``batches``."""
        names = list(self._first_lines)
        bounds = [names[len(names) * i // batches] for i in range(1, batches) if names]
        batch = sum(
            ((F.col("file_name") >= bound).cast("int") for bound in bounds), F.lit(0)
        )
        # Fill in a missing first line with a blank so the next line is not read as the header.
        blanks = [
            (name, 1, "")
            for name, min_line in self._first_lines.items()
            if min_line > 1
        ]
        (
            union_by_name(
                [
                    self._lines,
                    literal_df(self._lines.sparkSession, _LINE_SCHEMA, blanks),
                ]
            )
            .withColumns(
                {"batch": batch, "delivery": F.expr("'file-' || md5(file_name)")}
            )
            .repartitionByRange("delivery", "line_no")
            .sortWithinPartitions("batch", "delivery", "line_no")
            .select("batch", "delivery", "line_text")
            .write.partitionBy("batch", "delivery")
            .text(output_dir)
        )

    def find(self, spark: SparkSession, paths: Sequence[str]) -> list[Delivery]:
        """Return the restored deliveries that have part files at or under ``paths``."""
        parts_by_digest = defaultdict(list)
        all_parts = (
            part for path in paths for part in Folder(spark, path).file_sizes()
        )
        for part in sorted(all_parts, key=lambda part: (len(part), part)):
            if match := re.search(r"/delivery=file-(\w+)/part-", part):
                parts_by_digest[match[1]].append(part)
        return [
            Delivery(name, parts, line_end="\n")
            for name in self._first_lines
            if (parts := parts_by_digest[hashlib.md5(name.encode()).hexdigest()])
        ]


def restore_deliveries(lines_df: DataFrame, output_dir: str) -> list[Delivery]:
    """Write all archived deliveries to a new folder and return them."""
    archive = Archive(lines_df)
    archive.lay_out(output_dir)
    return archive.find(lines_df.sparkSession, [output_dir])
