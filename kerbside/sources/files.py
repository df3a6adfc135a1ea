"""Discover delivered files so that each one is either read or explicitly rejected."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.formats import EXTENSIONS
from kerbside.sources.storage import Folder
from kerbside.sources.tables import literal_df


@dataclass(frozen=True)
class Delivery:
    """A delivered file: its name in the ledger and the ordered paths of its part files.

    ``line_end`` is the line separator; by default any line break is accepted. A delivery with an
    ``error`` is rejected without being read.
    """

    name: str
    pieces: Sequence[str]
    error: str | None = None
    line_end: str | None = None


def file_extension(name: str) -> str:
    """Return the lowercase file extension, including the dot."""
    return re.search(r"(\.[^./]*)?\Z", name)[0].lower()


def find_deliveries(spark: SparkSession, paths: Sequence[str]) -> list[Delivery]:
    """List the distinct files in ``paths``, in the order given and by name within a folder.

    A path that does not exist is treated as a glob pattern and raises ``FileNotFoundError`` if it
    matches nothing. Names that start with ``_`` or ``.`` mark incomplete or auxiliary files. These
    are rejected if their format is supported; others, such as ``_SUCCESS``, are ignored.
    """
    deliveries: dict[str, Delivery] = {}
    for path in map(str, paths):
        matches = Folder(spark, path).matches()
        if not matches:
            raise FileNotFoundError(f"File not found: {path}")
        for match in matches:
            for name, size in Folder(spark, match).file_sizes().items():
                rel_path = name.removeprefix(match) or name[name.rindex("/") :]
                is_hidden = re.search("/[_.]", rel_path) is not None
                if (
                    not is_hidden
                    or file_extension(name) in EXTENSIONS
                    or f"/{path}".endswith(rel_path)
                ):
                    deliveries.setdefault(
                        name,
                        Delivery(name, [name], _get_file_error(name, size, is_hidden)),
                    )
    return list(deliveries.values())


def exclude_recorded(
    deliveries: Sequence[Delivery], recorded_df: DataFrame
) -> list[Delivery]:
    """Filter out deliveries whose name appears as a ``file_name`` in ``recorded_df``."""
    names = [[delivery.name] for delivery in deliveries]
    names_df = literal_df(recorded_df.sparkSession, {"file_name": "string"}, names)
    seen = {
        name
        for (name,) in recorded_df.join(names_df, "file_name", "semi")
        .distinct()
        .collect()
    }
    return [delivery for delivery in deliveries if delivery.name not in seen]


def _get_file_error(name: str, size: int, is_hidden: bool) -> str | None:
    if file_extension(name) not in EXTENSIONS:
        return f"File extension {file_extension(name)} not supported"
    if is_hidden:
        return "File is hidden by a name that starts with _ or ."
    return None if size else "File is empty"
