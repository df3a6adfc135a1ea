"""Shared storage utilities: basic Hadoop file system operations and scratch folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import runs_on_one_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any file system accessible to the session. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def contains(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def is_mounted(self) -> bool:
        """Return whether the folder is on a local or mounted file system (``file:`` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def matches(self) -> list[str]:
        """Return the fully qualified path if it exists; otherwise expand it as a glob pattern."""
        if self._files.exists(self._root):
            return [self._files.getFileStatus(self._root).getPath().toString()]
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._root) or ()
        ]

    def file_sizes(self) -> dict[str, int]:
        """Recursively map each file's full path to its size in bytes, sorted by path."""
        sizes, folders = {}, [self._root]
        while folders:
            for entry in self._files.listStatus(folders.pop()):
                if entry.isDirectory():
                    folders.append(entry.getPath())
                else:
                    sizes[entry.getPath().toString()] = entry.getLen()
        return dict(sorted(sizes.items()))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self._rename(temp_path, self._entry(name))

    def hand_over(self, name: str, target: Folder) -> None:
        """Atomically move an entry to another existing folder on the same file system."""
        self._rename(self._entry(name), target._entry(name))

    def _entry(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _rename(self, source, target) -> None:
        # HDFS rejects a rename onto an existing file, but the local file system would overwrite it.
        if self._files.exists(target) or not self._files.rename(source, target):
            error_cls = FileExistsError if self._files.exists(target) else OSError
            raise error_cls(f"Cannot move {source} to {target}")


def escaped(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a pattern."""
    return re.sub(r"[][{},*?\\]", r"\\\g<0>", str(path))


def to_exact_glob(path: str) -> str:
    """Build a glob that matches only ``path``, which a stream needs to read a single file."""
    parent, slash, name = escaped(path).rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` folder.

    The setting is optional only for single-machine sessions, which fall back to a temporary folder.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    return f"{base_dir.rstrip('/')}/kerbside/{purpose}-{uuid.uuid4().hex}"


class Scratch(Folder):
    """A new scratch folder on shared storage, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(spark, scratch_folder(spark, purpose))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._root, True)

    def new_path(self) -> str:
        """Return a unique path inside the folder."""
        return f"{self.path}/{uuid.uuid4().hex}"

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back.

        The result has no lineage, survives executor loss, and has size statistics that let Spark
        choose between a broadcast and a shuffle.
        """
        path = self.new_path()
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``Scratch.materialize``, for a result that must outlive the calling function."""
    return Scratch(df.sparkSession, purpose).materialize(df)
