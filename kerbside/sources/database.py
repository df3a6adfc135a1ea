"""JDBC access to an external relational database."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import is_local_mode
from kerbside.sources.storage import Folder, scratch_folder

URL_SETTING = "spark.kerbside.database.url"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection properties, such as ``user`` and ``password``.

    ``connections`` limits concurrent write tasks, and ``batch_size`` limits rows per JDBC batch.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 10_000

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the configured database, falling back to a new embedded one in local mode."""
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        db_dir = urlparse(scratch_folder(spark, "database")).path
        Folder(spark, f"file:{db_dir}").create()
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
        return cls(spark, f"jdbc:derby:{db_dir}/tables;create=true")

    def renaming(self, table: str, new_name: str) -> str:
        """Build the dialect-specific SQL statement to rename a table."""
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"

    def read(self, table: str) -> DataFrame:
        """Read a table or a parenthesized, aliased subquery over a single connection."""
        options = {**self.properties, "preferTimestampNTZ": "true"}
        return self.spark.read.jdbc(self.url, table, properties=options)

    def write_new(self, table: str, df: DataFrame) -> None:
        """Create a table and load it in parallel. Each task commits independently."""
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(self.batch_size),
        }
        df.write.jdbc(self.url, table, properties={**self.properties, **options})

    def table_names(self) -> set[str]:
        """Return the table names in the connection's schema."""
        with closing(self._connect()) as connection:
            tables = connection.getMetaData().getTables(
                None, connection.getSchema(), None, None
            )
            names = set()
            while tables.next():
                names.add(tables.getString("TABLE_NAME"))
            return names

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes a statement and returns the affected row count.

        Commits on success and rolls back on error.
        """
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement().executeLargeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a case-sensitive ANSI SQL identifier."""
    return '"' + name.replace('"', '""') + '"'
