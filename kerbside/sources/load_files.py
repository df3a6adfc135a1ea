"""Read and write the tab-separated text format used for database bulk loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.tables import Columns

_NULL_MARKER = r"\N"
# Escape sequences for characters not allowed in a field. Backslashes are handled separately.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_load_files(df: DataFrame, output_dir: str) -> None:
    """Write one line per row, without a header. Empty strings remain distinct from nulls."""

    def serialize(name: str, dtype: str) -> Column:
        text = F.col(name).cast("string")
        for char, escape in (
            {"\\": r"\\", **_ESCAPES}.items() if dtype == "string" else ()
        ):
            text = F.replace(text, F.lit(char), F.lit(escape))
        return F.coalesce(text, F.lit(_NULL_MARKER))

    df.select(
        F.concat_ws("\t", *(serialize(*column) for column in df.dtypes))
    ).write.text(output_dir)


def read_load_files(spark: SparkSession, input_dir: str, schema: Columns) -> DataFrame:
    """Read files written by ``write_load_files``."""

    def unescape(part: Column) -> Column:
        for char, escape in _ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(char))
        return part

    def deserialize(index: int, dtype: str) -> Column:
        text = F.nullif(F.col("cells")[index], F.lit(_NULL_MARKER))
        if dtype == "string":
            return F.array_join(F.transform(F.split(text, r"\\\\"), unescape), "\\")
        return text.cast(dtype)

    df = spark.read.text(input_dir, lineSep="\n").select(
        F.split("value", "\t").alias("cells")
    )
    return df.select(
        [deserialize(*column) for column in enumerate(schema.values())]
    ).toDF(*schema)
