"""Readers and writers of headerless text tables with ``::``, tab or pipe between the values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.sources.tables import SCHEMAS


def read_text_table(spark: SparkSession, path: str, table: str, separator: str = "::",
                    columns: list[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Table ``table`` from text lines without header or quotes, with the types declared for it.

    ``columns`` names the values of a line in their order, by default that of
    the declared schema.  Columns that a file lacks are null, values under
    other names are skipped.  Older files are encoded in ``ISO-8859-1``.
    """
    schema = SCHEMAS[table]
    names = columns or schema.names
    lines = (spark.read.option("sep", separator).option("quote", "").option("escape", "").option("encoding", encoding)
             .option("emptyValue", "").option("nullValue", "\\N").schema(", ".join(f"`{c}` string" for c in names)).csv(path))
    return lines.select(*[(F.col(f.name) if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def write_text_table(df: DataFrame, path: str, separator: str = "::") -> None:
    r"""One line for each row, values joined by ``separator``; null is written as ``\N``."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns]
    df.select(F.concat_ws(separator, *values)).write.text(path)
