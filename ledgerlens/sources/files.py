"""Delimited-text sources and sinks.

CSV exports mark missing values with many different texts and double the
quote character inside quoted fields.  The reader takes every column as
text, turns the missing-value texts into NULL and only then casts to the
declared types, so no row is lost to a parse error.  The writer quotes with
``"`` and escapes a quote by doubling it, which any spreadsheet reads back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark trims blanks around values when writing unless told not to; text is
# kept exactly as stored.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# NULL is written as an empty field and an empty text as "".  Reading with a
# NULL marker that never occurs in text keeps the two apart.
_READ_NULL_MARKER = "\u0000"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    missing_texts: Sequence[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV export into ``schema``.

    Columns are matched by position under the header row.  Texts listed in
    ``missing_texts`` become NULL in every column before casting; values
    that do not fit a column's type become NULL too.  With ``multi_line``
    fields may hold line breaks, and one task reads each file; without it a
    large file is split over many tasks.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).options(nullValue=_READ_NULL_MARKER, multiLine=multi_line).schema(text_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if missing_texts:
            c = F.when(c.isin(*missing_texts), F.lit(None)).otherwise(c)
        if not isinstance(f.dataType, T.StringType):
            if isinstance(f.dataType, (T.IntegerType, T.LongType)):
                # Whole numbers are kept exactly; "2006.0" is read as 2006.
                c = F.coalesce(c.try_cast(f.dataType), c.try_cast("double").try_cast(f.dataType))
            else:
                c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_positional(spark: SparkSession, path: str, names: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Read a headed CSV by column position, naming the columns ``names``
    whatever the header says (a spreadsheet range addressed by letter).  ``multi_line`` as in
    ``read_csv_table``."""
    raw = spark.read.options(**CSV_OPTIONS).options(nullValue=_READ_NULL_MARKER, multiLine=multi_line).csv(path)
    if len(raw.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(raw.columns)}")
    return raw.toDF(*names)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (one file per partition, no index column)."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
