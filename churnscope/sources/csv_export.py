"""Account export files: raw CSV text lines to typed account rows.

An export arrives as text lines (file_name, line_no, line). Each file starts
with a header naming the 20 columns; the first header may start with a
byte-order mark, lines may end in a carriage return, a file may repeat its
header after an empty line, and cells may be quoted, empty or malformed.
Fields bind by position to the declared columns and convert strictly: a cell
that is not a value of its column's type becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from churnscope import schema as S
from churnscope.functions.parsing import cell_text, strict_double, strict_long
from churnscope.operators.cleaning import normalize_names


def line_text(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r\\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` and ``kind`` ('header', 'empty' or 'data') to every line.

    A file's header is its first line (line numbers are 1-based), and any line
    with the same text is a header too. The header table is a filtered scan
    with one row per file, joined back on file_name: adaptive execution
    broadcasts it when it is small and otherwise falls back to a shuffle join
    with skew splitting. A file without a first line has no header.
    """
    texts = lines.withColumn("text", line_text(F.col("line")))
    headers = texts.where(F.col("line_no") == F.lit(1)).select("file_name", F.col("text").alias("header"))
    joined = texts.join(headers, "file_name", "left")
    kind = (F.when(F.col("text") == F.lit(""), F.lit("empty"))
            .when(F.col("header").isNotNull() & (F.col("text") == F.col("header")), F.lit("header"))
            .otherwise(F.lit("data")))
    return joined.withColumn("kind", kind).drop("header")


def typed_cells(text: Column) -> list[Column]:
    """The 20 declared columns of one data line, bound by position."""
    fields = F.split(text, ",", -1)
    cols = []
    for i, (name, dtype) in enumerate(S.EXPORT_COLUMNS):
        cell = cell_text(F.get(fields, i))
        if isinstance(dtype, T.LongType):
            value = strict_long(cell)
        elif isinstance(dtype, T.DoubleType):
            value = strict_double(cell)
        else:
            value = cell
        cols.append(value.alias(name))
    return cols


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed account rows (file_name, line_no, 20 columns) from raw export lines.

    Header and empty lines yield nothing; repeated lines give repeated rows.
    """
    data = classify_lines(lines).where(F.col("kind") == F.lit("data"))
    return data.select("file_name", "line_no", *typed_cells(F.col("text")))


def export_files(lines: DataFrame, suffix: str) -> DataFrame:
    """Lines of the files whose name ends in ``suffix`` (e.g. '_train.csv')."""
    return lines.where(F.col("file_name").endswith(suffix))


def read_subscribers(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files directly, with the declared 20-column schema.

    The header row is skipped and columns bind by position; unparsable cells
    become null. Column names follow the declared, normalized names.
    """
    schema = T.StructType([T.StructField(n, t) for n, t in S.EXPORT_COLUMNS])
    df = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return normalize_names(df)


def write_accounts(df: DataFrame, path: str) -> None:
    """Write the typed account table as Parquet."""
    df.write.mode("errorifexists").parquet(path)
