"""Export files taken in as they arrive: sound rows into the account table, malformed lines into quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from churnscope import schema as S
from churnscope.functions.parsing import cell_text
from churnscope.sources.csv_export import line_text, typed_cells
from churnscope.sources.store import write_batches
from churnscope.streaming.runner import read_batches, run_available

NAMES = [name for name, _ in S.EXPORT_COLUMNS]
FILE = T.StructField("file_name", T.StringType())
ACCOUNTS = T.StructType([FILE] + [T.StructField(name, kind) for name, kind in S.EXPORT_COLUMNS])
QUARANTINE = T.StructType([FILE, T.StructField("malformed_line", T.StringType())])


def is_header(text: Column) -> Column:
    """A header names the declared columns in order; it can stand anywhere in a file, so it is known by its text."""
    names = F.transform(F.split(text, ","), lambda cell: F.translate(F.lower(F.trim(cell)), " ", "_"))
    return names == F.array(*map(F.lit, NAMES))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The 20 columns of each line (file_name, line) that has data, or the line as malformed_line.

    Malformed: not 20 fields, or a cell with text that is no value of its column's type.
    """
    texts = lines.select("file_name", line_text(F.col("line")).alias("text")).where((F.col("text") != "") & ~is_header(F.col("text")))
    fields = F.split("text", ",", -1)
    cells = texts.select("*", *typed_cells(F.col("text")), F.size(fields).alias("fields"), F.transform(fields, cell_text).alias("cells"))
    broken = [F.get("cells", k).isNotNull() & F.col(name).isNull() for k, name in enumerate(NAMES)]
    malformed = (F.col("fields") != len(NAMES)) | reduce(lambda a, b: a | b, broken)
    judged = cells.withColumn("malformed", malformed)
    return judged.select("file_name", *[F.when(~F.col("malformed"), F.col(name)).alias(name) for name in NAMES],
                         F.when(F.col("malformed"), F.col("text")).alias("malformed_line"))


def take_in_exports(spark: SparkSession, files: str, file_name: Column, accounts: str, quarantine: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in each file that is new under ``files`` once; returns all rows taken in so far, sound and malformed.

    ``file_name`` names a row's file, usually from ``_metadata.file_path``.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        rows = parsed_lines(batch).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            malformed = F.col("malformed_line").isNotNull()
            count, bad = rows.agg(F.count(F.lit(1)), F.count_if(malformed)).first()
            write_batches(rows.where(~malformed).drop("malformed_line"), accounts, rows=count - bad)
            write_batches(rows.where(malformed).select("file_name", "malformed_line", "batch_id"), quarantine, rows=bad)
        finally:
            rows.unpersist()

    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(files).select(file_name.alias("file_name"), F.col("value").alias("line"))
    run_available(lines.writeStream.foreachBatch(store), checkpoint)
    taken = read_batches(spark, accounts, ACCOUNTS).unionByName(read_batches(spark, quarantine, QUARANTINE), allowMissingColumns=True)
    return taken.select("file_name", *NAMES, "malformed_line")
