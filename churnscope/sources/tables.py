"""Access to the raw tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.session import new_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Size and time of the last change of a table, from the cluster's file system."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(folder).getLength(), fs.getFileStatus(folder).getModificationTime()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path that a file stream can watch.

    A file stream watches a folder; a table stored as a single Parquet file is
    turned into a one-file glob (last character in brackets) so it can be
    replayed as a stream too. The check goes through the cluster's file
    system, so it works for any storage scheme.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a Parquet table (folder or single file) as a stream of appended rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def written(df: DataFrame, kind: str, partition_by: list[str] | None = None) -> DataFrame:
    """The same rows, written to the shared run folder and read back: computed once, and kept if executors are lost."""
    path = new_folder(df.sparkSession, kind)
    df.write.partitionBy(*partition_by or []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
