"""Jobs over the raw account export lines (``account_csv_lines``).

Ingestion to a typed account table, per-file reconciliation, and the training
and batch-scoring jobs that start from the raw export files.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope import schema as S
from churnscope.functions.labels import label_index, split_part
from churnscope.operators import cleaning, modeling
from churnscope.plans import models as M
from churnscope.session import new_folder
from churnscope.sources import csv_export
from churnscope.sources.tables import read_table

LINES_TABLE = "account_csv_lines"
EXPORT_NAMES = [n for n, _ in S.EXPORT_COLUMNS]


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES_TABLE)


def ingest_account_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account rows from the export lines, written as a Parquet table."""
    typed = csv_export.ingest_lines(read_lines(spark, data_dir))
    path = new_folder(spark, "accounts")
    csv_export.write_accounts(typed, path)
    return spark.read.parquet(path)


def _text_sql(col: str) -> str:
    bom = f"CASE WHEN starts_with({col}, chr(65279)) THEN substr({col}, 2) ELSE {col} END"
    return f"CASE WHEN ends_with({bom}, chr(13)) THEN substr({bom}, 1, length({bom}) - 1) ELSE {bom} END"


def _cells_sql() -> str:
    out = []
    for i, (name, dtype) in enumerate(S.EXPORT_COLUMNS):
        cell = f"nullif(regexp_replace(f[{i + 1}], '^\"(.*)\"$', '\\1'), '')"
        if name in S.LONG_ATTRIBUTES:
            expr = f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN TRY_CAST({cell} AS BIGINT) END"
        elif name in S.DOUBLE_ATTRIBUTES:
            expr = (f"CASE WHEN {cell} = 'NaN' THEN 'NaN'::DOUBLE "
                    f"WHEN regexp_full_match({cell}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({cell} AS DOUBLE) END")
        else:
            expr = cell
        out.append(f"{expr} AS {name}")
    return ",\n       ".join(out)


_CLASSIFIED_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_text_sql("line")} AS text FROM account_csv_lines),
h AS (SELECT file_name, text AS header FROM l WHERE line_no = 1)
SELECT l.file_name, l.line_no, l.text,
       CASE WHEN l.text = '' THEN 'empty' WHEN l.text = h.header THEN 'header' ELSE 'data' END AS kind
FROM l LEFT JOIN h USING (file_name)
"""

_INGESTED_SQL = f"""
SELECT file_name, line_no,
       {_cells_sql()}
FROM (SELECT file_name, line_no, string_split(text, ',') AS f FROM ({_CLASSIFIED_SQL}) WHERE kind = 'data')
"""

INGEST_ACCOUNT_EXPORTS_SQL = _INGESTED_SQL


def account_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, headers, empty lines, data rows, complete and distinct rows.

    One pass: lines are grouped by (file, kind, completeness, typed row) with
    map-side partial counts, then rolled up per file.
    """
    classified = csv_export.classify_lines(read_lines(spark, data_dir))
    is_data = F.col("kind") == F.lit("data")
    cells = csv_export.typed_cells(F.col("text"))
    typed = classified.select("file_name", "kind",
                              *[F.when(is_data, c).alias(n) for c, n in zip(cells, EXPORT_NAMES)])
    typed = typed.withColumn("complete", is_data & cleaning.complete(typed, EXPORT_NAMES))
    grouped = typed.groupBy("file_name", "kind", "complete", *EXPORT_NAMES).agg(F.count(F.lit(1)).alias("n"))
    per_file = grouped.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("kind") == "header", F.col("n")).otherwise(0)).alias("header_lines"),
        F.sum(F.when(F.col("kind") == "empty", F.col("n")).otherwise(0)).alias("empty_lines"),
        F.sum(F.when(F.col("kind") == "data", F.col("n")).otherwise(0)).alias("data_rows"),
        F.sum(F.when(F.col("complete"), F.col("n")).otherwise(0)).alias("complete_rows"),
        F.count_if(F.col("complete")).alias("distinct_rows"))
    return per_file.select("file_name", *[F.col(c).cast("long") for c in
                                          ["lines", "header_lines", "empty_lines", "data_rows",
                                           "complete_rows", "distinct_rows"]])


def _complete_sql(cols) -> str:
    parts = []
    for c in cols:
        parts.append(f"{c} IS NOT NULL")
        if c in S.DOUBLE_ATTRIBUTES:
            parts.append(f"NOT isnan({c})")
    return " AND ".join(parts)


ACCOUNT_EXPORT_RECONCILIATION_SQL = f"""
WITH c AS ({_CLASSIFIED_SQL}),
d AS ({_INGESTED_SQL}),
per_file AS (SELECT file_name, count(*) AS lines,
                    count(*) FILTER (WHERE kind = 'header') AS header_lines,
                    count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
                    count(*) FILTER (WHERE kind = 'data') AS data_rows FROM c GROUP BY file_name),
comp AS (SELECT * FROM d WHERE {_complete_sql(EXPORT_NAMES)}),
per_file_complete AS (SELECT file_name, count(*) AS complete_rows FROM comp GROUP BY file_name),
per_file_distinct AS (SELECT file_name, count(*) AS distinct_rows
                      FROM (SELECT DISTINCT file_name, {", ".join(EXPORT_NAMES)} FROM comp) GROUP BY file_name)
SELECT p.file_name, CAST(lines AS BIGINT) AS lines, CAST(header_lines AS BIGINT) AS header_lines,
       CAST(empty_lines AS BIGINT) AS empty_lines, CAST(data_rows AS BIGINT) AS data_rows,
       CAST(coalesce(complete_rows, 0) AS BIGINT) AS complete_rows, CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows
FROM per_file p LEFT JOIN per_file_complete USING (file_name) LEFT JOIN per_file_distinct USING (file_name)
"""


def distinct_complete_rows(rows: DataFrame, required: list[str], extra: dict) -> DataFrame:
    """Rows equal in all 20 columns kept once, those missing a ``required`` value dropped.

    Completeness and the ``extra`` columns (functions of the 20 columns) are
    computed as outputs of the de-duplicating aggregate. Filters on aggregate
    outputs stay above it, so the typed cells are parsed once per line, map
    side, rather than again inside a filter pushed down to the scan.
    """
    grouped = rows.groupBy(*EXPORT_NAMES).agg(
        F.max(cleaning.complete(rows, required).cast("int")).alias("__complete"),
        *[F.max(expr).alias(name) for name, expr in extra.items()])
    return grouped.where(F.col("__complete") == 1).drop("__complete")


def export_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, distinct rows of the training exports with label index and split part.

    With no customer key in the files, the part comes from a hash of the
    row's 20 cells joined by commas.
    """
    rows = csv_export.ingest_lines(csv_export.export_files(read_lines(spark, data_dir), "_train.csv"))
    key = F.concat_ws(",", *[F.col(c).cast("string") for c in EXPORT_NAMES])
    rows = distinct_complete_rows(rows.select(*EXPORT_NAMES), EXPORT_NAMES,
                                  {S.LABEL_INDEX: label_index(S.RAW_LABEL), "part": split_part(key)})
    return rows.where(F.col(S.LABEL_INDEX).isNotNull())


def trained_export_model(spark: SparkSession, data_dir: str) -> M.TrainedModel:
    key = M._key(spark, data_dir, "export_forest", "account_csv_lines")
    if key not in M._CACHE:
        M._CACHE[key] = M.train_and_evaluate(spark, export_training_rows(spark, data_dir), "random_forest")
    return M._CACHE[key]


def train_from_account_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest straight from the raw training export files."""
    return M._metrics_frame(spark, trained_export_model(spark, data_dir))


def score_account_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw scoring export with the saved export-trained model."""
    model = modeling.load_model(trained_export_model(spark, data_dir).path)
    rows = csv_export.ingest_lines(csv_export.export_files(read_lines(spark, data_dir), "_score.csv"))
    rows = distinct_complete_rows(rows.select(*EXPORT_NAMES), S.ATTRIBUTES,
                                  {S.LABEL_INDEX: label_index(S.RAW_LABEL)})
    return modeling.score(model, rows, S.ATTRIBUTES + [S.LABEL_INDEX])
