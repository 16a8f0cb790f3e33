"""Jobs over the labelled account table (``subscriber_accounts``).

Cleaning, validation, the train/test split and the feature preparation that
training, scoring and publishing share. ``*_SQL`` constants state the same
results in SQL over a view named ``subscriber_accounts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope import schema as S
from churnscope.operators import cleaning, features
from churnscope.sources.tables import read_table

ACCOUNTS_TABLE = "subscriber_accounts"


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ACCOUNTS_TABLE)


def cleaned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_accounts(read_accounts(spark, data_dir))


def clean_training_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled accounts with the label renamed, incomplete rows and repeats dropped."""
    return cleaned_accounts(spark, data_dir)


def _complete_sql(cols: list[str]) -> str:
    checks = []
    for c in cols:
        checks.append(f"{c} IS NOT NULL")
        if c in S.DOUBLE_ATTRIBUTES:
            checks.append(f"NOT isnan({c})")
    return " AND ".join(checks)


_CLEANED_SQL = f"""
SELECT DISTINCT customer_id, {", ".join(S.ATTRIBUTES)}, churn AS label
FROM subscriber_accounts WHERE {_complete_sql(S.ATTRIBUTES + ["churn"])}
"""

CLEAN_TRAINING_ACCOUNTS_SQL = _CLEANED_SQL

_PART_SQL = "CASE WHEN ('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 100 < 70 THEN 'train' ELSE 'test' END"


def account_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and NaNs per column, and the rows cleaning drops as incomplete or repeated."""
    return cleaning.quality_report(read_accounts(spark, data_dir))


def _quality_sql() -> str:
    cols = ["customer_id"] + S.ATTRIBUTES + ["churn"]
    parts = []
    for c in cols:
        nan = f"count(*) FILTER (WHERE isnan({c}))" if c in S.DOUBLE_ATTRIBUTES else "0"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
                     f"CAST({nan} AS BIGINT) AS nan_count FROM subscriber_accounts")
    parts.append(f"""SELECT '*', CAST((SELECT count(*) FROM subscriber_accounts)
                      - (SELECT count(*) FROM subscriber_accounts WHERE {_complete_sql(S.ATTRIBUTES + ["churn"])}) AS BIGINT),
                     CAST((SELECT count(*) FROM subscriber_accounts WHERE {_complete_sql(S.ATTRIBUTES + ["churn"])})
                      - (SELECT count(*) FROM ({_CLEANED_SQL})) AS BIGINT)""")
    return "\nUNION ALL\n".join(parts)


ACCOUNT_QUALITY_REPORT_SQL = _quality_sql()


def customer_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose cleaned rows disagree only in the label."""
    return cleaning.label_conflicts(cleaned_accounts(spark, data_dir))


CUSTOMER_LABEL_CONFLICTS_SQL = f"""
WITH c AS ({_CLEANED_SQL}),
conflicted AS (SELECT DISTINCT customer_id FROM c GROUP BY customer_id, {", ".join(S.ATTRIBUTES)}
               HAVING count(DISTINCT label) > 1)
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows FROM c WHERE customer_id IN (SELECT customer_id FROM conflicted)
GROUP BY customer_id
"""


def preview_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 cleaned accounts by customer_id, label, then the attributes in order."""
    cleaned = cleaned_accounts(spark, data_dir)
    return cleaning.preview(cleaned, ["customer_id", S.LABEL] + S.ATTRIBUTES, 20)


PREVIEW_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id, label, {", ".join(S.ATTRIBUTES)}) AS INTEGER) AS rank, *
FROM ({_CLEANED_SQL}) ORDER BY customer_id, label, {", ".join(S.ATTRIBUTES)} LIMIT 20
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test part of each cleaned customer, from a seeded hash of its id."""
    cleaned = cleaned_accounts(spark, data_dir)
    return features.with_part(cleaned.select("customer_id").distinct())


SPLIT_TRAIN_TEST_SQL = f"SELECT DISTINCT customer_id, {_PART_SQL} AS part FROM ({_CLEANED_SQL})"


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered index of state and plan values over the training part."""
    train = features.training_rows(cleaned_accounts(spark, data_dir))
    return features.category_index(train, S.TEXT_ATTRIBUTES)


INDEX_CATEGORIES_SQL = f"""
WITH t AS (SELECT * FROM ({_CLEANED_SQL}) WHERE {_PART_SQL} = 'train'),
long AS (SELECT 'state' AS column_name, state AS value FROM t
         UNION ALL SELECT 'international_plan', international_plan FROM t
         UNION ALL SELECT 'voice_mail_plan', voice_mail_plan FROM t),
freq AS (SELECT column_name, value, CAST(count(*) AS BIGINT) AS frequency FROM long GROUP BY 1, 2)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS index
FROM freq
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 numeric attributes of each cleaned account as one array of doubles."""
    cleaned = cleaned_accounts(spark, data_dir)
    return cleaned.select("customer_id", S.LABEL, features.raw_features().alias("raw_features"))


ASSEMBLE_FEATURES_SQL = f"""
SELECT customer_id, label, [{", ".join(f"CAST({c} AS DOUBLE)" for c in S.FEATURES)}] AS raw_features
FROM ({_CLEANED_SQL})
"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature scaling factor: sample standard deviation over the training part."""
    train = features.training_rows(cleaned_accounts(spark, data_dir))
    return features.feature_std(train)


SCALE_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS feature, stddev_samp(CAST({c} AS DOUBLE)) AS std "
    f"FROM ({_CLEANED_SQL}) WHERE {_PART_SQL} = 'train'"
    for i, c in enumerate(S.FEATURES))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, part, fixed label index and features scaled by training deviations."""
    cleaned = cleaned_accounts(spark, data_dir)
    stds = features.std_vector(features.training_rows(cleaned))
    return features.feature_table(cleaned, stds)


BUILD_FEATURE_TABLE_SQL = f"""
WITH c AS ({_CLEANED_SQL}),
s AS (SELECT {", ".join(f"stddev_samp(CAST({c} AS DOUBLE)) AS s_{c}" for c in S.FEATURES)}
      FROM c WHERE {_PART_SQL} = 'train')
SELECT customer_id, {_PART_SQL} AS part,
       CASE label WHEN 'True' THEN 1.0 WHEN 'False' THEN 0.0 END AS label_index,
       [{", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE CAST({c} AS DOUBLE) / s_{c} END" for c in S.FEATURES)}] AS features
FROM c, s
"""
