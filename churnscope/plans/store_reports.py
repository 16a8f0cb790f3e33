"""Report jobs over the prediction store (the ``scored_history`` table).

These are the dashboard's data: listings of leavers and stayers, class counts,
rates, per-state and per-attribute leaving rates, and model-version accuracy.
Each ``*_SQL`` constant states the same result in plain SQL over a view named
``scored_history``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from churnscope.operators import buckets, reports
from churnscope.sources.store import read_store

# SQL for 100 * part / total rounded half up to two decimals from integer counts.
def _pct(part: str, total: str) -> str:
    return f"(CASE WHEN ({total}) = 0 THEN 0.0 ELSE ((20000 * ({part}) + ({total})) // (2 * ({total}))) / 100.0 END)"


def leaving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive attributes of every stored prediction of leaving (repeats kept)."""
    return reports.customers_with_prediction(read_store(spark, data_dir), reports.LEAVE)


LEAVING_CUSTOMERS_SQL = """
SELECT state, account_length, area_code, international_plan, voice_mail_plan
FROM scored_history WHERE prediction = 1.0
"""


def staying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive attributes of every stored prediction of staying (repeats kept)."""
    return reports.customers_with_prediction(read_store(spark, data_dir), reports.STAY)


STAYING_CUSTOMERS_SQL = """
SELECT state, account_length, area_code, international_plan, voice_mail_plan
FROM scored_history WHERE prediction = 0.0
"""


def churn_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored probability of leaving for every stored row."""
    return reports.churn_probabilities(read_store(spark, data_dir))


CHURN_PROBABILITIES_SQL = "SELECT probability[2] AS churn_probability FROM scored_history"


def leaving_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and [stay, leave] pair of every stored prediction of leaving."""
    return reports.scores_with_prediction(read_store(spark, data_dir), reports.LEAVE)


LEAVING_SCORES_SQL = "SELECT prediction, probability FROM scored_history WHERE prediction = 1.0"


def staying_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and [stay, leave] pair of every stored prediction of staying."""
    return reports.scores_with_prediction(read_store(spark, data_dir), reports.STAY)


STAYING_SCORES_SQL = "SELECT prediction, probability FROM scored_history WHERE prediction = 0.0"


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows per class, stay (prediction_0) and leave (prediction_1)."""
    return reports.class_counts(read_store(spark, data_dir))


PREDICTION_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE prediction = 0.0) AS BIGINT) AS prediction_0,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS prediction_1
FROM scored_history
"""


def total_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored prediction rows."""
    return reports.total_rows(read_store(spark, data_dir))


TOTAL_CLIENTS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_clients FROM scored_history"


def staying_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored rows predicted to stay."""
    return reports.staying_count(read_store(spark, data_dir))


STAYING_COUNT_SQL = "SELECT CAST(count(*) FILTER (WHERE prediction = 0.0) AS BIGINT) AS staying FROM scored_history"


def distinct_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct state values in the store, compared as exact text."""
    return reports.distinct_values(read_store(spark, data_dir), "state")


DISTINCT_STATES_SQL = "SELECT DISTINCT state FROM scored_history"


def unsubscribing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of stored rows predicted to leave."""
    return reports.class_rate(read_store(spark, data_dir), reports.LEAVE)


UNSUBSCRIBING_RATE_SQL = f"""
SELECT {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*)")} AS rate FROM scored_history
"""


def subscribing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of stored rows predicted to stay."""
    return reports.class_rate(read_store(spark, data_dir), reports.STAY)


SUBSCRIBING_RATE_SQL = f"""
SELECT {_pct("count(*) FILTER (WHERE prediction = 0.0)", "count(*)")} AS rate FROM scored_history
"""


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staying and leaving percentages, each rounded on its own."""
    return reports.rates(read_store(spark, data_dir))


RATES_SQL = f"""
SELECT {_pct("count(*) FILTER (WHERE prediction = 0.0)", "count(*)")} AS subscribing_rate,
       {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*)")} AS unsubscribing_rate
FROM scored_history
"""


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every global dashboard figure from one scan of the store."""
    return reports.dashboard_summary(read_store(spark, data_dir))


DASHBOARD_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_clients,
       CAST(count(*) FILTER (WHERE prediction = 0.0) AS BIGINT) AS prediction_0,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS prediction_1,
       {_pct("count(*) FILTER (WHERE prediction = 0.0)", "count(*)")} AS subscribing_rate,
       {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*)")} AS unsubscribing_rate
FROM scored_history
"""


def leaving_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions of leaving per state; states without a leaver are absent."""
    return reports.count_by(read_store(spark, data_dir), "state", reports.LEAVE)


LEAVING_BY_STATE_SQL = """
SELECT state, CAST(count(*) AS BIGINT) AS count FROM scored_history WHERE prediction = 1.0 GROUP BY state
"""


def staying_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions of staying per state."""
    return reports.count_by(read_store(spark, data_dir), "state", reports.STAY)


STAYING_BY_STATE_SQL = """
SELECT state, CAST(count(*) AS BIGINT) AS count FROM scored_history WHERE prediction = 0.0 GROUP BY state
"""


def _rate_by_sql(key: str) -> str:
    return f"""
SELECT {key}, {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*)")} AS churn_rate
FROM scored_history GROUP BY {key}
"""


def churn_rate_by_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving rate per number of customer service calls."""
    return reports.churn_rate_by(read_store(spark, data_dir), "customer_service_calls")


CHURN_RATE_BY_SERVICE_CALLS_SQL = _rate_by_sql("customer_service_calls")


def churn_rate_by_international_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving rate per international plan value (exact text)."""
    return reports.churn_rate_by(read_store(spark, data_dir), "international_plan")


CHURN_RATE_BY_INTERNATIONAL_PLAN_SQL = _rate_by_sql("international_plan")


def churn_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving rate per state, for the dashboard's state chart."""
    return reports.churn_rate_by(read_store(spark, data_dir), "state")


CHURN_RATE_BY_STATE_SQL = _rate_by_sql("state")


def churn_rate_by_area_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving rate per telephone area code."""
    return reports.churn_rate_by(read_store(spark, data_dir), "area_code", with_counts=True)


CHURN_RATE_BY_AREA_CODE_SQL = f"""
SELECT area_code, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS leavers,
       {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*)")} AS churn_rate
FROM scored_history GROUP BY area_code
"""


def churn_rate_by_voice_mail_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving rate per voice-mail plan value (exact text)."""
    return reports.churn_rate_by(read_store(spark, data_dir), "voice_mail_plan", with_counts=True)


CHURN_RATE_BY_VOICE_MAIL_PLAN_SQL = f"""
SELECT voice_mail_plan, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS leavers,
       {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*)")} AS churn_rate
FROM scored_history GROUP BY voice_mail_plan
"""


def ranking_quality_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model version ranks leavers above stayers, which accuracy hides when few leave."""
    return reports.ranking_quality(read_store(spark, data_dir), "model_version")


RANKING_QUALITY_BY_MODEL_VERSION_SQL = """
WITH rated AS (
  SELECT model_version, label_index, probability[2] AS p FROM scored_history
  WHERE label_index IN (0.0, 1.0) AND NOT isnan(coalesce(probability[2], 'nan'::DOUBLE))),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_version ORDER BY p) + (count(*) OVER (PARTITION BY model_version, p) - 1) / 2.0 AS place FROM rated),
scores AS (
  SELECT model_version, count(*) FILTER (label_index = 1) AS leavers, count(*) FILTER (label_index = 0) AS stayers,
         sum(place) FILTER (label_index = 1) AS places, avg((p - label_index) * (p - label_index)) AS brier_score
  FROM ranked GROUP BY model_version)
SELECT v.model_version, coalesce(leavers, 0) AS leavers, coalesce(stayers, 0) AS stayers,
       CASE WHEN leavers > 0 AND stayers > 0 THEN (places - leavers * (leavers + 1) / 2.0) / (leavers * stayers) END AS auc, brier_score
FROM (SELECT DISTINCT model_version FROM scored_history) v LEFT JOIN scores s ON v.model_version IS NOT DISTINCT FROM s.model_version
"""


def state_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: leaving and staying predictions and the leaving rate, in one pass."""
    return reports.state_overview(read_store(spark, data_dir))


STATE_OVERVIEW_SQL = f"""
SELECT state,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS leaving,
       CAST(count(*) FILTER (WHERE prediction = 0.0) AS BIGINT) AS staying,
       {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*) FILTER (WHERE prediction IN (0.0, 1.0))")} AS churn_rate
FROM scored_history GROUP BY state
"""


def leaving_customers_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers with identity and leave probability, for the leavers page."""
    return reports.leaving_customers_with_scores(read_store(spark, data_dir))


LEAVING_CUSTOMERS_WITH_SCORES_SQL = """
SELECT doc_id, customer_id, state, account_length, area_code, international_plan, voice_mail_plan,
       probability[2] AS churn_probability
FROM scored_history WHERE prediction = 1.0
"""


def stored_accuracy_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of stored predictions against known labels, per model version."""
    return reports.accuracy_by_model_version(read_store(spark, data_dir))


STORED_ACCURACY_BY_MODEL_VERSION_SQL = """
SELECT model_version,
       CAST(count(*) FILTER (WHERE label_index IS NOT NULL) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE label_index IS NOT NULL AND prediction = label_index) AS BIGINT) AS correct,
       CASE WHEN count(*) FILTER (WHERE label_index IS NOT NULL) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label_index IS NOT NULL AND prediction = label_index)::DOUBLE
                 / count(*) FILTER (WHERE label_index IS NOT NULL) END AS accuracy
FROM scored_history GROUP BY model_version
"""


def prediction_confusion_by_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts (label_index, prediction) per model version."""
    return reports.confusion_by_model_version(read_store(spark, data_dir))


PREDICTION_CONFUSION_BY_MODEL_VERSION_SQL = """
SELECT model_version, label_index, prediction, CAST(count(*) AS BIGINT) AS rows
FROM scored_history WHERE label_index IS NOT NULL GROUP BY model_version, label_index, prediction
"""


def churn_rate_by_account_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted leaving rate in about ten equal-count buckets of account length."""
    store = read_store(spark, data_dir)
    return buckets.equal_count_buckets(store, F.col("account_length"),
                                       F.col("prediction") == F.lit(1.0), 10)


def churn_rate_by_account_length_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account-length buckets with lengths ordered as text ('100' before '2')."""
    store = read_store(spark, data_dir)
    return buckets.equal_count_buckets(store, F.col("account_length").cast("string"),
                                       F.col("prediction") == F.lit(1.0), 10)


def store_native_account_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-length buckets drawn as the document store's auto-bucketing draws them.

    Unlike churn_rate_by_account_length, rows without an account length take
    part (first), bucket size rounds N / 10, and each bucket reports the
    store's boundaries (its first value, the next bucket's first value) beside
    the dashboard's '<min>-<max>' label. The window over the at most ten
    bucket rows runs in one task by design.
    """
    store = read_store(spark, data_dir)
    return buckets.document_store_buckets(store, F.col("account_length"), F.col("prediction") == F.lit(1.0), 10)


def _bucket_sql(key: str) -> str:
    # Greedy walk over the sorted distinct keys as a recursive query.
    return f"""
WITH RECURSIVE hist AS (
  SELECT {key} AS v, count(*) AS rows, count(*) FILTER (WHERE prediction = 1.0) AS leavers
  FROM scored_history WHERE account_length IS NOT NULL GROUP BY 1),
ordered AS (SELECT v, rows, leavers, row_number() OVER (ORDER BY v) AS rn FROM hist),
params AS (SELECT greatest(1, (2 * sum(rows) + 10) // 20) AS target FROM hist),
walk AS (
  SELECT rn, 1 AS bucket, rows AS filled FROM ordered WHERE rn = 1
  UNION ALL
  SELECT o.rn,
         CASE WHEN w.filled >= p.target AND w.bucket < 10 THEN w.bucket + 1 ELSE w.bucket END,
         CASE WHEN w.filled >= p.target AND w.bucket < 10 THEN o.rows ELSE w.filled + o.rows END
  FROM walk w JOIN ordered o ON o.rn = w.rn + 1 CROSS JOIN params p)
SELECT CAST(min(o.v) AS VARCHAR) || '-' || CAST(max(o.v) AS VARCHAR) AS range,
       CAST(sum(o.rows) AS BIGINT) AS rows, CAST(sum(o.leavers) AS BIGINT) AS leavers,
       {_pct("sum(o.leavers)", "sum(o.rows)")} AS churn_rate
FROM walk w JOIN ordered o USING (rn) GROUP BY w.bucket
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT),
       {_pct("count(*) FILTER (WHERE prediction = 1.0)", "count(*)")}
FROM scored_history WHERE account_length IS NULL HAVING count(*) > 0
"""


CHURN_RATE_BY_ACCOUNT_LENGTH_SQL = _bucket_sql("account_length")
CHURN_RATE_BY_ACCOUNT_LENGTH_TEXT_SQL = _bucket_sql("CAST(account_length AS VARCHAR)")
