"""Load-log jobs: the step log and the reports over it, and the run error report.

Each job takes the Spark session and the folder of raw tables. The ``_SQL``
constants state the same results in plain SQL over the raw tables; the test
suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import logs, quality
from storeledger.sources.tables import Sources
from storeledger.sources.warehouse import Warehouse


def step_log_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    return logs.step_log(Sources(spark, sf_dir).step_calls)


def build_step_log(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Build the step log from the loggers' calls and write it as a table."""
    steps = step_log_of(spark, sf_dir)
    return Warehouse.from_session(spark).write_new(steps, "step_log") if path is None else _write(steps, path)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_STEP_LOG_SQL = """
WITH starts AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY call_no, called_at, procedure_name NULLS FIRST,
                                          params NULLS FIRST) - 1 AS BIGINT) AS step_no,
         called_at AS started_at, COALESCE(procedure_name, '-') AS procedure_name, COALESCE(params, '-') AS params
  FROM step_calls WHERE call_kind = 'start'),
ends AS (
  SELECT run_id, step_ref, called_at AS ended_at, outcome, n_ok, n_failed, n_warnings FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, step_ref
      ORDER BY call_no DESC, called_at DESC, outcome DESC NULLS LAST, n_ok DESC NULLS LAST, n_failed DESC NULLS LAST,
               n_warnings DESC NULLS LAST) AS pick
    FROM step_calls WHERE call_kind = 'end' AND step_ref IS NOT NULL) WHERE pick = 1),
steps AS (
  SELECT s.run_id, s.step_no, s.started_at, s.procedure_name, s.params, e.ended_at,
         CASE WHEN e.ended_at IS NOT NULL
              THEN CAST(trunc((epoch_us(e.ended_at) - epoch_us(s.started_at)) / 1000000) AS BIGINT) END
           AS duration_s,
         CASE WHEN e.ended_at IS NOT NULL THEN COALESCE(e.outcome, 'Fin') END AS outcome,
         CASE WHEN e.ended_at IS NOT NULL THEN COALESCE(e.n_ok, 0) END AS n_ok,
         CASE WHEN e.ended_at IS NOT NULL THEN COALESCE(e.n_failed, 0) END AS n_failed,
         CASE WHEN e.ended_at IS NOT NULL THEN COALESCE(e.n_warnings, 0) END AS n_warnings
  FROM starts s LEFT JOIN ends e ON e.run_id = s.run_id AND e.step_ref = s.step_no)
"""

BUILD_STEP_LOG_SQL = _STEP_LOG_SQL + "SELECT * FROM steps"


def unfinished_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Steps that started and never ended: the restart candidates."""
    calls = Sources(spark, sf_dir).step_calls
    return logs.unfinished_steps(logs.step_log(calls), calls)


UNFINISHED_STEPS_SQL = _STEP_LOG_SQL + """
SELECT s.run_id, s.step_no, s.procedure_name, s.started_at, l.last_call_at
FROM steps s LEFT JOIN (SELECT run_id, MAX(called_at) AS last_call_at FROM step_calls GROUP BY run_id) l
  USING (run_id)
WHERE s.ended_at IS NULL
"""


def step_duration_by_procedure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Duration and outcome statistics of finished steps per procedure."""
    return logs.step_duration_by_procedure(step_log_of(spark, sf_dir))


STEP_DURATION_BY_PROCEDURE_SQL = _STEP_LOG_SQL + """
SELECT procedure_name, COUNT(*) AS n_steps, CAST(SUM(duration_s) AS BIGINT) AS total_s, MAX(duration_s) AS max_s,
       CAST(SUM(duration_s) AS DOUBLE) / COUNT(*) AS mean_s,
       COUNT(*) FILTER (WHERE outcome IS DISTINCT FROM 'Fin') AS n_error,
       CAST(SUM(n_ok) AS BIGINT) AS rows_ok, CAST(SUM(n_failed) AS BIGINT) AS rows_failed
FROM steps WHERE ended_at IS NOT NULL GROUP BY procedure_name
"""


def approx_step_duration_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finished step durations per procedure."""
    return logs.approx_step_duration_quantiles(step_log_of(spark, sf_dir))


def run_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line per load run: start, last end, steps started and finished, rows failed."""
    return logs.run_timeline(step_log_of(spark, sf_dir))


RUN_TIMELINE_SQL = _STEP_LOG_SQL + """
SELECT run_id, MIN(started_at) AS first_start, MAX(ended_at) AS last_end, COUNT(*) AS n_steps,
       COUNT(ended_at) AS n_finished, CAST(SUM(n_failed) FILTER (WHERE ended_at IS NOT NULL) AS BIGINT)
         AS n_failed_rows,
       COUNT(ended_at) = COUNT(*) AS complete
FROM steps GROUP BY run_id
"""


def error_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every run error with its run-log entry, ordered by log id (unmatched last)."""
    src = Sources(spark, sf_dir)
    return logs.error_report(src.run_log, src.run_errors)


ERROR_REPORT_SQL = """
SELECT l.log_id, l.started_at, l.ended_at, l.duration_s, l.procedure_name, l.step_no, e.error_text
FROM run_log l RIGHT JOIN run_errors e ON l.log_id = e.log_id
ORDER BY l.log_id NULLS LAST
"""


def error_counts_by_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run errors counted by error code, procedure and month of the run start."""
    src = Sources(spark, sf_dir)
    return logs.error_counts_by_code(logs.error_report(src.run_log, src.run_errors))


ERROR_COUNTS_BY_CODE_SQL = """
SELECT CAST(year(l.started_at) * 100 + month(l.started_at) AS INTEGER) AS month, l.procedure_name,
       CASE WHEN regexp_matches(e.error_text, '^ERR-[0-9]{5}:') THEN substr(e.error_text, 1, 9) ELSE 'OTHER' END
         AS code,
       COUNT(*) AS n_errors
FROM run_log l RIGHT JOIN run_errors e ON l.log_id = e.log_id
GROUP BY ALL
"""


def constraint_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run error rows breaking the table's declared rules (parent, NOT NULL, length)."""
    src = Sources(spark, sf_dir)
    return quality.constraint_violations(src.run_errors, src.run_log, fk="log_id", parent_key="log_id",
                                         not_null=["log_id"], max_len={"error_text": 255})


CONSTRAINT_VIOLATIONS_SQL = """
SELECT log_id, error_text, 'not_null' AS rule FROM run_errors WHERE log_id IS NULL
UNION ALL
SELECT log_id, error_text, 'foreign_key' FROM run_errors e
WHERE log_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM run_log l WHERE l.log_id = e.log_id)
UNION ALL
SELECT log_id, error_text, 'max_length' FROM run_errors WHERE length(error_text) > 255
"""
