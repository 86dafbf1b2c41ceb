"""Load logs: the step log built from the loggers' calls, and the error report.

A load logs a 'start' call when a step begins and an 'end' call naming the
step it closes. The step log pairs them: a step's number is its position among
the run's start calls by call number, and the latest end call for that number
closes it. Omitted arguments take the logger's defaults ('-' for procedure and
parameters, 'Fin' and 0 for a finished step's outcome and counters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.expressions import error_code, whole_seconds, year_month

DEFAULT_TEXT = "-"
DEFAULT_OUTCOME = "Fin"

STEP_LOG_COLUMNS = ["run_id", "step_no", "started_at", "procedure_name", "params", "ended_at",
                    "duration_s", "outcome", "n_ok", "n_failed", "n_warnings"]


def step_starts(calls: DataFrame) -> DataFrame:
    """Start calls numbered 0, 1, 2... within their run by call number."""
    order = Window.partitionBy("run_id").orderBy("call_no", "called_at", "procedure_name", "params")
    return (calls.where(F.col("call_kind") == "start")
            .select("run_id", (F.row_number().over(order) - 1).cast("bigint").alias("step_no"),
                    F.col("called_at").alias("started_at"),
                    F.coalesce("procedure_name", F.lit(DEFAULT_TEXT)).alias("procedure_name"),
                    F.coalesce("params", F.lit(DEFAULT_TEXT)).alias("params")))


def latest_ends(calls: DataFrame) -> DataFrame:
    """The end call with the largest call number per (run, step it closes)."""
    ends = calls.where((F.col("call_kind") == "end") & F.col("step_ref").isNotNull())
    # Calls with equal numbers and times are told apart by their values, so the order of arrival never matters.
    last = F.max(F.struct("call_no", "called_at", "outcome", "n_ok", "n_failed", "n_warnings"))
    return (ends.groupBy("run_id", F.col("step_ref").alias("step_no")).agg(last.alias("e"))
            .select("run_id", "step_no", "e.*").drop("call_no").withColumnRenamed("called_at", "ended_at"))


def step_log(calls: DataFrame) -> DataFrame:
    """One row per start call, with its closing end call's timing, outcome and counters."""
    joined = step_starts(calls).join(latest_ends(calls), ["run_id", "step_no"], "left")
    ended = F.col("ended_at").isNotNull()

    def default(c: str, value):
        return F.when(ended, F.coalesce(F.col(c), F.lit(value))).alias(c)

    return joined.select(
        "run_id", "step_no", "started_at", "procedure_name", "params", "ended_at",
        F.when(ended, whole_seconds("started_at", "ended_at")).cast("bigint").alias("duration_s"),
        default("outcome", DEFAULT_OUTCOME),
        default("n_ok", 0).cast("bigint"), default("n_failed", 0).cast("bigint"),
        default("n_warnings", 0).cast("bigint"))


def unfinished_steps(steps: DataFrame, calls: DataFrame) -> DataFrame:
    """Steps with no end call, with the time of their run's latest call."""
    last_call = calls.groupBy("run_id").agg(F.max("called_at").alias("last_call_at"))
    return (steps.where(F.col("ended_at").isNull())
            .join(last_call, "run_id", "left")
            .select("run_id", "step_no", "procedure_name", "started_at", "last_call_at"))


def step_duration_by_procedure(steps: DataFrame) -> DataFrame:
    done = steps.where(F.col("ended_at").isNotNull())
    return (done.groupBy("procedure_name").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.sum("duration_s").alias("total_s"),
        F.max("duration_s").alias("max_s"),
        F.count_if(~F.col("outcome").eqNullSafe(F.lit(DEFAULT_OUTCOME))).alias("n_error"),
        F.sum("n_ok").alias("rows_ok"),
        F.sum("n_failed").alias("rows_failed"))
        .select("procedure_name", "n_steps", "total_s", "max_s",
                (F.col("total_s") / F.col("n_steps")).cast("double").alias("mean_s"),
                "n_error", "rows_ok", "rows_failed"))


def approx_step_duration_quantiles(steps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 of finished step durations per procedure (rank error <= 1/accuracy)."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (steps.where(F.col("ended_at").isNotNull()).groupBy("procedure_name")
            .agg(F.count(F.lit(1)).alias("n_steps"), q.alias("q"))
            .select("procedure_name", "n_steps", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def run_timeline(steps: DataFrame) -> DataFrame:
    return (steps.groupBy("run_id").agg(
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
        F.count(F.lit(1)).alias("n_steps"),
        F.count("ended_at").alias("n_finished"),
        F.sum(F.when(F.col("ended_at").isNotNull(), F.col("n_failed"))).alias("n_failed_rows"))
        .withColumn("complete", F.col("n_finished") == F.col("n_steps")))


def error_report(run_log: DataFrame, run_errors: DataFrame) -> DataFrame:
    """Every error row with its run-log entry; errors with no entry keep NULL
    log fields (their id too) and sort last."""
    e = run_errors.select(F.col("log_id").alias("__error_log_id"), "error_text")
    joined = run_log.join(e, run_log["log_id"] == e["__error_log_id"], "right")
    return (joined.select("log_id", "started_at", "ended_at", "duration_s", "procedure_name", "step_no",
                          "error_text")
            .orderBy(F.asc_nulls_last("log_id"), F.asc_nulls_last("error_text")))


def error_counts_by_code(report: DataFrame) -> DataFrame:
    return (report.groupBy(year_month("started_at").alias("month"), "procedure_name",
                           error_code("error_text").alias("code"))
            .agg(F.count(F.lit(1)).alias("n_errors")))
