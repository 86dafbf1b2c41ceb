"""The load step logger: start and end calls appended to a ``step_calls`` table.

A load calls ``start`` when a step begins (getting the step's number, its
position among the run's starts) and ``end`` when it finishes. Calls are rows
with the same schema as the raw ``step_calls`` table, so the step log, the
restart logic and every log report read the library's own log the same way.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.sources.tables import SCHEMAS
from storeledger.sources.warehouse import append_rows, read_if_exists


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class StepLogger:
    """Logs the steps of one load run to the step_calls table at ``path``.

    Passing the ``run_id`` of an earlier run continues it: step and call
    numbers go on from what the table already holds for that run. The table
    is partitioned by run, so a run reads and lists only its own calls.
    """

    def __init__(self, spark: SparkSession, path: str, run_id: int | None = None):
        self.spark = spark
        self.path = path
        self.run_id = int(run_id) if run_id is not None else time.time_ns() // 1000
        self.next_call = 0
        self.next_step = 0
        existing = self._run_calls()
        if existing is not None:
            row = (existing.agg(F.max("call_no").alias("last"),
                        F.count_if(F.col("call_kind") == "start").alias("starts")).first())
            if row["last"] is not None:
                self.next_call = row["last"] + 1
                self.next_step = row["starts"]

    def _append(self, kind: str, step_ref=None, procedure=None, params=None,
                outcome=None, n_ok=None, n_failed=None, n_warnings=None) -> None:
        row = (self.run_id, self.next_call, kind, _now(), step_ref, procedure, params,
               outcome, n_ok, n_failed, n_warnings)
        self.next_call += 1
        append_rows(self.spark, self.path, [row], SCHEMAS["step_calls"], ("run_id",))

    def _run_calls(self) -> DataFrame | None:
        run_dir = f"{self.path}/run_id={self.run_id}"
        calls = read_if_exists(self.spark, run_dir)
        if calls is None:
            return None
        return calls.select(F.lit(self.run_id).cast("bigint").alias("run_id"), *calls.columns)

    def start(self, procedure: str | None = None, params: str | None = None) -> int:
        step = self.next_step
        self._append("start", procedure=procedure, params=params)
        self.next_step += 1
        return step

    def end(self, step_no: int, outcome: str | None = None, n_ok: int | None = None,
            n_failed: int | None = None, n_warnings: int | None = None, params: str | None = None) -> None:
        self._append("end", step_ref=step_no, params=params, outcome=outcome,
                     n_ok=n_ok, n_failed=n_failed, n_warnings=n_warnings)

    def entry_id(self, step_no: int) -> int:
        """The id under which a step's errors are recorded. A run has fewer than 1,000 steps."""
        return self.run_id * 1000 + step_no

    def calls(self) -> DataFrame:
        """This run's calls."""
        existing = self._run_calls()
        if existing is None:
            return self.spark.createDataFrame([], SCHEMAS["step_calls"])
        return existing.select(*SCHEMAS["step_calls"].fieldNames())

    def all_calls(self) -> DataFrame | None:
        """Every run's calls in the table."""
        return read_if_exists(self.spark, self.path)
