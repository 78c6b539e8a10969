"""A durable list of finished steps, from which the next run of a job goes on."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SCHEMA = "step string, note string, finished_at timestamp"


class Ledger:
    """Finished steps in a folder that every run can reach.

    A step is one small file, which appears whole or not at all. So a step
    is finished once its row is here, whatever was written before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def steps(self) -> list[tuple[str, str]]:
        """Step and note in the order in which they were finished: one row for each run, read by the driver."""
        try:
            rows = self.spark.read.schema(SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [(r["step"], r["note"]) for r in rows.orderBy("finished_at").collect()]

    def last(self) -> tuple[str, str] | None:
        steps = self.steps()
        return steps[-1] if steps else None

    def finish(self, step: str, note: str = "") -> None:
        row = self.spark.createDataFrame([(step, note)], "step string, note string")
        row.selectExpr("step", "note", "current_timestamp() AS finished_at").coalesce(1).write.mode("append").parquet(self.path)
