"""Journal of a run's completed steps, used to resume an interrupted run."""

from typing import Any

from pyspark.sql import SparkSession

from nightshelf.storage import files


class Journal:
    """Stores one small file per attempt and per completed step, written after the step's output."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._steps = {
            name.removesuffix(".json"): files.read_record(
                spark, f"{folder}/steps/{name}"
            )
            for name in files.list_names(spark, f"{folder}/steps")
        }

    def begin_attempt(self, job: str) -> int:
        """Record a new attempt of the run and return the attempt number.

        Raises FileExistsError for a different job type, which would wrongly reuse the run's outputs.
        """
        attempts_dir = f"{self._folder}/attempts"
        attempt = len(files.list_names(self._spark, attempts_dir)) + 1
        first_attempt = (
            files.read_record(self._spark, f"{attempts_dir}/1.json")
            if attempt > 1
            else {}
        )
        if first_attempt.get("job", job) != job:
            raise FileExistsError(
                f"{self._folder} belongs to another job; choose a new run id"
            )
        metadata = {
            "job": job,
            "application_id": self._spark.sparkContext.applicationId,
        }
        files.create_record(self._spark, f"{attempts_dir}/{attempt}.json", metadata)
        return attempt

    def is_done(self, step: str) -> bool:
        """Return whether any attempt has completed the step."""
        return step in self._steps

    def facts(self, step: str) -> dict[str, Any]:
        """Return the metadata that a completed step recorded for downstream steps."""
        return self._steps[step]

    def record(self, step: str, metadata: dict[str, Any]) -> None:
        """Mark a step as completed and persist its metadata."""
        files.create_record(self._spark, f"{self._folder}/steps/{step}.json", metadata)
        self._steps[step] = metadata
