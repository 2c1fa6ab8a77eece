"""Store the metadata reported by each step of a run.

Reports use the `run_messages` schema, so the metrics jobs also work on this library's own runs.
"""

import json
import logging
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from headgate.sources.schemas import SCHEMAS
from headgate.storage.files import Journal

logger = logging.getLogger(__name__)


class RunLog:
    """A log of step reports for one run. Reopening it with the same `run_id` appends to the existing log."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_id: int | None = None,
        tenant_id: int = 0,
    ):
        self.run_id = _new_id() if run_id is None else run_id
        self._tenant_id = tenant_id
        self._spark = spark
        self._location = location
        self._journal = Journal(spark, f"{location}/{self.run_id}")

    def report(self, step: str, /, **metadata: Any) -> None:
        """Record a report with key-value metadata for a step."""
        logger.info("run %s, %s: %s", self.run_id, step, metadata)
        self._journal.append(
            {
                "message_id": _new_id(),
                "tenant_id": self._tenant_id,
                "run_id": self.run_id,
                "step": step,
                "recorded_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
                "body": json.dumps(
                    {"kind": "report", "metadata": metadata}, default=str
                ),
            }
        )

    def reports(self, step: str) -> list[dict[str, Any]]:
        """Return the metadata reported by a step in this run, oldest first."""
        return [
            json.loads(entry["body"])["metadata"]
            for entry in self._journal.entries()
            if entry["step"] == step
        ]

    def all_messages(self) -> DataFrame:
        """Read the reports from all runs logged at this location."""
        return self._spark.read.schema(SCHEMAS["run_messages"]).json(
            self._location, recursiveFileLookup=True
        )


def _new_id() -> int:
    return uuid4().int % 2**62
