"""Running streaming jobs: triggers, checkpoints and draining.

A job is started with a trigger.  Services use a processing-time trigger
(every 1, 10 or 50 seconds); ``DRAIN`` processes everything available in
as many micro-batches as the source limits allow, then stops, which is how
a backlog is replayed or a job is run on a schedule.  Progress lives in the
checkpoint folder, so a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logsieve.session import run_folder

DRAIN = {"availableNow": True}


def every(seconds: int) -> dict:
    """A processing-time trigger firing every ``seconds``."""
    return {"processingTime": f"{seconds} seconds"}


@dataclass(frozen=True)
class JobFolders:
    """Output tables and checkpoint of one streaming job."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def job_folders(spark: SparkSession, name: str, root: str | None = None) -> JobFolders:
    """Folders of a job at ``root``, or a fresh one under the checkpoint folder."""
    return JobFolders(root or run_folder(spark, name))


def wait(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Block until a draining query has stopped; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_s)
    exc = query.exception()
    if exc is not None:
        raise exc
    return query

