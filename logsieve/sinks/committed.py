"""A table that gets each micro-batch of a stream exactly once, by two-phase commit.

Tasks write files that nobody sees yet.  When all are done, one small commit file
names them, and only then do they belong to the table.  A batch repeated after a
crash finds its commit file and removes the copies it has just written, so it does
not matter whether the crash came before or after the commit.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamArrowWriter, WriterCommitMessage

from logsieve.sinks.tables import existing_table

FORMAT = "committed_parquet"


@dataclass
class WrittenFile(WriterCommitMessage):
    """A file that one task has finished; no name if it had no rows."""

    name: str | None


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


class CommittedWriter(DataSourceStreamArrowWriter):
    """Writes micro-batches below ``path``: rows into ``rows``, commits into ``commits``."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = _open(self.path)
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        # Readers pass over names with an underscore in front, so half a file is never read.
        for batch in iterator:
            if writer is None:
                store.create_dir(f"{root}/rows", recursive=True)
                writer = pq.ParquetWriter(f"{root}/rows/_{name}", batch.schema, filesystem=store)
            writer.write_batch(batch)
        if writer is None:
            return WrittenFile(None)
        writer.close()
        store.move(f"{root}/rows/_{name}", f"{root}/rows/{name}")
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None], batchId: int) -> None:
        store, root = _open(self.path)
        target = f"{root}/commits/{batchId}.json"
        if store.get_file_info(target).type != fs.FileType.NotFound:
            self.abort(messages, batchId)
            return
        store.create_dir(f"{root}/commits", recursive=True)
        made = f"{root}/commits/_{uuid.uuid4().hex}"
        with store.open_output_stream(made) as out:
            out.write("".join(json.dumps({"file": m.name, "batch": batchId}) + "\n" for m in messages if m and m.name).encode())
        store.move(made, target)

    def abort(self, messages: list[WrittenFile | None], batchId: int) -> None:
        """Remove the files that this attempt has written."""
        store, root = _open(self.path)
        for m in messages:
            if m and m.name:
                store.delete_file(f"{root}/rows/{m.name}")


class CommittedParquet(DataSource):
    """Stream sink of ``committed_parquet``; the option ``path`` names the table's folder."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamWriter(self, schema, overwrite: bool) -> CommittedWriter:
        return CommittedWriter(self.options["path"])


def read_committed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all committed batches (none where nothing was committed yet)."""
    rows = existing_table(spark, f"{path}/rows", schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    committed = spark.read.schema("file string, batch bigint").json(f"{path}/commits")
    return (rows.withColumn("file", F.col("_metadata.file_name")).join(committed.select("file"), "file", "left_semi").drop("file"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
