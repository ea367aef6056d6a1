"""Two-phase commit: crashes before and after the commit leave each row once."""

from __future__ import annotations

import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark import cloudpickle

from logsieve.plans.routing import route_status_ip_age_batch
from logsieve.sinks.committed import FORMAT, CommittedParquet, CommittedWriter, read_committed
from logsieve.streaming import jobs


class Interrupted(CommittedWriter):
    """Fails once, before or after the commit, as if the job had been killed there."""

    def commit(self, messages, batchId):
        marker = Path(self.path) / "interrupted"
        first = not marker.exists()
        marker.touch()
        if first and self.when == "before":
            raise RuntimeError("killed before the commit")
        super().commit(messages, batchId)
        if first:
            raise RuntimeError("killed after the commit")

    def abort(self, messages, batchId):
        """A killed job removes nothing."""
        if (Path(self.path) / "retry").exists():
            super().abort(messages, batchId)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("when", ["before", "after"])
def test_a_repeated_batch_leaves_each_row_once(spark, scratch, when):
    class Source(CommittedParquet):
        def streamWriter(self, schema, overwrite):
            writer = Interrupted(self.options["path"])
            writer.when = when
            return writer

    spark.dataSource.register(Source)
    path = f"{scratch}/table"
    Path(path).mkdir()

    def run():
        stream = spark.readStream.schema("id bigint, text string").parquet(f"{scratch}/landing/*")
        query = (stream.repartition(3).writeStream.format(FORMAT).option("checkpointLocation", f"{scratch}/progress")
                 .trigger(availableNow=True).start(path))
        query.awaitTermination()

    spark.range(100).selectExpr("id", "if(id % 7 = 0, null, repeat('é', int(id))) text").write.parquet(f"{scratch}/landing/1")
    with pytest.raises(Exception, match="killed"):
        run()
    assert (Path(path) / "commits").exists() == (when == "after")
    (Path(path) / "retry").touch()
    run()
    spark.range(100, 150).selectExpr("id", "'x' text").write.parquet(f"{scratch}/landing/2")
    run()
    found = read_committed(spark, path, "id bigint, text string").collect()
    assert Counter(r.id for r in found) == Counter(range(150))
    assert all(r.text == (None if r.id % 7 == 0 else "é" * r.id) for r in found if r.id < 100)


def test_routed_rows_equal_the_batch_job(spark, sf01, scratch):
    found = jobs.store_routed_once(spark, sf01, root=f"{scratch}/job")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, route_status_ip_age_batch(spark, sf01).collect()))


def test_nothing_committed_reads_as_empty(spark, scratch):
    assert read_committed(spark, f"{scratch}/none", "id bigint").count() == 0
