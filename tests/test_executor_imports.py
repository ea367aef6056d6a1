"""Python tasks run without the package installed on the executors.

The event parser and the archive reader are shipped with the tasks, so a job
works when only the driver can import ``logsieve``.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
if spark.sparkContext.getCheckpointDir() is None:
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
from logsieve.plans import events, lookups
print(events.filter_status_string(spark, {tables!r}).count(),
      lookups.parse_kv_zip(spark, {tables!r}).count())
"""


def test_jobs_run_when_workers_cannot_import_the_package():
    workdir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    code = SCRIPT.format(repo=str(REPO), tables=f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    out = subprocess.run([sys.executable, "-c", code], cwd=workdir, env=env, capture_output=True,
                         text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    status_rows, zip_rows = map(int, out.stdout.split()[-2:])
    assert status_rows > 0 and zip_rows > 0
