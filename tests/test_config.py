"""A local session without any settings can run jobs that store data."""

from __future__ import annotations

import os
import subprocess
import sys

from landed import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SCRIPT = """
import sys
from crawlscope.config import build_session, checkpoint_root
from crawlscope.plans import store_jobs
spark = build_session("local[2]")
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert checkpoint_root(spark) == checkpoint_root(spark)
print("rows", store_jobs.load_watchlist_typed(spark, sys.argv[1]).count())
"""


def test_session_without_checkpoint_setting(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": ROOT}
    run = subprocess.run([sys.executable, "-c", SCRIPT, data_dir("sf0.001")], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
    assert int(run.stdout.split("rows ")[1]) > 0
