"""Session settings, in sessions that the library did not build."""

import subprocess
import sys
from pathlib import Path

from ledgerwatch.session import RUNTIME_SETTINGS

PLAIN_SESSION = """
from pyspark.sql import SparkSession
from ledgerwatch.session import RUNTIME_SETTINGS, prepare

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
prepare(spark)
assert {key: spark.conf.get(key) for key in RUNTIME_SETTINGS} == RUNTIME_SETTINGS
"""


def test_running_session_takes_every_runtime_setting(spark):
    assert [key for key in RUNTIME_SETTINGS if not spark.conf.isModifiable(key)] == []


def test_prepare_works_in_a_session_built_elsewhere():
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION], cwd=Path(__file__).parent.parent,
                          capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
