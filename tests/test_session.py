"""The checkpoint folder is the caller's choice, made when the session starts."""

import os
import subprocess
import sys

import pytest

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from starmart.sources import ensure_checkpoint_dir
builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
spark = (builder.config("spark.checkpoint.dir", sys.argv[1]) if sys.argv[1:] else builder).getOrCreate()
ensure_checkpoint_dir(spark)
print(spark.range(3).checkpoint().count(), "rows")
"""


@pytest.mark.parametrize("configured", [True, False])
def test_checkpoint_folder(tmp_path, configured):
    (tmp_path / "conf").mkdir()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.pathsep.join([root, *sys.path])}
    args = [str(tmp_path / "shared")] if configured else []
    run = subprocess.run([sys.executable, "-c", SCRIPT, *args], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=120)
    if configured:
        assert "3 rows" in run.stdout, run.stderr
    else:
        assert run.returncode and "spark.checkpoint.dir" in run.stderr.splitlines()[-1]
