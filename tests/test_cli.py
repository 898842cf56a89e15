"""The command line runs jobs by name with input and output paths."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from skymood.session import fresh_work_path


def test_count_lines_job(spark):
    folder = fresh_work_path(spark, "cli-lines")
    # Made-up collected lines, a repeat and an empty line included.
    spark.createDataFrame([("a :)",), ("a :)",), ("",)], "value string").coalesce(1).write.text(folder)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run([sys.executable, "-m", "skymood", "count-emoticon-lines", "--input", folder],
                          capture_output=True, text=True, env=env, timeout=300, cwd=repo)
    assert done.returncode == 0, done.stderr[-2000:]
    assert json.loads(done.stdout.strip().splitlines()[-1]) == {"n_lines": 3}
