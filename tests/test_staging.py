"""Staged data is there while the application runs, and gone afterwards."""

import subprocess
import sys
import time
from pathlib import Path

SCRIPT = """
import os, sys
from marginwatch.session import build_session
from marginwatch.sources.sinks import stage
spark = build_session("local[1]", conf={"spark.checkpoint.dir": sys.argv[1]})
assert stage(spark.range(5), "numbers").count() == 5
print(len(os.listdir(sys.argv[1] + "/marginwatch")))
"""


def test_staged_data_goes_with_the_application(tmp_path):
    command = [sys.executable, "-c", SCRIPT, str(tmp_path)]
    out = subprocess.run(command, capture_output=True, text=True, check=True, cwd=Path(__file__).parents[1])
    assert out.stdout.split()[-1] == "1"
    until = time.time() + 30  # the JVM ends shortly after the script
    while list((tmp_path / "marginwatch").iterdir()) and time.time() < until:
        time.sleep(0.2)
    assert not list((tmp_path / "marginwatch").iterdir())
