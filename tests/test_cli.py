"""The command line runs a report end to end in its own Spark application."""

from __future__ import annotations

import os
import subprocess
import sys

from tests.conftest import data_folder

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_report_command(scratch):
    out = os.path.join(scratch, "report")
    proc = subprocess.run(
        [sys.executable, "-m", "roadstats", "report", data_folder("sf0.001"), out, "--format", "parquet",
         "--analysis", "get_top_vehicle_injuries:low=1,high=3", "--analysis", "count_two_wheelers"],
        cwd=REPO, capture_output=True, text=True, timeout=600)
    assert proc.returncode == 0, proc.stderr[-2000:]
    printed = dict(line.split("\t") for line in proc.stdout.strip().splitlines())
    assert printed["count_two_wheelers"] == "1"
    assert int(printed["get_top_vehicle_injuries"]) >= 3
    assert sorted(os.listdir(out)) == ["count_two_wheelers", "get_top_vehicle_injuries"]


def test_report_command_rejects_bad_format_before_writing(scratch):
    out = os.path.join(scratch, "bad")
    proc = subprocess.run([sys.executable, "-m", "roadstats", "report", data_folder("sf0.001"), out,
                           "--format", "xml"], cwd=REPO, capture_output=True, text=True, timeout=300)
    assert proc.returncode != 0
    assert not os.path.exists(out)
