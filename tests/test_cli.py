"""The command line writes a report and refuses to replace it unless asked."""

import glob
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = {**os.environ, "PYTHONPATH": REPO}
    return subprocess.run([sys.executable, "-m", "ridescope", *args], env=env,
                          capture_output=True, text=True, timeout=600)


def test_report_command(data_root, scratch_dir):
    out = f"{scratch_dir}/yearly"
    first = _run("report", "yearly_rides", f"{data_root}/sf0.001", out, "--format", "csv")
    assert first.returncode == 0, first.stderr[-2000:]
    lines = open(glob.glob(f"{out}/*.csv")[0]).read().splitlines()
    assert lines[0] == "service,year,rides" and len(lines) > 1
    again = _run("report", "yearly_rides", f"{data_root}/sf0.001", out, "--format", "csv")
    assert again.returncode != 0
    forced = _run("report", "yearly_rides", f"{data_root}/sf0.001", out, "--format", "csv", "--overwrite")
    assert forced.returncode == 0, forced.stderr[-2000:]
