"""The command-line entry point, run as its own process."""

import os
import subprocess
import sys

from tests import fixture_tables as fx

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args):
    env = {**os.environ, "PYTHONPATH": ROOT}
    return subprocess.run([sys.executable, "-m", "revlens", *args], cwd=ROOT, env=env,
                          capture_output=True, text=True, timeout=600)


def test_run_all_writes_outputs_and_fails_loudly(spark, scratch):
    source = fx.write_source(spark, os.path.join(scratch, "source"))
    sink = os.path.join(scratch, "out")
    done = run_cli("run-all", "--source", source, "--sink", sink, "--as-of", fx.AS_OF.isoformat())
    assert done.returncode == 0, done.stderr[-2000:]
    lines = done.stdout.strip().splitlines()
    assert len(lines) == 11
    assert "trending_businesses\t1" in lines
    assert os.path.isdir(os.path.join(sink, "model", "review_classifier_model"))
    # A second run without overwrite refuses the existing reports.
    assert run_cli("run-all", "--source", source, "--sink", sink).returncode == 1


def test_land_and_merge_commands(data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "landed")
    done = run_cli("land", "--source", source, "--root", root)
    assert done.returncode == 0, done.stderr[-2000:]
    assert {line.split("\t")[0] for line in done.stdout.strip().splitlines()} <= {
        "business", "user", "review", "checkin"}
    target = os.path.join(scratch, "businesses")
    done = run_cli("merge", "--dataset", "business", "--source", source, "--target", target)
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.isdir(os.path.join(target, "versions"))


def test_single_jobs(spark, scratch):
    source = fx.write_source(spark, os.path.join(scratch, "source"))
    sink = os.path.join(scratch, "out")
    done = run_cli("run", "--job", "trending", "--source", source, "--sink", sink, "--as-of", fx.AS_OF.isoformat())
    assert done.returncode == 0 and done.stdout.strip() == "rows\t1", done.stderr[-2000:]
    done = run_cli("run", "--job", "checkins", "--source", source, "--sink", sink)
    assert sorted(os.listdir(sink)) == ["business_checkins", "checkin_stats", "trending_businesses"], done.stderr[-2000:]
