"""The work folder of sessions that do and do not name one, each in a process of its own."""

import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = str(Path(__file__).resolve().parent.parent)


def run(code: str, conf_dir: Path) -> str:
    """The last line the code prints, in a process with no Spark defaults."""
    env = os.environ | {"PYTHONPATH": REPO, "SPARK_CONF_DIR": str(conf_dir)}
    done = subprocess.run(
        [sys.executable, "-c", textwrap.dedent(code)], env=env, capture_output=True, text=True, timeout=300
    )
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout.strip().splitlines()[-1]


def test_a_writing_job_runs_in_a_session_without_a_checkpoint_folder(tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stored = run(f"""
        from paylens.plans import jobs
        from paylens.session import local_session
        spark = local_session(2)
        print(jobs.ingest_messages_batch(spark, {root!r}).count())
    """, tmp_path)
    assert int(stored) > 0


def test_a_folder_given_to_set_checkpoint_dir_is_used(tmp_path):
    used = run(f"""
        from paylens.session import checkpoint_root, local_session
        spark = local_session(2)
        spark.sparkContext.setCheckpointDir({str(tmp_path)!r})
        assert checkpoint_root(spark) == checkpoint_root(spark)
        print(checkpoint_root(spark))
    """, tmp_path)
    assert str(tmp_path) in used
