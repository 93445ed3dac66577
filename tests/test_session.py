"""The shared folder of sessions that set none."""

import os
import subprocess
import sys

import pytest

from cellgrid.session import small_tasks

SCRIPT = """
from cellgrid.session import local_session, new_workspace, shared_folder
spark = local_session(1)
assert not spark.conf.get("spark.checkpoint.dir", None)
shared_folder(spark)
assert new_workspace(spark).startswith(shared_folder(spark).rstrip("/"))
spark.range(3).checkpoint().write.parquet(new_workspace(spark))
"""


def test_local_session_without_a_shared_folder_gets_one(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]


def test_small_tasks_last_only_for_their_step(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(n) for n in names]
    with pytest.raises(KeyError), small_tasks(spark, 500_000_001):
        assert spark.conf.get(names[0]) == "501"
        raise KeyError
    assert [spark.conf.get(n) for n in names] == before
    with small_tasks(spark, 3):
        assert spark.conf.get(names[0]) == before[0]
