"""Session helpers and the command line."""

from __future__ import annotations

from leadlake.__main__ import job_names, main
from leadlake.session import checkpoint_root, cluster_conf, materialize, work_dir
from support import data_dir


def test_cluster_conf_scales_with_input():
    small = cluster_conf(10 * 1024 ** 3, 64)
    large = cluster_conf(100 * 1024 ** 4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 3 * 64
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert 32 * 1024 ** 2 <= int(large["spark.sql.files.maxPartitionBytes"]) <= 256 * 1024 ** 2
    assert "RocksDB" in large["spark.sql.streaming.stateStore.providerClass"]


def test_work_folders_live_under_the_checkpoint_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root + "/job-") and a != b
    assert materialize(spark.range(5)).count() == 5


def test_cli_lists_and_runs_jobs(spark, capsys):
    names = job_names()
    assert {"recognized_sales", "lead_passages", "source_quality_report"} <= set(names)
    assert main(["list"]) == 0
    assert "recognized_sales" in capsys.readouterr().out
    assert main(["run", "check_not_null", "--raw", data_dir("sf0.001"), "--show", "2"]) == 0
