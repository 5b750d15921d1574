import threading
from types import SimpleNamespace

import pytest

from opsgauge import session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = session.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        session.shared_folder(cluster_session)


def test_running_jobs_finish_before_first_error_is_raised(spark):
    start_barrier, results = threading.Barrier(2), []

    def run_job(name):
        start_barrier.wait(timeout=30)
        if name == "bad":
            raise ValueError(name)
        results.append(spark.range(5).count())

    with pytest.raises(ValueError, match="bad"):
        session.run_concurrently(spark, run_job, ["good", "bad"])
    assert results == [5]
