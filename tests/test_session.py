"""The shared work folder comes from the session's checkpoint setting."""

from storelens.session import fresh_dir, shared_dir


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(root.rstrip("/") + "/job-") and second.startswith(root.rstrip("/") + "/job-")
