from hotjoin.session import checkpoint_root, work_dir


def test_work_dirs_are_unique_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b
    assert a.startswith(root + "/hotjoin/x-") and b.startswith(root + "/hotjoin/x-")
    assert spark.sparkContext.getCheckpointDir() is not None
