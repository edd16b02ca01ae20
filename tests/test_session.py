"""The shared work folder and the folder checks used by resume and streams."""

from __future__ import annotations

import os

from countwise.session import is_complete, list_folder, path_exists, shared_dir, work_path


def test_work_paths_are_fresh_and_under_the_shared_folder(spark):
    first, second = work_path(spark, "x"), work_path(spark, "x")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/countwise/x-")
    assert not path_exists(spark, first)


def test_folder_checks(spark, scratch):
    folder = os.path.join(scratch, "t")
    spark.createDataFrame([(1,)], "x int").write.parquet(folder)
    assert is_complete(spark, folder)
    assert "_SUCCESS" in list_folder(spark, folder)
    assert list_folder(spark, os.path.join(scratch, "absent")) == []
    os.remove(os.path.join(folder, "_SUCCESS"))
    assert not is_complete(spark, folder)
