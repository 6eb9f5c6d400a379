from unittest.mock import Mock

import pytest

from lintel.session import run_in_parallel
from lintel.sources.files import Folder
from lintel.sources.scratch import create_scratch_folder, scratch_scope, stage
from tests.helpers import collect_sorted


def test_stage_materializes_rows_once_in_checkpoint_dir(spark):
    staged_df = stage(
        spark.range(5).selectExpr("java_method('java.util.UUID', 'randomUUID') AS id")
    )
    assert collect_sorted(staged_df) == collect_sorted(staged_df.select("id"))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_folder = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark, "inside"),
            *run_in_parallel(spark, lambda: create_scratch_folder(spark, "thread")),
        ]
        assert all(Folder(spark, folder).exists() for folder in scoped_folders)
    assert Folder(spark, unscoped_folder).exists()
    assert not any(Folder(spark, folder).exists() for folder in scoped_folders)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "anything")
