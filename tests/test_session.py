"""Tests for workspace paths and cleanup of materialised intermediate tables."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from auditlens.session import (
    SHARED_DIR_SETTING,
    materialize,
    new_workspace_path,
    releasing,
)


def session(master, conf):
    spark_context = Mock(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_workspace_paths_are_unique_and_under_shared_dir():
    cluster_session = session("yarn", {SHARED_DIR_SETTING: "hdfs:///shared/"})
    first_path = new_workspace_path(cluster_session, "load")
    second_path = new_workspace_path(cluster_session, "load")
    assert (
        first_path.startswith("hdfs:///shared/auditlens-app-1/load-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        new_workspace_path(session(master, {}), "load")


def test_local_session_falls_back_to_temp_dir():
    local_session = session("local[4]", {})
    workspace_path = new_workspace_path(local_session, "load")
    assert workspace_path.startswith(
        local_session.sparkContext.setCheckpointDir.call_args.args[0]
    )


def test_releasing_deletes_only_tables_materialised_within_its_block(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            SHARED_DIR_SETTING: tmp_path,
        }
    )
    existing_df = materialize(spark.range(1))
    with releasing(spark):
        materialize(spark.range(2))
        assert len(list(tmp_path.glob("*/intermediate-*"))) == 2
    assert len(list(tmp_path.glob("*/intermediate-*"))) == existing_df.count() == 1
