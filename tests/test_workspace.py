"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from fareloom.workspace import (
    SHARED_FOLDER_SETTING,
    intermediate_scope,
    materialize,
    get_shared_folder,
)
from tests.support import get_file_mtimes


def test_intermediate_scope_removes_only_its_own_tables(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    unscoped_df = materialize(spark.range(3))
    mtimes_before = get_file_mtimes(shared_dir)

    with pytest.raises(InterruptedError), intermediate_scope(spark):
        assert materialize(spark.range(5)).count() == 5
        assert len(get_file_mtimes(shared_dir)) > len(mtimes_before)
        raise InterruptedError

    assert get_file_mtimes(shared_dir) == mtimes_before
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "k8s://https://localhost"]
)
def test_cluster_master_requires_shared_folder_setting(master):
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(session)
