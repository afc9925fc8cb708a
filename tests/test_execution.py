"""Tests for temporary storage, caching and concurrent execution."""

from types import SimpleNamespace

import pytest

from farewind import files
from farewind.execution import cached, materialized, run_concurrently, get_shared_dir


def test_context_managers_clean_up_temp_files_and_cache_on_error(spark):
    initial_files = files.list_names(spark, get_shared_dir(spark))
    with pytest.raises(ZeroDivisionError), materialized(
        spark.range(5)
    ) as materialized_df, cached(materialized_df) as cached_df:
        assert cached_df.count() == 5
        assert (
            len(files.list_names(spark, get_shared_dir(spark)))
            == len(initial_files) + 1
        )
        raise ZeroDivisionError
    assert files.list_names(spark, get_shared_dir(spark)) == initial_files
    assert not cached_df.is_cached


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
