import pytest

from tenantsync import runtime


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path, second_path = (
        runtime.new_scratch_path(spark, "step") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


def test_collect_control_rows_raises_over_limit_instead_of_truncating(spark):
    assert len(runtime.collect_control_rows(spark.range(3), "tenants", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 tenants"):
        runtime.collect_control_rows(spark.range(4), "tenants", limit=3)


def test_failing_task_does_not_stop_other_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(2).count())]
        )
    assert results == [2]
