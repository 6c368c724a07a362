from podium.session import RECOMMENDED_CONF, ensure_checkpoint_dir, run_dir, shared_dir


def test_run_dirs_are_fresh_and_under_the_shared_folder(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark) + "/podium/job-")


def test_checkpoint_folder_is_available(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert spark.range(3).checkpoint().count() == 3


def test_recommended_settings_apply(spark):
    for key, value in RECOMMENDED_CONF.items():
        assert isinstance(key, str) and isinstance(value, str)
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
