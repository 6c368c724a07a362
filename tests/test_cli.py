from podium.__main__ import available_jobs, main


def test_cli_runs_a_job(spark, sf001, tmp_path):
    out = tmp_path / "medals"
    assert main(["run", "medal_table", sf001, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_every_job_runs_on_the_smallest_tables(spark, sf001):
    for name, job in sorted(available_jobs().items()):
        df = job(spark, sf001)
        assert df.columns, name
        df.write.format("noop").mode("overwrite").save()


def test_missing_columns_fail_early(spark):
    import pytest

    from podium.jobs.inputs import require_columns

    with pytest.raises(ValueError, match="weight"):
        require_columns(spark.createDataFrame([(1,)], "athlete_id long"), "athlete_bio")
