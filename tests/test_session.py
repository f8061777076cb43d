"""Shared folders for checkpoints and staged tables."""

from hoverline.session import materialize, run_dir, shared_dir


def test_shared_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark).rstrip("/").endswith(configured.rstrip("/").split(":")[-1])


def test_each_run_gets_a_new_folder_under_it(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark)) and second.startswith(shared_dir(spark))


def test_materialized_tables_are_read_back_whole(spark):
    df = spark.range(1000).withColumnRenamed("id", "n")
    stored = materialize(df, "numbers")
    assert stored.count() == 1000 and stored.agg({"n": "sum"}).first()[0] == 499500
    assert stored.inputFiles() and all(shared_dir(spark).split(":")[-1] in f
                                       for f in stored.inputFiles())
