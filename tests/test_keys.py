"""Surrogate keys: distinct, consecutive, and stable under partitioning."""

from landfall.operators.keys import with_row_ids


def test_ids_are_consecutive_from_start(spark, tmp_folder):
    path = f"{tmp_folder}/rows"
    # Repeated identical rows still get distinct ids.
    spark.range(0, 1000).selectExpr("id % 7 AS k").repartition(9).write.parquet(path)
    ids = [r.factid for r in with_row_ids(spark.read.parquet(path), "factid", start=41).collect()]
    assert sorted(ids) == list(range(41, 1041))


def test_ids_on_empty_input(spark, tmp_folder):
    path = f"{tmp_folder}/empty"
    spark.range(0).write.parquet(path)
    assert with_row_ids(spark.read.parquet(path), "factid").count() == 0


def test_ids_keep_the_rows(spark, tmp_folder):
    path = f"{tmp_folder}/rows"
    spark.range(0, 300).repartition(4).write.parquet(path)
    out = with_row_ids(spark.read.parquet(path), "factid")
    assert sorted(r.id for r in out.collect()) == list(range(300))
    assert out.columns == ["factid", "id"]


def test_ids_do_not_depend_on_scan_splits(spark, tmp_folder):
    path = f"{tmp_folder}/rows"
    spark.range(0, 5000).repartition(5).write.parquet(path)
    first = {r.id: r.factid for r in with_row_ids(spark.read.parquet(path), "factid").collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        again = {r.id: r.factid for r in with_row_ids(spark.read.parquet(path), "factid").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert again == first


def test_filtered_scan_keeps_ids_distinct(spark, tmp_folder):
    path = f"{tmp_folder}/rows"
    spark.range(0, 2000).repartition(3).write.parquet(path)
    ids = [r.factid for r in with_row_ids(spark.read.parquet(path).where("id % 3 = 0"), "factid").collect()]
    assert len(ids) == len(set(ids)) == 667 and min(ids) >= 1
