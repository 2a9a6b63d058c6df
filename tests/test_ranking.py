"""Global ranks on tables large enough for the range partitioner to sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightline.operators.ranking import global_rank


def _rows(spark, n):
    return spark.range(0, n, 1, 7).select(
        F.col("id"), (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 40).alias("extra")
    )


def test_rank_is_one_to_n_after_a_write(spark, tmp_path):
    n = 50_000
    global_rank(_rows(spark, n), [F.col("v"), F.col("id")], "rank").write.parquet(str(tmp_path / "ranked"))
    ranked = spark.read.parquet(str(tmp_path / "ranked"))
    assert ranked.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.count("*")).first()[:] == (1, n, n, n)
    wrong = ranked.alias("a").join(ranked.alias("b"), F.expr("a.rank = b.rank - 1")).where("a.v > b.v")
    assert wrong.count() == 0


def test_rank_within_groups_starts_at_one_in_each(spark):
    ranked = global_rank(_rows(spark, 30_000), [F.col("v"), F.col("id")], "rank", within=["g"])
    found = {r[0]: r[1:] for r in ranked.groupBy("g").agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).collect()}
    assert found == {g: (1, 10_000, 10_000) for g in range(3)}


def test_rank_of_an_empty_table(spark):
    assert global_rank(_rows(spark, 0), [F.col("v")], "rank").count() == 0


def test_ranked_rows_keep_columns_of_any_name(spark):
    names = ["_part", "_pos", "_p", "_shift", "_rankpart", "_g0", "v"]
    rows = spark.createDataFrame([tuple(range(i, i + 7)) for i in range(20)], ", ".join(f"{n} long" for n in names))
    ranked = global_rank(rows, [F.col("v").desc()], "n")
    assert ranked.columns == [*names, "n"]
    assert all(tuple(r) == (*range(r.v - 6, r.v + 1), 26 - r.v) for r in ranked.collect())
