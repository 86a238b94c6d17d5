"""Catalog tables, views, literal tables and small aggregates."""

from pyspark.sql import functions as F

from eltkit.operators.quality import sum_and_any
from eltkit.sinks.tables import create_table_as, create_view
from eltkit.sources.files import values_table


def test_create_table_as_and_view(spark, tmp_path):
    df = spark.range(5).withColumn("sq", F.col("id") * F.col("id"))
    t = create_table_as(df, "eltkit_test_squares", str(tmp_path / "squares"))
    assert sorted(r.sq for r in t.collect()) == [0, 1, 4, 9, 16]
    t2 = create_table_as(df.where("id > 2"), "eltkit_test_squares", str(tmp_path / "squares2"))
    assert t2.count() == 2
    try:
        create_table_as(df, "eltkit_test_squares", str(tmp_path / "squares3"), replace=False)
        raised = False
    except Exception:
        raised = True
    assert raised
    v = create_view(df, "eltkit_test_view", ["n", "n_squared"])
    assert v.columns == ["n", "n_squared"]
    assert spark.sql("SELECT sum(n_squared) AS s FROM eltkit_test_view").first().s == 30
    spark.sql("DROP TABLE IF EXISTS eltkit_test_squares")


def test_values_table_and_sum_and_any(spark):
    t = values_table(spark, [(0, "Late at night"), (1, None)], "hour int, tod_name string")
    assert [tuple(r) for r in t.collect()] == [(0, "Late at night"), (1, None)]
    assert values_table(spark, [], "a int").count() == 0
    row = sum_and_any(t, "hour", F.col("tod_name").like("%night")).first()
    assert (row.sum_hour, row.any_match) == (1, True)
    assert sum_and_any(t, "hour", F.col("hour") > 5).first().any_match is False
