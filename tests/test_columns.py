"""Column operators on rows built here."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablelearn.operators import columns as C
from tablelearn.operators.prepare import level_table
from tablelearn.operators.running import number_rows
from tablelearn.plans.passengers import design_matrix


def test_positions_and_casts(spark):
    df = spark.createDataFrame([("1", "28.5", "7,25", ""), ("2", "x", "8.1", "S")], "a string, b string, c string, d string")
    assert C.select_columns(df, [1, 3], base=1).columns == ["a", "c"]
    assert C.drop_columns(df, [0], base=0).columns == ["b", "c", "d"]
    cast = C.cast_columns(df, {"a": "bigint", "b": "int"}).collect()
    assert [r["b"] for r in cast] == [28, None] and cast[0]["a"] == 1
    assert [r["c"] for r in C.parse_decimal_comma(df, ["c"]).collect()] == [7.25, 8.1]
    assert C.filter_nonempty(df, "d").count() == 1
    assert C.rename_columns(df, {"a": "id"}).columns[0] == "id"


def test_outcomes_and_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (0, 1.0), (1, 0.0), (0, 0.0), (1, None)], "label int, prediction double")
    assert C.filter_outcome(df, "fp").count() == 1
    assert C.filter_outcome(df, "correct").count() == 2
    assert C.filter_outcome(df, "wrong").count() == 2
    assert C.fill_constant(df, 0).where("prediction IS NULL").count() == 0
    assert C.drop_incomplete(df).count() == 4


def test_strict_mapping_and_decoding(spark):
    df = spark.createDataFrame([("male",), ("female",)], "sex string")
    assert [r[0] for r in df.select(C.encode_strict("sex", {"female": 1, "male": 2})).collect()] == [2, 1]
    bad = spark.createDataFrame([("F",)], "sex string")
    with pytest.raises(PySparkException):
        bad.select(C.encode_strict("sex", {"female": 1, "male": 2})).collect()
    levels = level_table(df, ["sex"])
    coded = df.join(levels.where("column_name = 'sex'").select(F.col("level").alias("sex"), "code"), "sex")
    back = C.decode_levels(coded.select("code"), "code", levels.withColumn("column_name", F.lit("code")), "sex")
    assert sorted(r["sex"] for r in back.collect()) == ["female", "male"]


def test_levels_are_numbered_over_many_ranges(spark):
    df = spark.range(3000).select(F.col("id").cast("string").alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("b"))
    found = {(r.column_name, r.level): (r.code, r.n) for r in level_table(df, ["a", "b"], {"b": ""}).collect()}
    values = {"a": [str(i) for i in range(3000)], "b": [str(i % 50) if i % 3 else "" for i in range(3000)]}
    assert found == {(c, level): (i, v.count(level)) for c, v in values.items() for i, level in enumerate(sorted(set(v)), 1)}


def test_rows_are_numbered_without_groups(spark):
    rows = number_rows(spark.range(500).repartition(7), [F.desc("id")]).collect()
    assert {r.id: r["rank"] for r in rows} == {i: 500 - i for i in range(500)}


def test_dummy_columns_do_not_depend_on_the_rows(spark):
    one = spark.createDataFrame([(1, 0, "S", 2.0)], "passenger_id long, y int, port string, age double")
    assert [r.asDict() for r in design_matrix(one, "y", {"port": ["C", "Q", "S"]}, ["age"]).collect()] == [
        {"passenger_id": 1, "label": 0, "port_q": 0, "port_s": 1, "age": 2.0}]
