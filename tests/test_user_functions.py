"""Folds and table functions of users' own."""

import pytest

from tests.helpers import assert_same, duck, rows_of_spark
from tidewater.functions.tables import register_table_functions
from tidewater.operators.folds import Fold, fold_rows
from tidewater.plans import rises, search


@pytest.mark.parametrize("rows_per_block", ["100", "4000", "1000000"])
def test_rises_do_not_depend_on_the_blocks(spark, data_dir, rows_per_block):
    before = spark.conf.get("spark.tidewater.scan.rowsPerBlock")
    spark.conf.set("spark.tidewater.scan.rowsPerBlock", rows_per_block)
    try:
        assert_same(rises.hourly_level_rise(spark, data_dir), duck(data_dir), rises.HOURLY_LEVEL_RISE_SQL)
    finally:
        spark.conf.set("spark.tidewater.scan.rowsPerBlock", before)


def test_a_fold_that_depends_on_the_order(spark):
    class Spelled(Fold):
        state = "text string"

        def one(self, letter):
            return (letter,)

        def merge(self, earlier, later):
            return (earlier[0] + later[0],)

    text = "abcdefghijklmnopqrstuvwxyz" * 400
    rows = [("busy", i, c) for i, c in enumerate(text)] + [("quiet", 7, "b"), ("quiet", 3, "a")]
    df = spark.createDataFrame(rows, "name string, at long, letter string").repartition(9)
    found = fold_rows(df.union(df), ["name"], ["at"], ["letter"], Spelled(), dedup_on=["at"])
    assert rows_of_spark(found) == [("busy", text), ("quiet", "ab")]
    assert fold_rows(df.where("false"), ["name"], ["at"], ["letter"], Spelled()).count() == 0


@pytest.mark.parametrize("at_once", [3, 100_000])
def test_search_index(spark, data_dir, monkeypatch, at_once):
    monkeypatch.setattr(search, "LINES_AT_ONCE", at_once)
    assert_same(search.text_search_index(spark, data_dir), duck(data_dir), search.TEXT_SEARCH_INDEX_SQL)


def test_word_places_from_sql(spark):
    register_table_functions(spark)
    spark.createDataFrame([("f", 2, "b  a b"), ("f", 1, "b\t"), ("f", 1, "b"), ("g", 5, " ")],
                          "file string, line_no int, value string").createOrReplaceTempView("few_lines")
    found = spark.sql("SELECT * FROM word_places(TABLE(few_lines) PARTITION BY file)")
    assert rows_of_spark(found) == [("a", "f", 1, 2), ("b", "f", 3, 1), ("b\t", "f", 1, 1)]
