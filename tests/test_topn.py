from tests.helpers import assert_same, duck
from tidewater.plans import topn


def test_topn_levels_per_window_matches_sql(spark, data_dir):
    df = topn.topn_levels_per_window(spark, data_dir)
    assert_same(df, duck(data_dir), topn.TOPN_LEVELS_PER_WINDOW_SQL,
                ["window_end", "rank", "vc", "n"])


def test_topn_small_case(spark):
    rows = [(i + 1, t, v) for i, (t, v) in enumerate([(1, 1), (2, 1), (3, 2), (4, 3), (6, 3)])]
    df = spark.createDataFrame(rows, "seq long, ts long, vc int")
    got = sorted(tuple(r) for r in topn.rank_levels(topn.level_counts_per_window(df)).collect())
    assert got == [(5, 1, 1, 2), (5, 2, 2, 1), (10, 1, 1, 2), (10, 2, 3, 2), (15, 1, 3, 1)]
