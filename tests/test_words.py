import pytest

from tests.helpers import assert_same, duck, rows_of_sql
from tidewater.functions.text import split_tokens
from tidewater.plans import words

CASES = [
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.word_count_batch, words.WORD_COUNT_BATCH_SQL),
    (words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    (words.split_lateral_words, words.SPLIT_LATERAL_WORDS_SQL),
    (words.split_left_lateral_words, words.SPLIT_LEFT_LATERAL_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_word_jobs_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_split_rule(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), (" ",), ("x\ty",)], "value string")
    got = [r.t for r in df.select(split_tokens("value").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty"]]


def test_distinct_words_exact_for_small_files(spark, data_dir):
    got = {r.file: r.d_est for r in words.approx_distinct_words_per_file(spark, data_dir).collect()}
    con = duck(data_dir)
    want = dict(rows_of_sql(con, f"SELECT file, count(DISTINCT word) FROM {words._TOKENS_SQL} GROUP BY file"))
    assert got.keys() == want.keys()
    for f, d in want.items():
        if d < 1000:
            assert got[f] == d
        else:
            assert abs(got[f] - d) <= 0.05 * d


def test_top_words_within_bound(spark, data_dir):
    got = {r.word: r.n_est for r in words.approx_top_words(spark, data_dir).collect()}
    con = duck(data_dir)
    counts = dict(rows_of_sql(con, words.WORD_COUNT_BATCH_SQL))
    total = sum(counts.values())
    assert len(got) == min(100, len(counts))
    for w, n in got.items():
        assert abs(n - counts[w]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(100, len(counts)) - 1]
    for w, c in counts.items():
        if c > kth + 0.002 * total:
            assert w in got
