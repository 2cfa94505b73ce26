"""Word statistics over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import sql as sqlfn
from tidewater.functions.text import split_tokens
from tidewater.operators import prefix
from tidewater.session import scratch_path
from tidewater.sinks.files import write_table
from tidewater.sources import tables
from tidewater.sources.files import read_lines

#: Theta sketch size (log2 of nominal entries): exact up to 2**14 distinct
#: values per group, about 0.8 % relative standard error above.
THETA_LG_ENTRIES = 14
TOP_WORDS = 100


def tokens(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, word)``: one row per token, 1-based positions."""
    return (lines.select("line_id", F.posexplode(split_tokens("value")).alias("_p", "word"))
            .select("line_id", (F.col("_p") + 1).cast("int").alias("pos"), "word"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into its words, keeping positions and text unchanged."""
    return tokens(tables.text_lines(spark, data_dir).select("line_id", "value"))


_TOKENS_SQL = """(SELECT line_id, file, CAST(generate_subscripts(t, 1) AS INT) AS pos, unnest(t) AS word
FROM (SELECT line_id, file, CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM text_lines))"""

TOKENIZE_LINES_SQL = f"SELECT line_id, pos, word FROM {_TOKENS_SQL}"


def word_counts(lines: DataFrame) -> DataFrame:
    """``(word, n)`` over all lines; partial counts are combined map-side."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines, as one final result, written
    as a table and returned as written."""
    counts = word_counts(tables.text_lines(spark, data_dir).select("line_id", "value"))
    return write_table(counts, scratch_path(spark, "word-counts"))


WORD_COUNT_BATCH_SQL = f"SELECT word, count(*) AS n FROM {_TOKENS_SQL} GROUP BY word"


def count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every word of the text files under ``path``: its occurrences ``n`` and in
    how many ``files`` it occurs.  Counts per file are combined before the shuffle."""
    words = read_lines(spark, path).select("file", F.explode(split_tokens("value")).alias("word"))
    return (words.groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word occurrence in line order, how often it has occurred so far.
    A running count per word on the blocked scan, so the commonest word is
    spread over many tasks."""
    t = tokens(tables.text_lines(spark, data_dir).select("line_id", "value"))
    out = prefix.running(t, ["word"], ["line_id", "pos"], {"n": prefix.fold_count()})
    return out.select("line_id", "pos", "word", "n")


WORD_COUNT_RUNNING_SQL = f"""
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM {_TOKENS_SQL}
"""


def split_lateral_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines joined laterally with their words through the SQL function
    ``word_tokens``; lines without words drop out."""
    fn = sqlfn.register_word_tokens(spark)
    lines = tables.text_lines(spark, data_dir).select("line_id", "value")
    return spark.sql(f"SELECT line_id, w.pos, w.word, w.len FROM (SELECT line_id, {fn}(value) "
                     "AS tokens FROM {lines}) LATERAL VIEW inline(tokens) w AS pos, word, len",
                     lines=lines)


SPLIT_LATERAL_WORDS_SQL = f"SELECT line_id, pos, word, CAST(length(word) AS INT) AS len FROM {_TOKENS_SQL}"


def split_left_lateral_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer lateral join with ``word_tokens``: a line without words stays,
    with nulls."""
    fn = sqlfn.register_word_tokens(spark)
    lines = tables.text_lines(spark, data_dir).select("line_id", "value")
    return spark.sql(f"SELECT line_id, t.pos, t.new_word, t.new_length FROM (SELECT line_id, "
                     f"{fn}(value) AS tokens FROM {{lines}}) "
                     "LATERAL VIEW OUTER inline(tokens) t AS pos, new_word, new_length",
                     lines=lines)


SPLIT_LEFT_LATERAL_WORDS_SQL = f"""
SELECT line_id, pos, word AS new_word, CAST(length(word) AS INT) AS new_length FROM {_TOKENS_SQL}
UNION ALL
SELECT line_id, NULL, NULL, NULL FROM text_lines WHERE rtrim(value, ' ') = '' AND value <> ''
"""


def approx_top_words(spark: SparkSession, data_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are combined per partition before the shuffle, so the aggregate's
    size is the vocabulary, not the text; the counts are then exact, which is
    within any count-error bound, and the top ``k`` is a partial top-k.
    """
    counts = word_counts(tables.text_lines(spark, data_dir).select("line_id", "value"))
    return (counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
            .select("word", F.col("n").cast("double").alias("n_est")))


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str,
                                   lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Distinct words per file from a Theta sketch: exact for files with fewer
    than ``2**lg_entries`` distinct words, within about 1 % above that.  The
    sketches are mergeable, so the aggregate is combined map-side."""
    lines = tables.text_lines(spark, data_dir).select("file", "value")
    words = lines.select("file", F.explode(split_tokens("value")).alias("word"))
    # the sketch skips empty strings, so every word gets a one-char prefix
    # (an injective mapping) and the empty word is counted like any other
    tagged = F.concat(F.lit("w"), F.col("word"))
    return (words.groupBy("file")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(tagged, lg_entries))
                 .cast("double").alias("d_est")))
