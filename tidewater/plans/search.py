"""A search index over text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.tables import register_table_functions
from tidewater.sources import tables

#: Lines of one file that a single call of the table function sees at most.
LINES_AT_ONCE = 100_000


def text_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each word occurs, how often, and how well it tells its file from others.

    ``weight`` is the word's count in the file times the logarithm of all files
    over those that hold the word.  A long file is counted in pieces.
    """
    register_table_functions(spark)
    lines = tables.text_lines(spark, data_dir)
    return spark.sql("""
        WITH pieces AS (
            SELECT * FROM word_places(
                TABLE(SELECT file, line_no, value, line_no DIV {at_once} AS piece FROM {lines})
                PARTITION BY (file, piece))),
        places AS (SELECT word, file, sum(n) AS n, min(first_line) AS first_line FROM pieces GROUP BY word, file),
        spread AS (SELECT word, count(*) AS files FROM places GROUP BY word)
        SELECT word, file, n, first_line, n * ln((SELECT count(DISTINCT file) FROM {lines}) / files) AS weight
        FROM places JOIN spread USING (word)""", lines=lines, at_once=LINES_AT_ONCE)


TEXT_SEARCH_INDEX_SQL = """
WITH w AS (SELECT file, line_no, unnest(string_split(value, ' ')) AS word FROM text_lines),
p AS (SELECT word, file, count(*) AS n, min(line_no) AS first_line FROM w WHERE word <> '' GROUP BY 1, 2)
SELECT word, file, n, first_line,
       n * ln((SELECT count(DISTINCT file) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM p
"""
