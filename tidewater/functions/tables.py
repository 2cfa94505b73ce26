"""Table functions for SQL."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class WordPlaces:
    """Counts the words of a file's lines and finds the first line of each.

    Takes a table of ``file``, ``line_no`` and ``value``, partitioned by file;
    words stand between single spaces.
    """

    def __init__(self):
        self.file = None
        self.found: dict[str, list[int]] = {}

    def eval(self, line) -> None:
        self.file, number = line["file"], line["line_no"]
        for word in line["value"].split(" "):
            if word:
                place = self.found.setdefault(word, [0, number])
                place[0] += 1
                place[1] = min(place[1], number)

    def terminate(self) -> Iterator[tuple[str, str, int, int]]:
        for word, (n, first_line) in self.found.items():
            yield word, self.file, n, first_line


def register_table_functions(spark: SparkSession) -> None:
    """Makes ``word_places(TABLE(...) PARTITION BY file)`` callable from SQL."""
    spark.udtf.register("word_places", F.udtf(
        WordPlaces, returnType="word string, file string, n bigint, first_line int"))
