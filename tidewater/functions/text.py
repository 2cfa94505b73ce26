"""Text expressions: the line-splitting rule of the jobs and word helpers.

The jobs split lines the way ``String.split`` does on the JVM with a one-char
separator: leading and inner empty tokens are kept, trailing empty tokens are
dropped, an empty line gives one empty token and a line made only of
separators gives none.  Spark's ``split`` keeps trailing empties, so the
trailing separators are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit_pattern(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return "\\" + sep if not sep.isalnum() else sep


def split_tokens(value: Column | str, sep: str = " ") -> Column:
    """Array of tokens of ``value`` split on the single character ``sep``."""
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v, F.lit(sep)) if sep != " " else F.rtrim(v)
    tokens = F.split(trimmed, _lit_pattern(sep), -1)
    only_separators = (trimmed == F.lit("")) & (v != F.lit(""))
    return F.when(v.isNull(), F.lit(None)).when(
        only_separators, F.array().cast("array<string>")).otherwise(tokens)


def char_length(value: Column | str) -> Column:
    """Length in Unicode code points."""
    v = F.col(value) if isinstance(value, str) else value
    return F.char_length(v)
