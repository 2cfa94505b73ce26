"""The 32-bit string hash of the JVM platform, as a native expression.

``h = 31 * h + u`` over the UTF-16 code units ``u`` of the string, starting
from 0 and wrapping to a signed 32-bit integer after each step.  Spark's own
``hash`` is Murmur3 and gives different values, so the fold is written out with
``aggregate`` over the hex digits of the UTF-16BE encoding (four per unit).  It
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2147483648
_TWO_32 = 4294967296

#: SQL body of the hash; ``{s}`` is the argument.
JVM_STRING_HASH_SQL = (
    "aggregate(sequence(0, length(hex(encode({s}, 'UTF-16BE'))) div 4 - 1), 0L, "
    "(h, i) -> pmod(h * 31 + CAST(conv(substr(hex(encode({s}, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT)"
    f" + {_TWO_31}, {_TWO_32}) - {_TWO_31}, h -> cast(h AS INT))"
)


def jvm_string_hash(column: str) -> Column:
    """32-bit JVM ``String.hashCode`` of the string column named ``column``
    (null stays null, the empty string hashes to 0)."""
    body = JVM_STRING_HASH_SQL.format(s=f"`{column}`")
    return F.when(F.col(column).isNull(), F.lit(None).cast("int")).when(
        F.col(column) == F.lit(""), F.lit(0)).otherwise(F.expr(body))
