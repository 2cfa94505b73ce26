"""Functions registered for SQL callers.

* ``jvm_hash(s)``         -- the 32-bit JVM string hash, a SQL function whose
  body is native (inlined into the plan, no Python).
* ``word_tokens(s)``      -- ``array<struct<pos, word, len>>`` of the tokens of
  a line under the job's split rule, for ``LATERAL VIEW [OUTER] inline(...)``.
  A generator keeps the lateral join inside one scan; a SQL *table* function
  in ``LATERAL`` would be decorrelated into a join on the line text.
* ``weighted_avg(x, w)``  -- aggregate ``sum(x * w) / sum(w)``.  PySpark can
  only register grouped aggregates as Arrow pandas functions, which receive a
  whole group at once; use it for bounded groups and prefer
  :func:`tidewater.operators.aggregates.weighted_avg` (partial aggregation) for
  large or skewed groups.
"""


from pyspark.sql import SparkSession

from tidewater.functions.hashing import JVM_STRING_HASH_SQL

WORD_TOKENS_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION word_tokens(s STRING) "
    "RETURNS ARRAY<STRUCT<pos: INT, word: STRING, len: INT>> RETURN "
    "transform(CASE WHEN s IS NULL THEN NULL "
    "WHEN rtrim(s) = '' AND s <> '' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(rtrim(s), ' ', -1) END, "
    "(w, i) -> named_struct('pos', i + 1, 'word', w, 'len', char_length(w)))"
)


def register_jvm_hash(spark: SparkSession, name: str = "jvm_hash") -> str:
    body = JVM_STRING_HASH_SQL.format(s="s")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN "
              f"CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE {body} END")
    return name


def register_word_tokens(spark: SparkSession) -> str:
    spark.sql(WORD_TOKENS_SQL)
    return "word_tokens"


def register_weighted_avg(spark: SparkSession, name: str = "weighted_avg") -> str:
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def weighted_avg(x: pd.Series, w: pd.Series) -> float:
        ok = x.notna() & w.notna()
        total = float((w[ok].astype("int64")).sum())
        if total == 0:
            return None
        return float((x[ok].astype("int64") * w[ok].astype("int64")).sum()) / total

    spark.udf.register(name, weighted_avg)
    return name


def register_all(spark: SparkSession) -> None:
    register_jvm_hash(spark)
    register_word_tokens(spark)
    register_weighted_avg(spark)
