"""Links tool calls with their results and writes them as canonical JSON in a valid order."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.json_schema import check_schema, schema_errors
from tidewater.session import ensure_checkpoint_dir


_HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and no needless escapes; ``ValueError`` for numbers it can't write."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    # half of a surrogate pair is no character and stays an escape
    return _HALF_CHARACTER.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _no_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def check_call(call_id: str | None, name: str | None, arguments: str | None, result: str | None,
               schemas: dict[str, dict]) -> tuple[list[str], str]:
    """Errors of one call, and its message; arguments that can't be read or written stay text."""
    def message(value) -> str:
        return canonical({"id": call_id, "name": name, "arguments": value, "result": result})

    try:
        value = json.loads(arguments or "", parse_constant=_no_json)
    except ValueError:
        return ["$: not JSON"], message(arguments)
    except RecursionError:
        return ["$: nested too deeply"], message(arguments)
    try:
        errors = schema_errors(value, schemas[name]) if name in schemas else ["unknown tool"]
        return errors, message(value)
    except RecursionError:
        return ["$: nested too deeply"], message(arguments)
    except (ValueError, OverflowError):
        return ["$: number out of range"], message(arguments)


def needed_calls(calls: DataFrame) -> DataFrame:
    """Pairs ``(node, need)`` of calls, each a struct of conversation, turn and id.

    An id in ``needs`` means the latest call with it before the turn, or the
    next one if there is none before; one that names no call is ignored.
    """
    known = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    nothing = F.lit(None)
    nodes = known.select("conv_id", "call_id", "turn", nothing.cast("string").alias("asked_by"), F.lit(1).alias("kind"))
    asked = known.select("conv_id", F.explode("needs").alias("call_id"), "turn", F.col("call_id").alias("asked_by"),
                         F.lit(0).alias("kind"))
    order = Window.partitionBy("conv_id", "call_id").orderBy("turn", "kind")
    turn = F.when(F.col("kind") == 1, F.col("turn"))
    found = F.coalesce(F.last(turn, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
                       F.first(turn, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)))
    return (nodes.union(asked.where("call_id IS NOT NULL").distinct()).withColumn("found", found)
            .where("kind = 0 AND found IS NOT NULL")
            .select(F.struct("conv_id", "turn", F.col("asked_by").alias("call_id")).alias("node"),
                    F.struct("conv_id", F.col("found").alias("turn"), "call_id").alias("need")).distinct())


def follow_chains(links: DataFrame) -> DataFrame:
    """Where the chain of ``links(node, need)``, one for each node, ends: ``(node, end, steps)``.

    Every round doubles the steps that a node has been followed, so long
    chains take few rounds.  Chains that run into a circle have no end.
    """
    longest = links.groupBy("node.conv_id").count().agg(F.max("count")).first()[0] or 0
    chains = links.select("node", F.col("need").alias("end"), F.lit(1).alias("steps")).checkpoint()
    followed = 1
    while True:
        on = chains.select(F.col("node").alias("end"), F.col("end").alias("next"), F.col("steps").alias("more"))
        joined = chains.join(on, "end", "left")
        if followed > longest or joined.where("next IS NOT NULL").isEmpty():
            return joined.where("next IS NULL").select("node", "end", "steps")
        chains = joined.select("node", F.coalesce("next", "end").alias("end"),
                               (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).checkpoint()
        followed *= 2


def dependency_levels(calls: DataFrame) -> DataFrame:
    """Number of steps before each call of ``(conv_id, turn, call_id, needs)`` can run.

    A call without needs is at level 0, another one above the highest call
    that it needs (see :func:`needed_calls`).  Calls in or behind a circle have
    no level and are left out.  Calls that need a single other one form chains
    that are followed at once; there is one round of joins for each step from
    one call with several needs to the next.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    edges = needed_calls(calls).checkpoint()
    nodes = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").select(
        F.struct("conv_id", "turn", "call_id").alias("node")).distinct()
    needs = edges.groupBy("node").count()
    single = needs.where("count = 1").select("node")
    chains = follow_chains(edges.join(single, "node")).checkpoint()
    # what a call with several needs waits for: the ends of the chains that begin there
    ends = chains.select(F.col("node").alias("need"), "end", "steps")
    looped = single.join(chains, "node", "anti").select(F.col("node").alias("need"), F.lit(True).alias("looped"))
    waiting = (edges.join(needs.where("count > 1").select("node"), "node").join(ends, "need", "left")
               .join(looped, "need", "left").select(
                   "node", F.when(F.col("looped").isNull(), F.coalesce("end", "need")).alias("end"),
                   F.coalesce("steps", F.lit(0)).alias("steps")).checkpoint())
    done = nodes.join(needs, "node", "anti").withColumn("level", F.lit(0)).checkpoint()
    while not waiting.isEmpty():
        known = waiting.join(done.withColumnRenamed("node", "end"), "end", "left")
        ready = (known.groupBy("node").agg(F.max(F.col("level") + F.col("steps") + 1).alias("level"),
                                           F.count("level").alias("known"), F.count(F.lit(1)).alias("all"))
                 .where("known = all").select("node", "level").checkpoint())
        if ready.isEmpty():
            break
        done, waiting = done.union(ready), waiting.join(ready.select("node"), "node", "anti").checkpoint()
    chained = chains.join(done.withColumnRenamed("node", "end"), "end").select("node", F.col("level") + F.col("steps"))
    return done.union(chained).select("node.*", "level")


def assign_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Adds to each result the turn of its call, ``called``, and its place among that call's results.

    The call is the latest one with the result's id up to the result's turn;
    ``called`` is null where there is none.
    """
    keys = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    events = (calls.where(named).select(*keys, "turn", F.lit(None).cast("string").alias("result"), F.lit(0).alias("kind"))
              .union(results.where(named).select(*keys, "turn", "result", F.lit(1).alias("kind"))))
    before = Window.partitionBy(*keys).orderBy("turn", "kind").rowsBetween(Window.unboundedPreceding, 0)
    called = F.last(F.when(F.col("kind") == 0, F.col("turn")), ignorenulls=True).over(before)
    place = F.row_number().over(Window.partitionBy(*keys, "called").orderBy("turn", "result"))
    found = events.withColumn("called", called).where("kind = 1").withColumn("place", place)
    columns = [*keys, "turn", "result", "called", "place"]
    return found.select(columns).union(results.where(~named).select(
        *keys, "turn", "result", F.lit(None).cast("long").alias("called"), F.lit(1).alias("place")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call, linked with its result, and one for each result left over.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON text) and ``needs`` (ids of calls whose results it uses, see
    :func:`needed_calls`); ``results``
    has ``conv_id``, ``turn``, ``call_id`` and ``result``.  Returns ``(conv_id, level,
    turn, call_id, status, errors, message)``.  Sorted by level and turn, the
    messages of a conversation are in an order in which every result is there
    before it is used.  ``status`` is the first that holds: ``circular``,
    ``invalid`` (see ``errors``), ``unanswered`` or ``ok``.  A result belongs
    to the latest call before it with its id.  A call gets its first result;
    each later one is a row with the status ``further result``, and a result
    without a call one with the status ``no call`` and no level.  A call without id or
    conversation is unanswered, at level 0.  Repeated calls are all returned.
    A schema with keywords that cannot be checked raises ``ValueError``.
    """
    for schema in schemas.values():
        check_schema(schema)
    assigned = assign_results(calls, results)
    first = assigned.where("called IS NOT NULL AND place = 1").select(
        "conv_id", "call_id", F.col("called").alias("turn"), "result")
    columns = ["conv_id", "call_id", "called", "turn", "name", "arguments", "result", "left_over"]
    answered = (calls.select("conv_id", "turn", "call_id", "name", "arguments")
                .join(first, ["conv_id", "call_id", "turn"], "left")
                .withColumns({"left_over": F.lit(None).cast("string"), "called": F.col("turn")}).select(columns))
    none = F.lit(None).cast("string")
    others = (assigned.where("called IS NULL OR place > 1")
              .select("conv_id", "call_id", "called", "turn", none.alias("name"), none.alias("arguments"), "result",
                      F.when(F.col("called").isNull(), "no call").otherwise("further result").alias("left_over")))
    levels = dependency_levels(calls).withColumnRenamed("turn", "called")
    linked = answered.union(others).join(levels, ["conv_id", "call_id", "called"], "left")

    kind = pa.struct([("errors", pa.list_(pa.string())), ("message", pa.string())])

    @F.arrow_udf("struct<errors: array<string>, message: string>")
    def checked(*columns: pa.Array) -> pa.Array:
        rows = (([], canonical({"id": row[0], "result": row[3]})) if left_over else check_call(*row, schemas)
                for *row, left_over in zip(*(c.to_pylist() for c in columns)))
        return pa.array([{"errors": e, "message": m} for e, m in rows], kind)

    level = F.when(F.col("left_over") == "no call", None).when(F.col("call_id").isNull() | F.col("conv_id").isNull(), 0).otherwise(F.col("level"))
    return (linked.select("conv_id", level.alias("level"), "turn", "call_id", "result", "left_over",
                          checked("call_id", "name", "arguments", "result", "left_over").alias("checked"))
            .select("conv_id", "level", "turn", "call_id",
                    F.when(F.col("left_over").isNotNull(), F.col("left_over"))
                    .when(F.col("level").isNull(), "circular").when(F.size("checked.errors") > 0, "invalid")
                    .when(F.col("result").isNull(), "unanswered").otherwise("ok").alias("status"),
                    "checked.errors", "checked.message"))
