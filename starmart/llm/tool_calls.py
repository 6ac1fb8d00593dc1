"""Links tool calls to their results and puts them in an order in which they can be replayed.

Calls and results meet in a hash join on conversation and call id. A call
depends on the calls whose ids stand in its arguments as ``"$id"``; calls get the
length of their longest chain of dependencies as their step. Each round doubles
the reach of calls that wait for one other call, so a chain of a thousand takes
about ten rounds. Arguments are checked against the tools' parameters and
written as canonical JSON: keys sorted at every level, no white space.

Everything is column expressions, joins and plain aggregates. No step gathers a
conversation, so one that holds a third of all calls is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

#: Types of parameters, and how Spark names the JSON values that fit them.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


#: More than any chain is long; only the sums of cycles, which never end, get there.
ENDLESS = 2 ** 40


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of each call that isn't part of, or behind, a cycle; ids that no call has are no dependencies.

    A row (call, needs, least) says that the call's step is at least ``least``
    more than that of the call it needs, or than zero where ``needs`` is null.
    Each round passes on the steps of calls that need nothing any more, and puts
    what a call with a single need waits for in its place. The rows get no more
    by that. Only calls that wait for several others can take a round for each link.
    """
    ids = saved(calls.select("conv_id", "call_id", "arguments").where("conv_id IS NOT NULL AND call_id IS NOT NULL"))
    nodes = ids.select("conv_id", "call_id").distinct()
    wanted = ids.select("conv_id", "call_id", F.explode(F.regexp_extract_all("arguments", F.lit(r'"\$([^"\\]+)"'), 1)).alias("needs")).distinct()
    edges = wanted.join(nodes.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"]).select("conv_id", "call_id", "needs", F.lit(1).cast("long").alias("least"))
    rows = saved(edges.union(nodes.select("conv_id", "call_id", F.lit(None).cast("string"), F.lit(0).cast("long"))))
    finished = None
    while True:
        state = saved(rows.groupBy("conv_id", "call_id").agg(
            F.count("needs").alias("open"), F.max("needs").alias("next"), F.max(F.when(F.col("needs").isNotNull(), F.col("least"))).alias("gap"),
            F.max(F.when(F.col("needs").isNull(), F.col("least"))).alias("step")))
        before, (finished, total) = finished, state.agg(F.count_if(F.col("open") == 0), F.count("*")).first()
        if finished in (before, total):
            return state.where("open = 0").select("conv_id", "call_id", "step")
        waiting = rows.where("needs IS NOT NULL").join(state.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"])

        def row(needs, more):
            return F.struct(needs.alias("needs"), F.least(F.col("least") + more, F.lit(ENDLESS)).alias("least"))

        own = row(F.lit(None).cast("string"), F.col("step"))
        passed = (F.when(F.col("open") == 0, F.array(own)).when(F.col("open") == 1, F.array(own, row(F.col("next"), F.col("gap"))))
                  .otherwise(F.array(row(F.col("needs"), F.lit(0)))))
        rows = saved(waiting.select("conv_id", "call_id", F.inline(passed)).union(rows.where("needs IS NULL").select("conv_id", "call_id", "needs", "least"))
                     .groupBy("conv_id", "call_id", "needs").agg(F.max("least").alias("least")))


def link(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call with its step, result, errors and canonical record.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text),
    ``results`` has conv_id, turn, call_id and content, ``tools`` has name,
    parameter, type (a key of ``TYPES``) and required, one row per parameter. It
    may also have allowed (a list of texts), minimum and maximum; null sets no limit.
    Sorted by conv_id, step, turn and call_id, every call follows those it needs.

    ``errors`` names what is wrong, sorted: ``bad json``, ``unknown tool``,
    ``missing P``, ``wrong type P``, ``not allowed P`` and ``out of bounds P`` for a
    parameter P, ``unexpected A`` for an argument that the tool doesn't know, ``no result``,
    ``several results`` (the first by turn is taken) and ``cycle``. Nulls are
    absent values: a call without an id has no result and no step. Repeated
    calls stay repeated; an empty table gives an empty result.
    """
    answers = results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("answer"), F.count("*").alias("n_results"))
    limits = {"allowed": "array<string>", "minimum": "double", "maximum": "double"}
    tools = tools.withColumns({c: (F.col(c) if c in tools.columns else F.lit(None)).cast(t) for c, t in limits.items()})
    known = tools.where("name IS NOT NULL").groupBy("name").agg(F.collect_set(F.struct("parameter", "type", "required", *limits)).alias("parameters"))
    rows = (calls.select("conv_id", "turn", "call_id", "name", "arguments")
            .join(answers, ["conv_id", "call_id"], "left").join(steps(calls), ["conv_id", "call_id"], "left").join(known, "name", "left")
            .withColumn("parsed", F.try_parse_json("arguments")))
    names = F.coalesce(F.json_object_keys("arguments"), F.array().cast("array<string>"))
    values = F.from_json("arguments", "map<string,variant>")

    def wrong(p):
        value = F.try_element_at("values", p["parameter"])
        kind, number = F.schema_of_variant(value), F.try_variant_get(value, "$", "double")
        ok = F.lit(False)
        for t, pattern in TYPES.items():
            ok = ok | (p["type"] == t) & kind.rlike(f"^({pattern})$")
        return (F.when(~F.array_contains("names", p["parameter"]), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"])))
                .when(~F.coalesce(ok, F.lit(False)), F.concat(F.lit("wrong type "), p["parameter"]))
                .when(~F.array_contains(p["allowed"], F.try_variant_get(value, "$", "string")), F.concat(F.lit("not allowed "), p["parameter"]))
                .when((number < p["minimum"]) | (number > p["maximum"]), F.concat(F.lit("out of bounds "), p["parameter"])))

    rows = rows.withColumns({"names": names, "values": values})
    flags = F.array(
        F.when(F.col("parsed").isNull(), "bad json"), F.when(F.col("parameters").isNull(), "unknown tool"),
        F.when(F.col("n_results").isNull(), "no result"), F.when(F.col("n_results") > 1, "several results"),
        F.when(F.col("step").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "cycle"))
    of_parameters = F.when(F.col("parsed").isNotNull() & F.col("parameters").isNotNull(), F.concat(
        F.transform("parameters", wrong),
        F.transform(F.array_except("names", F.transform("parameters", lambda p: p["parameter"])), lambda n: F.concat(F.lit("unexpected "), n))))
    errors = F.array_sort(F.array_compact(F.concat(flags, F.coalesce(of_parameters, F.array().cast("array<string>")))))
    record = F.to_json(F.struct(F.to_json("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result")))
    return rows.select("conv_id", "step", "turn", "call_id", "name", F.to_json("parsed").alias("arguments"),
                       F.col("answer.content").alias("result"), errors.alias("errors"), record.alias("record"))
