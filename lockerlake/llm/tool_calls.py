"""Tool calls of conversations as training records: linked, ordered, checked and canonical.

Calls meet their results by identifier. A call may name earlier calls whose
results it builds on; its step is one more than theirs, which orders the calls
of a conversation. Arguments are checked against the tool's schema. Each call
becomes one canonical JSON record: sorted keys, no blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockerlake.llm.common import stored

#: A tool's parameters: name -> (kind, whether it must be given). Kinds are JSON types.
Schema = dict[str, tuple[str, bool]]

#: Variant types by JSON type, as patterns.
KINDS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|DECIMAL).*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def fits_schema(arguments: str, schema: Schema) -> Column:
    """Whether a JSON text is an object with the required parameters, no others, and the right types."""
    parsed = F.try_parse_json(arguments)
    names = F.array(*map(F.lit, schema)).cast("array<string>")
    checks = [F.schema_of_variant(parsed).startswith("OBJECT"), F.size(F.array_except(F.json_object_keys(arguments), names)) == 0]
    for name, (kind, required) in schema.items():
        found = F.schema_of_variant(F.try_variant_get(parsed, f"$['{name}']", "variant"))
        checks.append(F.coalesce(found.rlike(f"^{KINDS[kind]}$"), F.lit(not required)))
    ok = F.lit(True)
    for check in checks:
        ok = ok & F.coalesce(check, F.lit(False))
    return ok


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of every call that doesn't wait for itself.

    ``calls`` has ``conv_id``, ``call_id`` and ``after``, the calls it builds on;
    names of unknown calls are ignored. Each round settles the calls whose
    predecessors are all settled, so there are as many rounds as the longest
    chain is long. Calls in or behind a cycle get no row.
    """
    keys = ["conv_id", "call_id"]
    waits = calls.select(*keys, F.explode("after").alias("before")).distinct()
    known = calls.select("conv_id", F.col("call_id").alias("before"))
    waits = stored(waits.join(known, ["conv_id", "before"], "left_semi"), "call-order")
    settled = stored(calls.select(*keys).join(waits, keys, "left_anti").withColumn("step", F.lit(0)), "call-steps")
    newest, done = settled, [settled]
    seen = waits.select(*keys, "before", F.lit(None).cast("int").alias("after_step"))
    while not waits.isEmpty() and not newest.isEmpty():
        fresh = newest.select("conv_id", F.col("call_id").alias("before"), F.col("step").alias("_step"))
        seen = seen.join(fresh, ["conv_id", "before"], "left")
        seen = seen.select(*keys, "before", F.coalesce("after_step", "_step").alias("after_step"))
        seen = stored(seen, "call-order")
        ready = seen.groupBy(*keys).agg(
            F.count_if(F.col("after_step").isNull()).alias("open"), (F.max("after_step") + 1).alias("step")
        )
        newest = stored(ready.filter("open = 0").select(*keys, "step"), "call-steps")
        seen = seen.join(newest.select(*keys), keys, "left_anti")
        done.append(newest)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, Schema]) -> DataFrame:
    """One record per call: ``conv_id``, ``call_id``, ``step``, ``answered``, ``valid`` and ``json``.

    ``calls`` has ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON text)
    and ``after`` (array of call ids or null); ``results`` has ``conv_id``,
    ``call_id`` and ``content``. Other columns are ignored. Rows without
    ``conv_id`` or ``call_id`` name no call and are left out. Of calls or
    results that share an identifier the smallest row counts. Unknown tools and
    arguments that are no JSON are invalid, the latter kept as a string. A call
    that waits for itself has a null step. Results without a call are dropped.
    """
    keys = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.filter(named).groupBy(*keys).agg(F.min(F.struct("name", "arguments", "after")).alias("_c"))
    calls = stored(calls.select(*keys, "_c.*"), "calls")
    results = results.filter(named).groupBy(*keys).agg(F.min(F.struct("content")).alias("_r"))
    valid = F.when(F.lit(False), False)
    for name, schema in schemas.items():
        valid = valid.when(F.col("name") == name, fits_schema("arguments", schema))
    linked = calls.join(results, keys, "left").join(steps(calls), keys, "left")
    # Variants keep an object's keys sorted, so equal arguments give equal text.
    record = F.struct(
        F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"),
        F.col("call_id").alias("id"),
        "name",
        F.col("_r.content").alias("result"),
        "step",
    )
    return linked.select(
        *keys,
        "step",
        F.col("_r").isNotNull().alias("answered"),
        valid.otherwise(False).alias("valid"),
        F.to_json(record).alias("json"),
    )
