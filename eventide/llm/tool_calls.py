"""Chats with tool calls, as one canonical JSON text for each message.

Calls, results and the turns without a call arrive as tables. Calls and results are joined by conversation and call id, ordered so
that every call follows those whose results it uses, checked against the tools' schemas, and written
with sorted keys and without spare white space, so that equal messages give equal texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from graphlib import CycleError, TopologicalSorter
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An argument with this beginning stands for the result of the call that it names.
REFERENCE = "$result:"

DEEPEST = 100
BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"|[\[\]{}]', re.S)
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


#: Half of a character beyond the first 65,536. Cut-off texts can end in one, and UTF-8 has no form for it.
HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def canonical(value) -> str:
    """JSON with sorted keys and without spare white space; only halves of characters are written as escapes."""
    text = json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))
    return HALF_CHARACTER.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def problems(value, schema: dict, at: str = "") -> list[str]:
    """What breaks a JSON schema of types, properties, required and allowed ones, items, enums and bounds."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean") == isinstance(value, bool) for k in kinds):
        return [f"{at or '/'}: not of type {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at or '/'}: not an allowed value")
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{at or '/'}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}/{k}: missing" for k in schema.get("required", []) if k not in value]
        if not schema.get("additionalProperties", True):
            found += [f"{at}/{k}: unknown" for k in sorted(value.keys() - known.keys())]
        for k in sorted(value.keys() & known.keys()):
            found += problems(value[k], known[k], f"{at}/{k}")
    if isinstance(value, list) and "items" in schema:
        for i, x in enumerate(value):
            found += problems(x, schema["items"], f"{at}/{i}")
    return found


def references(value) -> set[str]:
    """Ids of the calls whose results an argument uses."""
    if isinstance(value, str):
        return {value[len(REFERENCE):]} if value.startswith(REFERENCE) else set()
    return {r for x in (value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()) for r in references(x)}


def _not_json(constant: str):
    raise ValueError(constant)


def _depth(text: str) -> int:
    """How deeply lists and objects lie within each other."""
    depth = deepest = 0
    for found in BRACKET.findall(text):
        depth += (found in "[{") - (found in "]}")
        deepest = max(deepest, depth)
    return deepest


def _parse(text: str | None):
    """A call's arguments, and what is wrong with their JSON. NaN and infinity aren't JSON; arguments nested too deeply stay text."""
    text = text or ""
    if _depth(text) > DEEPEST:
        return text, [f"/: nested more than {DEEPEST} times"]
    try:
        return json.loads(text, parse_constant=_not_json), []
    except ValueError:
        return text, ["/: not JSON"]


def arrange(edges: list[tuple[tuple, tuple]]) -> tuple[list[tuple[tuple, tuple, int]], bool]:
    """Which calls of a conversation must wait for others: ``(call, last call that it waits for, rank among those that wait for it)``.

    ``edges`` are pairs of a call and one whose result it uses, each given by its place in the order of arrival. All other
    calls keep that order. If calls use each other's results in a circle, none is moved, and the second value is true.
    """
    graph: dict[tuple, set] = {}
    for call, used in edges:
        graph.setdefault(call, set()).add(used)
    sorter, ready, moved, latest, rank = TopologicalSorter(graph), [], [], (), 0
    try:
        sorter.prepare()
    except CycleError:
        return [], True
    while sorter.is_active():
        for call in sorter.get_ready():
            heappush(ready, call)
        call = heappop(ready)
        sorter.done(call)
        if call > latest:
            latest, rank = call, 0
        else:
            rank += 1
            moved.append((call, latest, rank))
    return moved, False


def call_messages(call: dict, schemas: dict[str, dict]) -> tuple[list[str], bool]:
    """A call and its result, if it has one, as canonical messages, and whether the call is valid."""
    arguments, wrong = _parse(call["arguments"])
    schema = schemas.get(call["tool"])
    wrong = wrong or (["/: unknown tool"] if schema is None else problems(arguments, schema))
    wrong = wrong + [f"/: no earlier call {x}" for x in sorted(call["missing"] or ())]
    made = {"id": call["call_id"], "name": call["tool"], "arguments": arguments}
    said = {} if call["text"] is None else {"content": call["text"]}
    messages = [{"role": "assistant", "tool_calls": [made | ({"problems": wrong} if wrong else {})]} | said]
    if call["answered"]:
        messages.append({"role": "tool", "tool_call_id": call["call_id"], "content": call["content"]})
    return [canonical(m) for m in messages], not wrong


PLACE = "struct<unplaced:boolean,position:bigint,call_id:string,call:string>"


def _references(calls: DataFrame) -> DataFrame:
    """``(conv_id, call, place, used)`` for each call and each id whose result it uses."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, x) for i, text in enumerate(batch.column(3)) if REFERENCE in (text.as_py() or "") or "\\u" in (text.as_py() or "")
                     for x in sorted(references(_parse(text.as_py())[0]))]
            at = pa.array([i for i, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(at) for k in range(3)), pa.array([x for _, x in found], pa.string())], names=["conv_id", "call", "place", "used"])

    kind = calls.schema["conv_id"].dataType.simpleString()
    return calls.select("conv_id", "call", "place", "arguments").mapInArrow(read, f"conv_id {kind}, call string, place {PLACE}, used string")


def _moves(edges: DataFrame) -> DataFrame:
    """``(call, after, step, cyclic)`` for calls that don't stand in the order of arrival, or in a conversation with a circle.

    Only conversations in which a call uses a later one's result are looked at, and of them only the places of the
    calls that use results.
    """
    late = edges.where("used_place >= place").select("conv_id").distinct()
    grouped = edges.join(late, "conv_id", "left_semi").groupBy("conv_id").agg(F.collect_list(F.struct("place", "used_place")).alias("edges"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.column(0):
                edges = [(tuple(e["place"].values()), tuple(e["used_place"].values())) for e in row.as_py()]
                moved, cyclic = arrange(edges)
                rows += [(call, call, 0, True) for call in {c for c, _ in edges}] if cyclic else [(*m, False) for m in moved]
            names = ["unplaced", "position", "call_id", "call"]
            yield pa.RecordBatch.from_pylist(
                [{"call": call[-1], "after": dict(zip(names, after)), "step": step, "cyclic": cyclic} for call, after, step, cyclic in rows],
                pa.schema([("call", pa.string()), ("after", pa.struct([("unplaced", pa.bool_()), ("position", pa.int64()), ("call_id", pa.string()), ("call", pa.string())])),
                           ("step", pa.int64()), ("cyclic", pa.bool_())]))

    return grouped.select("edges").mapInArrow(order, f"call string, after {PLACE}, step long, cyclic boolean")


def _plain_messages(turns: DataFrame) -> DataFrame:
    """Turns without a call in the form of ``link_tool_calls``."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [canonical({"role": role, "content": text}) for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(made, pa.string())], names=["conv_id", "position", "message"])

    written = turns.select("conv_id", F.col("position").cast("long"), "role", "text").mapInArrow(write, f"conv_id {kind}, position long, message string")
    place = F.struct(F.col("position").isNull().alias("unplaced"), F.coalesce("position", F.lit(0)).alias("position"), F.lit("").alias("call_id"), F.lit("").alias("call"),
                     F.lit(0).cast("long").alias("step"), F.lit(0).alias("part"))
    return written.select("conv_id", place.alias("place"), "message", *(F.lit(None).cast("boolean").alias(c) for c in ("answered", "valid", "cyclic")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict], turns: DataFrame | None = None) -> DataFrame:
    """One row for each message: ``(conv_id, place, message, answered, valid, cyclic)``. A conversation is its messages by ``place``.

    ``calls`` has ``(conv_id, call_id, position, tool, arguments)``, ``results`` has ``(conv_id, call_id, content)``;
    ``schemas`` gives the JSON schema of each tool's arguments. ``calls`` can also have a ``text``, what the assistant said beside the
    call. ``turns`` ``(conv_id, position, role, text)`` are messages without a call; they are written at their positions, as often as
    they occur. Repeated calls and results count once; of several results for a call the
    smallest text is used. Calls without an id or a conversation can't be answered, and results without a call are left out.

    Calls keep their order of arrival unless one uses a later one's result. If calls use each other's results in a
    circle, the conversation keeps the order of arrival, and those that use results are ``cyclic``. ``answered``, ``valid`` and
    ``cyclic`` are null for messages that aren't calls. No step puts the texts of a conversation together, so it can be of any size.
    """
    columns = ["conv_id", "call_id", "position", "tool", "arguments", "text"]
    calls = calls if "text" in calls.columns else calls.withColumn("text", F.lit(None).cast("string"))
    calls = calls.select(*columns).distinct().withColumn("call", F.md5(F.to_json(F.struct(*columns))))
    calls = calls.withColumn("place", F.struct(F.col("position").isNull().alias("unplaced"), F.coalesce(F.col("position").cast("long"), F.lit(0)).alias("position"),
                                               F.coalesce("call_id", F.lit("")).alias("call_id"), "call"))
    firsts = calls.where("call_id IS NOT NULL").groupBy("conv_id", F.col("call_id").alias("used")).agg(F.min("place").alias("used_place"))
    edges = _references(calls).join(firsts, ["conv_id", "used"], "left")
    missing = edges.where("used_place IS NULL").groupBy("call").agg(F.collect_set("used").alias("missing"))
    results = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = (calls.join(results, ["conv_id", "call_id"], "left").join(missing, "call", "left").join(_moves(edges.where("used_place IS NOT NULL")), "call", "left")
              .select("conv_id", F.coalesce("after", "place").alias("place"), F.coalesce("step", F.lit(0)).alias("step"), F.coalesce("cyclic", F.lit(False)).alias("cyclic"),
                      F.coalesce("answered", F.lit(False)).alias("answered"), F.struct("call_id", "tool", "arguments", "text", "content", "answered", "missing").alias("call")))
    kind = calls.schema["conv_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [call_messages(x.as_py(), schemas) for x in batch.column(5)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array([m for m, _ in made], pa.list_(pa.string())), pa.array([v for _, v in made], pa.bool_())],
                                             names=["conv_id", "place", "step", "cyclic", "answered", "messages", "valid"])

    written = linked.mapInArrow(write, f"conv_id {kind}, place {PLACE}, step long, cyclic boolean, answered boolean, messages array<string>, valid boolean")
    is_call = F.col("part") == 0
    messages = written.select("*", F.posexplode("messages").alias("part", "message")).select(
        "conv_id", F.struct("place.*", "step", "part").alias("place"), "message",
        *(F.when(is_call, F.col(c)).alias(c) for c in ("answered", "valid", "cyclic")))
    return messages if turns is None else messages.unionByName(_plain_messages(turns))


def conversation_counts(messages: DataFrame) -> DataFrame:
    """``(conv_id, n_calls, n_unanswered, n_invalid, cyclic)`` for each conversation of ``link_tool_calls``."""
    return messages.groupBy("conv_id").agg(F.count("valid").alias("n_calls"), F.count_if(~F.col("answered")).alias("n_unanswered"),
                                           F.count_if(~F.col("valid")).alias("n_invalid"), F.coalesce(F.max("cyclic"), F.lit(False)).alias("cyclic"))
