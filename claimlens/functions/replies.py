"""Parsing logged language-model replies into typed, validated fields.

A reply is trimmed, one enclosing Markdown code fence is removed, and the rest
must be exactly one JSON object with the task's fields of the right types and
scores inside [0, 1].  Parsing uses Spark's VARIANT functions, so every check
runs in the JVM.  The work is staged in three projections (parse, check,
extract) so the parsed value and the verdict are computed once per row and
referenced by column, which keeps generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields each task's reply must carry, with their JSON kinds.
TASK_FIELDS = {
    "classify": [
        ("is_fraudulent", "boolean"),
        ("fraud_probability", "number"),
        ("fraud_type", "string"),
        ("confidence", "number"),
    ],
    "extract": [
        ("red_flags", "strings"),
        ("suspicious_patterns", "strings"),
        ("risk_score", "number"),
        ("affected_entities", "strings"),
    ],
    "explain": [
        ("explanation", "string"),
        ("evidence", "strings"),
        ("recommendations", "strings"),
    ],
}

# Numeric fields that must lie in [0, 1].
UNIT_FIELDS = {"fraud_probability", "confidence", "risk_score"}

SPARK_TYPES = {"boolean": "boolean", "number": "double", "string": "string", "strings": "array<string>"}

PARSED_FIELDS = [(name, SPARK_TYPES[kind]) for fields in TASK_FIELDS.values() for name, kind in fields]

# White space removed by "strip": the characters Python's str.isspace() accepts.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    "           "
    "    　"
)

_FENCE = r"(?s)^```[A-Za-z0-9_+.-]*[ \t]*\r?\n(.*)\r?\n[ \t]*```$"
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def strip_text(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.btrim(c, F.lit(WHITESPACE))


def unfence(c: Column) -> Column:
    """Trim, remove one enclosing Markdown code fence, trim again."""
    t = strip_text(c)
    fenced = t.startswith("```") & t.rlike(_FENCE)
    return F.when(fenced, strip_text(F.regexp_extract(t, _FENCE, 1))).otherwise(t)


def reply_variant(reply: Column) -> Column:
    """The reply as a VARIANT when, unfenced, it is one JSON object; else null."""
    text = unfence(reply)
    # Parsed as the first of two list elements, since the parser ignores what follows a complete value.
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(text.startswith("{") & text.endswith("}") & alone, F.try_variant_get(pair, "$[0]", "variant"))


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind_ok(v: Column, name: str, kind: str) -> Column:
    schema = F.schema_of_variant(_field(v, name))
    if kind == "boolean":
        ok = schema == "BOOLEAN"
    elif kind == "string":
        ok = schema == "STRING"
    elif kind == "number":
        ok = schema.rlike(_NUMBER_KINDS)
    else:
        arr = F.try_variant_get(v, f"$.{name}", "array<string>")
        ok = ((schema == "ARRAY<STRING>") | ((schema == "ARRAY<VOID>") & (F.size(arr) == 0))) & ~F.exists(
            arr, lambda x: x.isNull()
        )
    return F.coalesce(ok, F.lit(False))


def _reason_for(task: str, reply: Column, v: Column) -> Column:
    fields = TASK_FIELDS[task]
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    wrong = F.lit(False)
    out_of_range = F.lit(False)
    for name, kind in fields:
        missing = missing | _field(v, name).isNull()
        wrong = wrong | ~_kind_ok(v, name, kind)
        if name in UNIT_FIELDS:
            num = F.try_variant_get(v, f"$.{name}", "double")
            out_of_range = out_of_range | F.coalesce((num < 0) | (num > 1), F.lit(False))
    return (
        F.when(reply.isNull(), F.lit("call_error"))
        .when(~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def with_parsed_reply(df: DataFrame, task: str | Column, reply: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}valid``, ``{prefix}reason`` and the typed fields of a reply column.

    ``task`` is a task name, or a column holding it.  For a fixed task only
    that task's fields are added; for a task column every field is added and
    set for its own task.
    """
    v = f"_{prefix}v"
    staged = df.withColumn(v, reply_variant(F.col(reply)))
    if isinstance(task, str):
        reason = _reason_for(task, F.col(reply), F.col(v))
        names = TASK_FIELDS[task]
        owner = {n: task for n, _ in names}
        fields = [(n, SPARK_TYPES[k]) for n, k in names]
    else:
        reason = None
        for t in TASK_FIELDS:
            r = _reason_for(t, F.col(reply), F.col(v))
            reason = F.when(task == t, r) if reason is None else reason.when(task == t, r)
        owner = {n: t for t, fs in TASK_FIELDS.items() for n, _ in fs}
        fields = PARSED_FIELDS
    checked = staged.withColumn(f"{prefix}reason", reason).withColumn(
        f"{prefix}valid", F.col(f"{prefix}reason").isNull()
    )
    ok = F.col(f"{prefix}valid")
    extras = []
    for name, dtype in fields:
        cond = ok if isinstance(task, str) else ok & (task == owner[name])
        extras.append(F.when(cond, F.try_variant_get(F.col(v), f"$.{name}", dtype)).alias(f"{prefix}{name}"))
    return checked.select(*[c for c in checked.columns if c != v], *extras)


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct call_id with a validity flag, the first failed check and typed fields.

    ``reason`` is one of ``call_error`` (no reply), ``not_json``,
    ``missing_field``, ``wrong_type`` or ``out_of_range``; null when the reply
    is valid.  Only the task's own fields are set, and only for valid replies.
    """
    distinct = replies.dropDuplicates(["call_id"]).select("call_id", "claim_id", "task", "reply")
    parsed = with_parsed_reply(distinct, F.col("task"), "reply")
    return parsed.select(
        "call_id", "claim_id", "task", "valid", "reason", *[name for name, _ in PARSED_FIELDS]
    )


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).  ``reply_checks_sql`` parses a reply column of a
# relation and adds ``reason`` plus the typed fields; PARSE_MODEL_REPLIES_SQL
# applies it to the de-duplicated reply log.

_WS_SQL = "||".join(f"chr({ord(c)})" for c in WHITESPACE)
_FENCE_SQL = _FENCE.replace("'", "''")


def _kind_sql(body: str, name: str, kind: str) -> str:
    t = f"json_type({body}, '$.{name}')"
    if kind == "boolean":
        return f"coalesce({t} = 'BOOLEAN', false)"
    if kind == "string":
        return f"coalesce({t} = 'VARCHAR', false)"
    if kind == "number":
        return f"coalesce({t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)"
    return (
        f"coalesce({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform("
        f"json_type({body}, '$.{name}[*]'), lambda x: x = 'VARCHAR')), true), false)"
    )


def _reason_sql(task: str, reply: str, body: str, is_obj: str) -> str:
    fields = TASK_FIELDS[task]
    missing = " OR ".join(f"json_type({body}, '$.{n}') IS NULL" for n, _ in fields)
    wrong = " OR ".join(f"NOT {_kind_sql(body, n, k)}" for n, k in fields)
    rng = " OR ".join(
        f"coalesce(TRY_CAST(json_extract({body}, '$.{n}') AS DOUBLE) NOT BETWEEN 0 AND 1, false)"
        for n, _ in fields if n in UNIT_FIELDS
    ) or "false"
    return (
        f"CASE WHEN {reply} IS NULL THEN 'call_error' WHEN NOT {is_obj} THEN 'not_json' "
        f"WHEN {missing} THEN 'missing_field' WHEN {wrong} THEN 'wrong_type' "
        f"WHEN {rng} THEN 'out_of_range' END"
    )


def _field_sql(body: str, name: str, kind: str) -> str:
    if kind == "boolean":
        return f"CAST(json_extract({body}, '$.{name}') AS BOOLEAN)"
    if kind == "number":
        return f"CAST(json_extract({body}, '$.{name}') AS DOUBLE)"
    if kind == "string":
        return f"json_extract_string({body}, '$.{name}')"
    return f"CAST(json_extract_string({body}, '$.{name}[*]') AS VARCHAR[])"


def reply_checks_sql(source: str, reply: str, task_sql: str | None, keep: str) -> str:
    """SQL selecting ``keep``, ``valid``, ``reason`` and typed fields of ``reply`` from ``source``.

    ``task_sql`` is a task name literal's value, or None to read the ``task`` column.
    """
    trimmed = f"trim({reply}, {_WS_SQL})"
    body = (
        f"CASE WHEN starts_with({trimmed}, '```') AND regexp_matches({trimmed}, '{_FENCE_SQL}') "
        f"THEN trim(regexp_extract({trimmed}, '{_FENCE_SQL}', 1), {_WS_SQL}) ELSE {trimmed} END"
    )
    is_obj = "coalesce(json_type(_j) = 'OBJECT', false)"
    if task_sql is not None:
        reason = _reason_sql(task_sql, reply, "_j", is_obj)
        names = [(n, k, task_sql) for n, k in TASK_FIELDS[task_sql]]
    else:
        reason = "CASE " + " ".join(
            f"WHEN task = '{t}' THEN ({_reason_sql(t, reply, '_j', is_obj)})" for t in TASK_FIELDS
        ) + " END"
        names = [(n, k, t) for t, fs in TASK_FIELDS.items() for n, k in fs]
    fields = ", ".join(
        f"CASE WHEN _reason IS NULL AND {'TRUE' if task_sql else f'task = ' + repr(t)} "
        f"THEN {_field_sql('_j', n, k)} END AS {n}"
        for n, k, t in names
    )
    return (
        f"SELECT {keep}, _reason IS NULL AS valid, _reason AS reason, {fields} FROM ("
        f"SELECT *, {reason} AS _reason FROM ("
        f"SELECT *, CASE WHEN starts_with(_body, '{{') AND ends_with(_body, '}}') AND coalesce(json_valid(_body), false) "
        f"THEN _body END AS _j FROM (SELECT *, {body} AS _body FROM {source}) _b) _c) _r"
    )


PARSE_MODEL_REPLIES_SQL = reply_checks_sql(
    "(SELECT DISTINCT ON (call_id) * FROM model_replies)", "reply", None, "call_id, claim_id, task"
)
