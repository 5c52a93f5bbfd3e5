"""Reading the three payload fields the jobs care about: ``bot``, ``server_name`` and ``meta.id``.

A change event's value is JSON text that may be malformed. The rules are strict JSON (double quotes
only, no NaN, no comments), the first complete value counts and any text after it is ignored, names
match exactly, and a repeated key keeps its last value. For each field we report a *kind*
(``missing``, ``null``, ``boolean``, ``string``, ``integer``, ``fraction``, ``object``, ``array``)
and a *text* (a string's decoded content, a number's text as written, ``true``/``false``).

Most values are clean, so the work stays in the JVM: ``try_parse_json`` builds a variant and the
fields are read from it. A value goes to a small Arrow-batched Python helper only when the variant
cannot answer exactly: the text does not parse (bad JSON, or a repeated key, which the variant
parser rejects), or one of the requested fields is a number, whose written form the variant does
not keep. Those rows are rare, and every other row crosses to Python as a null.
"""

from __future__ import annotations

import json
import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field name -> JSON path of the three fields the jobs read.
FIELD_PATHS = {"bot": "$.bot", "site": "$.server_name", "id": "$.meta.id"}

# The kinds a payload field can have.
KINDS = ("missing", "null", "boolean", "string", "integer", "fraction", "object", "array")

_HELPER_SCHEMA = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("exact", T.BooleanType()),
        T.StructField("is_object", T.BooleanType()),
    ]
    + [
        T.StructField(f"{name}_{part}", T.StringType())
        for name in FIELD_PATHS
        for part in ("kind", "text")
    ]
)

# JSON whitespace: space, tab, line feed and carriage return.
_JSON_WS = re.compile(r"[ \t\n\r]*")
_WS_CHARS = " \t\n\r"
_SURROGATE = re.compile("[\ud800-\udfff]")


class _Integer(str):
    """A JSON integer, kept as the text it was written with."""


class _Fraction(str):
    """A JSON number with a fraction or an exponent, kept as written."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _decoder():
    # Built on first use in each worker: a decoder cannot be pickled.
    return json.JSONDecoder(
        parse_int=_Integer, parse_float=_Fraction, parse_constant=_reject_constant, strict=True
    )


def _clean(text):
    # Lone surrogates from \ud800-style escapes cannot be stored as UTF-8.
    return _SURROGATE.sub("�", text) if _SURROGATE.search(text) else text


def _kind_text(container, path):
    node = container
    for name in path:
        if not isinstance(node, dict) or name not in node:
            return "missing", None
        node = node[name]
    if node is None:
        return "null", None
    if isinstance(node, bool):
        return "boolean", "true" if node else "false"
    if isinstance(node, _Integer):
        return "integer", str(node)
    if isinstance(node, _Fraction):
        return "fraction", str(node)
    if isinstance(node, str):
        return "string", _clean(node)
    if isinstance(node, dict):
        return "object", None
    return "array", None


_PY_PATHS = {"bot": ("bot",), "site": ("server_name",), "id": ("meta", "id")}


def decode_fields(text, decoder=None):
    """Pure-Python reading of one value; returns the helper's struct as a tuple."""
    decoder = decoder or _decoder()
    if text is None:
        return (False, False, False) + ("missing", None) * 3
    try:
        start = _JSON_WS.match(text, 0).end()
        value, end = decoder.raw_decode(text, start)
    except (ValueError, RecursionError):
        return (False, False, False) + ("missing", None) * 3
    exact = _JSON_WS.match(text, end).end() == len(text)
    out = [True, exact, isinstance(value, dict)]
    for name in FIELD_PATHS:
        out.extend(_kind_text(value, _PY_PATHS[name]))
    return tuple(out)


_HELPER_COLUMNS = [f.name for f in _HELPER_SCHEMA.fields]


@F.pandas_udf(_HELPER_SCHEMA)
def _decode_fields_udf(values: pd.Series) -> pd.DataFrame:
    # Most inputs are null (rows the JVM already read); only the others are decoded.
    columns = {name: np.full(len(values), None, dtype=object) for name in _HELPER_COLUMNS}
    present = np.flatnonzero(values.notna().to_numpy())
    if present.size:
        decoder = _decoder()
        texts = values.to_numpy()
        for i in present:
            for name, item in zip(_HELPER_COLUMNS, decode_fields(texts[i], decoder)):
                columns[name][i] = item
    return pd.DataFrame(columns)


_DECODE_FIELDS = _decode_fields_udf.asNondeterministic()


def _variant_kind(node: Column, schema: Column) -> Column:
    return (
        F.when(node.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def _exact_check(value: Column, parsed: Column) -> Column:
    """True when the value is one JSON value followed only by whitespace.

    The variant parser stops after the first complete value. For an object (or array) the value,
    with trailing whitespace removed, must end in its closing bracket, and dropping that bracket must
    leave text that no longer parses: if it still parses, the first value ended earlier and other
    text follows it. Scalars at the top level, which are rare, are parsed inside ``[...]`` (that
    must give one element) and inside ``{"k":...}`` (which rejects a stray ``]`` after the value).
    """
    trimmed = F.rtrim(value, F.lit(_WS_CHARS))
    without_last = F.try_parse_json(F.substring(trimmed, F.lit(1), F.length(trimmed) - 1))
    in_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    one_element = in_array.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}"))).isNotNull()
    return (
        F.when(~parsed, F.lit(False))
        .when(_starts_with(value, "{"), trimmed.endswith("}") & without_last.isNull())
        .when(_starts_with(value, "["), trimmed.endswith("]") & without_last.isNull())
        .when(~one_element, F.lit(False))
        .otherwise(in_object)
    )


def _starts_with(value: Column, bracket: str) -> Column:
    return F.ltrim(value, F.lit(_WS_CHARS)).startswith(bracket)


def _typed(node: Column, kind: str) -> Column:
    """A variant's string, or its integer if it has no fraction and fits 64 bits; else null."""
    wanted = {"string": "STRING", "bigint": "BIGINT"}[kind]
    return F.when(F.schema_of_variant(node) == wanted, F.try_variant_get(node, "$", kind))


def typed_fields(text: str | None, fields: dict[str, tuple[str, str]]) -> list:
    """The same reading in Python, for text that the variant parser rejects."""
    try:
        node = _decoder().raw_decode(text, _JSON_WS.match(text, 0).end())[0]
    except (ValueError, RecursionError, TypeError):
        return [None] * len(fields)
    found = []
    for path, kind in fields.values():
        field_kind, field = _kind_text(node, path.split(".")[1:])
        if field_kind == "integer" and kind == "bigint":
            number = int(field) if len(field) < 25 else 1 << 64
            found.append(number if -(1 << 63) <= number < 1 << 63 else None)
        else:
            found.append(field if field_kind == "string" and kind == "string" else None)
    return found


def _typed_helper(fields: dict[str, tuple[str, str]]):
    schema = ", ".join(f"{name} {kind}" for name, (_, kind) in fields.items())

    @F.pandas_udf(schema)
    def read(values: pd.Series) -> pd.DataFrame:
        rows = np.full((len(values), len(fields)), None, dtype=object)
        for i in np.flatnonzero(values.notna().to_numpy()):
            rows[i] = typed_fields(values.iloc[i], fields)
        frame = pd.DataFrame(rows, columns=list(fields))
        return frame.astype({name: "Int64" for name, (_, kind) in fields.items() if kind == "bigint"})

    return read.asNondeterministic()


def with_payload_fields(
    df: DataFrame, value: str = "value", fields=("bot", "site", "id"), exact: bool = False,
    typed: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add ``<field>_kind`` and ``<field>_text`` for the requested fields.

    ``typed`` names further columns by path and type (``string`` or ``bigint``), read in the same
    parse: null where the field is missing, of another type, or a number that isn't a 64-bit integer.

    With ``exact=True`` it also adds ``json_exact`` (one JSON value and nothing but whitespace after
    it) and ``json_object`` (that value is an object), which the document id rule needs.

    Every JVM-side result is computed before the Python helper, so the parsed variant is dropped
    before rows are buffered for it; after the helper only small columns are combined.
    """
    tmp = "__payload_variant"
    helper = "__payload_helper"
    flag = "__payload_needs_helper"
    node = {n: f"__payload_node_{n}" for n in fields}
    jkind = {n: f"__payload_kind_{n}" for n in fields}
    jtext = {n: f"__payload_text_{n}" for n in fields}
    jschema = {n: f"__payload_schema_{n}" for n in fields}
    scratch = [tmp, helper, flag, *node.values(), *jkind.values(), *jtext.values(), *jschema.values()]
    # Each step is its own projection so that the parse and the path lookups run once per row.
    out = df.withColumn(tmp, F.try_parse_json(F.col(value)))
    parsed = F.col(tmp).isNotNull()
    out = out.withColumns({node[n]: F.try_variant_get(F.col(tmp), FIELD_PATHS[n], "variant") for n in fields})
    out = out.withColumns({jschema[n]: F.schema_of_variant(F.col(node[n])) for n in fields})
    out = out.withColumns({jkind[n]: _variant_kind(F.col(node[n]), F.col(jschema[n])) for n in fields})
    out = out.withColumns(
        {
            jtext[n]: F.when(
                F.col(jkind[n]).isin("boolean", "string"), F.try_variant_get(F.col(node[n]), "$", "string")
            )
            for n in fields
        }
    )
    any_number = reduce(lambda a, b: a | b, [F.col(jkind[n]) == "number" for n in fields], F.lit(False))
    # Escaped halves of a surrogate pair can stand alone, which the two parsers read differently.
    escaped = F.col(value).contains("\\ud") | F.col(value).contains("\\uD")
    unsure = F.col(value).isNotNull() & (~parsed | escaped)
    out = out.withColumn(flag, F.col(value).isNotNull() & (~parsed | escaped | any_number))
    if typed:
        ahead = {f"__typed_{n}": _typed(F.try_variant_get(F.col(tmp), path, "variant"), kind) for n, (path, kind) in typed.items()}
        out = out.withColumns({**ahead, "__typed_unsure": unsure})
        scratch += [*ahead, "__typed_unsure", "__typed_helper"]
    if exact:
        scratch += ["__payload_exact", "__payload_object"]
        out = out.withColumns(
            {
                "__payload_exact": _exact_check(F.col(value), parsed),
                "__payload_object": parsed & _starts_with(F.col(value), "{"),
            }
        )
    out = out.drop(tmp, *node.values(), *jschema.values())
    # Marked non-deterministic so that filters on the results are not pushed below the helper,
    # which would inline the field expressions and run the helper twice.
    helpers = {helper: _DECODE_FIELDS(F.when(F.col(flag), F.col(value)))}
    if typed:
        helpers["__typed_helper"] = _typed_helper(typed)(F.when(F.col("__typed_unsure"), F.col(value)))
    out = out.withColumns(helpers)
    use_helper = F.col(flag)
    results = {
        n: F.when(F.col("__typed_unsure"), F.col(f"__typed_helper.{n}")).otherwise(F.col(f"__typed_{n}")) for n in typed or ()
    }
    for n in fields:
        results[f"{n}_kind"] = F.when(use_helper, F.col(f"{helper}.{n}_kind")).otherwise(F.col(jkind[n]))
        results[f"{n}_text"] = F.when(use_helper, F.col(f"{helper}.{n}_text")).otherwise(F.col(jtext[n]))
    if exact:
        results["json_exact"] = F.when(use_helper, F.coalesce(F.col(f"{helper}.exact"), F.lit(False))).otherwise(
            F.col("__payload_exact")
        )
        results["json_object"] = F.when(
            use_helper, F.coalesce(F.col(f"{helper}.is_object"), F.lit(False))
        ).otherwise(F.col("__payload_object"))
    dropped = (tmp, *node.values(), *jschema.values())
    return out.withColumns(results).drop(*[c for c in scratch if c not in dropped])


def bot_class(kind: Column, text: Column) -> Column:
    """bot, non-bot or parse-error from the ``bot`` field.

    ``bot`` when the field is true, a nonzero integer, or a string that is ``true`` once characters
    up to U+0020 are trimmed from both ends. A missing field (or unreadable payload) is
    ``parse-error``; everything else is ``non-bot``.
    """
    return (
        F.when(kind == "missing", F.lit("parse-error"))
        .when(kind == "boolean", F.when(text == "true", F.lit("bot")).otherwise(F.lit("non-bot")))
        .when(
            kind == "string",
            F.when(text.rlike(r"^[\x00-\x20]*true[\x00-\x20]*\z"), F.lit("bot")).otherwise(
                F.lit("non-bot")
            ),
        )
        .when(kind == "integer", F.when(text.rlike(r"^-?0\z"), F.lit("non-bot")).otherwise(F.lit("bot")))
        .otherwise(F.lit("non-bot"))
    )


def site_key(kind: Column, text: Column) -> Column:
    """The site a record is counted under: the exact ``server_name`` text, or parse-error.

    A JSON null reads as ``null``, booleans and integers as their text, objects and arrays as the empty
    string. Numbers with a fraction or an exponent are read as doubles: 1.50 gives 1.5, 1e2 gives 100.0.
    """
    return (
        F.when(kind == "missing", F.lit("parse-error"))
        .when(kind == "null", F.lit("null"))
        .when(kind.isin("object", "array"), F.lit(""))
        .when(kind == "fraction", text.try_cast("double").cast("string"))
        .otherwise(text)
    )


def doc_id(exact: Column, is_object: Column, kind: Column, text: Column) -> Column:
    """The document id of a payload, or null when the record must be rejected."""
    accepted = (
        exact
        & is_object
        & (kind.isin("integer", "fraction", "boolean") | ((kind == "string") & (text != "")))
    )
    return F.when(accepted, text)


def reject_reason(value: Column, exact: Column, is_object: Column, kind: Column, text: Column) -> Column:
    """Why a record has no document id; null for accepted records."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~exact, F.lit("not_json"))
        .when(~is_object, F.lit("not_object"))
        .when(kind == "missing", F.lit("no_id"))
        .when(kind.isin("null", "object", "array") | ((kind == "string") & (text == "")), F.lit("bad_id"))
    )


def classify(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``bot_class`` from the payload in ``value``."""
    out = with_payload_fields(df, value, fields=("bot",))
    return out.withColumn("bot_class", bot_class(F.col("bot_kind"), F.col("bot_text"))).drop(
        "bot_kind", "bot_text"
    )


def key_by_site(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``site`` from the payload in ``value``."""
    out = with_payload_fields(df, value, fields=("site",))
    return out.withColumn("site", site_key(F.col("site_kind"), F.col("site_text"))).drop(
        "site_kind", "site_text"
    )


def classify_and_site(df: DataFrame, value: str = "value") -> DataFrame:
    """Add both ``bot_class`` and ``site``, reading the payload once."""
    out = with_payload_fields(df, value, fields=("bot", "site"))
    return out.select(
        *[c for c in df.columns],
        bot_class(F.col("bot_kind"), F.col("bot_text")).alias("bot_class"),
        site_key(F.col("site_kind"), F.col("site_text")).alias("site"),
    )


def with_doc_id(df: DataFrame, value: str = "value", reason: bool = False) -> DataFrame:
    """Add ``doc_id`` (null when rejected) and, optionally, ``reason`` for rejects."""
    out = with_payload_fields(df, value, fields=("id",), exact=True)
    cols = [doc_id(F.col("json_exact"), F.col("json_object"), F.col("id_kind"), F.col("id_text")).alias("doc_id")]
    if reason:
        cols.append(
            reject_reason(
                F.col(value), F.col("json_exact"), F.col("json_object"), F.col("id_kind"), F.col("id_text")
            ).alias("reason")
        )
    return out.select(*df.columns, *cols)
