import os

import pytest
from pyspark.sql import functions as F

from feedlane.functions import payload as P

# Values of bot, server_name and meta.id with the expected class, site text and document id.
CASES = [
    ("true", "bot", "true", "true"),
    ("false", "non-bot", "false", "false"),
    ('"true"', "bot", "true", "true"),
    ('" true "', "bot", " true ", " true "),
    ('"TRUE"', "non-bot", "TRUE", "TRUE"),
    ('"1"', "non-bot", "1", "1"),
    ("1", "bot", "1", "1"),
    ("-2", "bot", "-2", "-2"),
    ("0", "non-bot", "0", "0"),
    ("1.0", "non-bot", "1.0", "1.0"),
    ("1.5", "non-bot", "1.5", "1.5"),
    ('""', "non-bot", "", None),
    ("null", "non-bot", "null", None),
    ("{}", "non-bot", "", None),
    ("[true]", "non-bot", "", None),
    ('["a","b"]', "non-bot", "", None),
]


def _classes(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    out = P.with_payload_fields(df, exact=True).select(
        "i",
        P.bot_class(F.col("bot_kind"), F.col("bot_text")).alias("cls"),
        P.site_key(F.col("site_kind"), F.col("site_text")).alias("site"),
        P.doc_id(F.col("json_exact"), F.col("json_object"), F.col("id_kind"), F.col("id_text")).alias("doc"),
        P.reject_reason(F.col("value"), F.col("json_exact"), F.col("json_object"), F.col("id_kind"), F.col("id_text")).alias("reason"),
    )
    return {r.i: (r.cls, r.site, r.doc, r.reason) for r in out.collect()}


def test_field_coercion(spark):
    values = ['{"bot":%s,"server_name":%s,"meta":{"id":%s}}' % (v, v, v) for v, *_ in CASES]
    got = _classes(spark, values)
    for i, (_, cls, site, doc) in enumerate(CASES):
        assert got[i][:3] == (cls, site, doc), CASES[i]


def test_whole_payloads(spark):
    # Made-up malformed payloads: truncation, single quotes, wrong case, repeated keys, trailing text.
    values = [None, "", '{"bot":true', '[{"bot":true}]', "{'bot':true}", '{"Bot":true}',
              '{"bot":false,"bot":true}', '{"bot":true} x', '{"bot":NaN}', '  {"bot":true}\n']
    got = _classes(spark, values)
    assert [got[i][0] for i in range(len(values))] == [
        "parse-error", "parse-error", "parse-error", "parse-error", "parse-error", "parse-error",
        "bot", "bot", "parse-error", "bot",
    ]
    assert got[0][3] == "null_value" and got[1][3] == "not_json" and got[3][3] == "not_object"
    assert got[7][3] == "not_json"  # trailing text is ignored for classes but not for ids


@pytest.mark.parametrize("trailer,exact", [("", True), (" \n\t", True), ("]", False), ("}", False),
                                           (",{}", False), (" x", False), ("]}", False)])
def test_exactness(spark, trailer, exact):
    got = _classes(spark, ['{"meta":{"id":"a"}}' + trailer])
    assert (got[0][2] == "a") is exact


def test_jvm_path_matches_python_reader(spark, data_root):
    """Every value of the odd table reads the same through Spark as through the pure-Python reader."""
    log = spark.read.parquet(os.path.join(data_root, "odd", "change_records.parquet"))
    fields = P.with_payload_fields(log.select("offset", "partition", "value"), exact=True)
    cols = ["bot_kind", "bot_text", "site_kind", "site_text", "id_kind", "id_text", "json_exact", "json_object"]
    for row in fields.select("value", *cols).collect():
        ref = P.decode_fields(row.value)
        expected = (ref[3], ref[4], ref[5], ref[6], ref[7], ref[8], bool(ref[1]), bool(ref[0] and ref[2]))
        assert tuple(getattr(row, c) for c in cols) == expected, row.value


def test_trimming_stops_at_u0020(spark):
    # Made-up values: only characters up to U+0020 are trimmed, so NEL and NBSP keep "true" from matching.
    values = ['{"bot":"\\ttrue\\n"}', '{"bot":"true\\u0085"}', '{"bot":"\\u00a0true"}', '{"bot":"true\\u0000"}']
    got = _classes(spark, values)
    assert [got[i][0] for i in range(4)] == ["bot", "non-bot", "non-bot", "bot"]
