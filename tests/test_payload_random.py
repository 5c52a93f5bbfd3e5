"""Randomised cross-check: the JVM reader and the pure-Python reader agree on generated payloads."""

import random

from feedlane.functions import payload as P

_SCALARS = ["true", "false", "null", "0", "-0", "1", "-2", "1.0", "1.50", "1e2", "-3E-2", "12345678901234567890123",
            '"true"', '" true\\t"', '"TRUE"', '""', '"a\\u00e9b"', '"\\ud83d\\ude00"', "{}", "[]", "[true]",
            '{"id":"x"}', '"with \\"quote\\""']


def _value(rnd):
    return rnd.choice(_SCALARS)


def _payload(rnd):
    # Made-up change payloads, deliberately malformed in some rows.
    members = []
    for name in rnd.sample(["bot", "server_name", "meta", "x", "Bot"], rnd.randint(0, 5)):
        if name == "meta":
            inner = rnd.choice(['{"id":%s}' % _value(rnd), "[]", "null", '{"id":1,"id":%s}' % _value(rnd), "{}"])
            members.append('"meta":%s' % inner)
        else:
            members.append('"%s":%s' % (name, _value(rnd)))
    if rnd.random() < 0.1 and members:
        members.append(members[0].replace(members[0].split(":")[1], _value(rnd), 1))
    ws = rnd.choice(["", " ", "\n", "\t ", "\r\n"])
    text = "{" + ws + ("," + ws).join(members) + ws + "}"
    tail = rnd.choice(["", "", "", " ", "\n", " x", "}", "]", ",{}", " {\"bot\":true}", "]}"])
    head = rnd.choice(["", "", " ", "\n"])
    shape = rnd.random()
    if shape < 0.05:
        return None
    if shape < 0.1:
        return (head + text + tail)[: rnd.randint(0, len(text))]
    if shape < 0.13:
        return text.replace('"', "'")
    if shape < 0.16:
        return "[" + text + "]"
    return head + text + tail


def test_jvm_reader_matches_python_reader(spark):
    rnd = random.Random(2024)
    values = [_payload(rnd) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    cols = ["bot_kind", "bot_text", "site_kind", "site_text", "id_kind", "id_text", "json_exact", "json_object"]
    got = P.with_payload_fields(df, exact=True).select("i", "value", *cols).collect()
    for row in got:
        ref = P.decode_fields(row.value)
        expected = (ref[3], ref[4], ref[5], ref[6], ref[7], ref[8], bool(ref[1]), bool(ref[0] and ref[2]))
        assert tuple(getattr(row, c) for c in cols) == expected, row.value
