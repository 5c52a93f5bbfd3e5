import os


def brute_frames(body):
    lines = body.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    out, data = [], None
    for line in lines[:-1]:
        if line == "":
            if data is not None:
                out.append("\n".join(data))
            data = None
        elif not line.startswith(":"):
            name, sep, val = line.partition(":")
            if sep and val.startswith(" "):
                val = val[1:]
            if name == "data":
                data = (data or []) + [val]
    return out


def test_kafka_starting_offsets(spark):
    from feedlane.sources import kafka

    positions = spark.createDataFrame([(0, 12), (2, 7)], "partition int, position long")
    assert json_loads(kafka.starting_offsets("recentchange", positions, 4)) == {
        "recentchange": {"0": 12, "1": -2, "2": 7, "3": -2}
    }
    empty = spark.createDataFrame([], "partition int, position long")
    assert json_loads(kafka.starting_offsets("recentchange", empty, 2, "latest")) == {"recentchange": {"0": -1, "1": -1}}


def json_loads(text):
    import json

    return json.loads(text)
