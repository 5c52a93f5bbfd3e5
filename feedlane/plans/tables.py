"""Loading the named tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlane.sources.log import ENVELOPE

# Declared schemas of the tables the jobs read.
SCHEMAS = {
    "change_records": ENVELOPE.simpleString(),
    "stats_changelog": "struct<key:binary,value:string,topic:string,partition:int,offset:bigint,timestamp:timestamp>",
    "feed_captures": "struct<capture_id:bigint,file_name:string,captured_at:timestamp,body:string>",
    "outbox": "struct<msg_seq:bigint,topic:string,key:string,value:string,created_at:timestamp>",
    "offset_commits": (
        "struct<commit_seq:bigint,group_id:string,topic:string,partition:int,committed_offset:bigint,"
        "committed_at:timestamp,metadata:string>"
    ),
    "index_docs": "struct<doc_id:string,source:string,indexed_at:timestamp>",
    "doc_requests": "struct<request_id:bigint,doc_id:string,requested_at:timestamp>",
}


def path_of(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_of(data_dir: str, name: str) -> str:
    """What a stream reads table ``name`` from, be it one file or a folder of files.

    It is a pattern with one choice, because a stream can't begin at a plain path to a file.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name].removeprefix("struct<").removesuffix(">").replace(":", " "))
    return reader.parquet(path_of(data_dir, name))
