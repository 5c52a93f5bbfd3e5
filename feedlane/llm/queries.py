"""Jobs over the tables of a folder; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlane.llm import (
    attention_scores,
    byte_pairs,
    inner_product,
    near_documents,
    near_vectors,
    packing,
    personal_data,
    secret_scan,
    sharding,
    source_divergence,
    token_alignment,
    toxicity,
)
from feedlane.llm import repeated_lines as repeated_lines_of
from feedlane.llm.tables import read_table
from feedlane.session import fresh_dir


def _rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to token ids and decode them again, as digests of both."""
    encoded = byte_pairs.encode_documents(read_table(spark, folder, "documents"), _rank_file())
    decoded = byte_pairs.decode_documents(encoded, _rank_file())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, as few as can be found."""
    return packing.pack_documents(read_table(spark, folder, "documents"), _rank_file())


def near_vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.93 or more, and name their groups."""
    return near_vectors.near_vector_groups(read_table(spark, folder, "embeddings"))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return inner_product.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their three-word runs."""
    rule = near_documents.Rule(words=3, percent=85)
    return near_documents.near_document_groups(read_table(spark, folder, "documents"), rule)


def spans_text(spans: str, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of each span, joined by commas; of the given kinds only, if any are given."""
    chosen = F.col(spans) if kinds is None else F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind, a digest of the spans of these kinds, and all spans as text."""
    counts = [F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text("spans", kinds), 256).alias("base_sha256"), spans_text("spans").alias("spans")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with each distinct text scanned once; starts from an empty ledger."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.secrets_by_path(docs, fresh_dir(spark, "blob-ledger"))
    return span_digest(found, ("assign", "access", "hex"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, cut by language, source and length."""
    docs = read_table(spark, folder, "documents")
    dimensions = {
        "language": F.pmod(F.xxhash64("lang"), F.lit(1024)),
        "origin": F.pmod(F.xxhash64("source"), F.lit(1024)),
        "length": F.length("text"),
    }
    placed = sharding.shard_documents(docs, 24, dimensions)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fifth."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.train_on_sample(docs, labels.where(~toxicity.held_out()))
    scored = toxicity.score_documents(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.personal_spans(read_table(spark, folder, "documents"))
    return span_digest(found, ("email", "ip", "card", "phone"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones exactly or up to a changed word."""
    found = repeated_lines_of.without_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "lines", "dropped_lines", "near_links", "text")


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in vocabulary, and the terms typical of each."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentence-piece vocabulary in every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = token_alignment.align_documents(read_table(spark, folder, "documents"), _rank_file(), model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = token_alignment.link_statistics(aligned.select(*[c for c in aligned.columns if c != "groups"], digest))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is under an attention model and under plain word counts."""
    return attention_scores.text_scores(read_table(spark, folder, "documents"), _rank_file())
