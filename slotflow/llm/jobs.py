"""Jobs that run each corpus operator on a full table from a source directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.llm.bpe import Tokenizer
from slotflow.llm.frames import read_corpus, utf8_bytes
from slotflow.llm.language import fit_language_model
from slotflow.llm.licenses import scan_licenses
from slotflow.llm.mixing import (
    count_words,
    mix_sources,
    heuristic_quality_weight,
    cyclic_source_weights,
)
from slotflow.llm.near_duplicates import cluster_near_duplicates
from slotflow.llm.pii import find_pii, fit_pii_model
from slotflow.llm.pii_rules import RULE_KINDS
from slotflow.llm.search import quantise, top_k_search
from slotflow.llm.sharding import assign_shards
from slotflow.llm.substrings import remove_repeated_substrings
from slotflow.llm.warc import read_warc, write_warc
from slotflow.sources.folders import materialize, resolve_output_dir

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET, MAX_EPOCHS = 1.5, 2.0

_RECORD_OVERHEAD_BYTES = 16


def warc_round_trip(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return the record metadata for each page."""
    warc_dir = resolve_output_dir(spark, target_dir)
    write_warc(read_corpus(spark, source_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).selectExpr(
        "CAST(headers['page-id'] AS long) AS page_id",
        *("payload_bytes", "payload_digest", "record_type"),
        "CAST(headers['refers-to-page-id'] AS long) AS refers_to",
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's rule-based PII span counts by kind, a digest of those spans, and all rule and model spans."""
    docs = read_corpus(spark, source_dir)
    pii_df = docs.select("doc_id", find_pii("text", fit_pii_model(docs)).alias("found"))
    rule_spans = F.filter("found", lambda span: span["by_rule"])

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, RULE_KINDS),
        digest,
        format_spans("found").alias("spans"),
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the third marked ``held_out`` from training."""
    docs = read_corpus(spark, source_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = fit_language_model(docs.filter(~is_held_out)).identify("text")
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return predictions_df.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "language", "lang_pred"
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and of the decoded bytes."""
    tokens = Tokenizer.load(rank_file).round_trip("text", packed=True)
    return (
        read_corpus(spark, source_dir)
        .select("doc_id", tokens.alias("tokens"))
        .selectExpr(
            "doc_id",
            "length(tokens.ids) div 4 AS n_tokens",
            "sha2(tokens.ids, 256) AS ids_sha256",
            "sha2(tokens.decoded, 256) AS decoded_sha256",
        )
    )


def nearest_embeddings(
    spark: SparkSession, source_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """For each embedding whose id is a multiple of ``query_stride``, return the top ``k`` others by inner product."""
    vectors = read_corpus(spark, source_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return top_k_search(
        vectors.filter(F.col("vec_id") % query_stride == 0),
        vectors,
        k,
        "vec_id",
        "vector",
    )


def document_shards(
    spark: SparkSession,
    source_dir: str,
    num_shards: int = 40,
    whole_groups: bool = False,
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and keeping identical texts adjacent."""
    size = (F.length(utf8_bytes("text")) + _RECORD_OVERHEAD_BYTES).cast("long")
    records = read_corpus(spark, source_dir).select(
        "doc_id",
        size.alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.xxhash64(utf8_bytes("text")).alias("group"),
    )
    sharded_df = assign_shards(
        materialize(records),
        num_shards,
        F.col("size"),
        "group",
        "doc_id",
        whole_groups=whole_groups,
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 1.5 times the corpus size, capped at two epochs."""
    doc_stats_df = read_corpus(spark, source_dir).select(
        *("doc_id", "source"),
        count_words("text").alias("size"),
        heuristic_quality_weight("text").alias("quality"),
        F.xxhash64("text").alias("content"),
    )
    mixed_df = mix_sources(
        materialize(doc_stats_df),
        cyclic_source_weights(SOURCE_WEIGHTS),
        size=F.col("size"),
        quality=F.col("quality"),
        identity=["doc_id", "content"],
        budget=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum document id."""
    return cluster_near_duplicates(read_corpus(spark, source_dir)).select(
        "doc_id", "class_id"
    )


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier 100-byte substring, and a digest of the remainder."""
    return remove_repeated_substrings(read_corpus(spark, source_dir)).selectExpr(
        *("doc_id", "n_bytes", "n_bytes - length(kept) AS n_removed"),
        *("CAST(size(removed) AS long) AS n_spans", "sha2(kept, 256) AS kept_sha256"),
    )


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the positions and labels of each document's license mentions, using exact phrases and notice templates."""
    return scan_licenses(read_corpus(spark, source_dir))
