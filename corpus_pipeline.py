"""Build a tokenised training mix from raw documents: ``spark-submit corpus_pipeline.py SOURCE_DIR TARGET_DIR``.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet under ``spark.checkpoint.dir``,
so losing an executor only reruns tasks of the current stage. A checkpoint is released once the next one is written.
Every stage accepts full texts of any length, returns no rows for empty input, and passes unused columns through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.llm.bpe import Tokenizer
from slotflow.llm.frames import read_corpus, unpack_row, utf8_bytes, pack_row
from slotflow.llm.jobs import MAX_EPOCHS, MIX_BUDGET, SOURCE_WEIGHTS
from slotflow.llm.language import fit_language_model, filter_identified_languages
from slotflow.llm.mixing import (
    count_words,
    mix_sources,
    heuristic_quality_weight,
    explode_copies,
    cyclic_source_weights,
)
from slotflow.llm.near_duplicates import drop_near_duplicates
from slotflow.llm.pii import fit_pii_model, redact_pii
from slotflow.session import get_session, with_settings
from slotflow.sources.folders import ScratchCopy


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that are null, ambiguous or lack letters."""
    return filter_identified_languages(docs, fit_language_model(docs))


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` where ``text`` changed.

    All rows are preserved, including duplicates and rows with null text.
    """
    redacted_df = pack_row(
        docs, before=F.col("text"), after=redact_pii("text", fit_pii_model(docs))
    )
    n_chars = F.when(F.col("before") != F.col("after"), F.length("after")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("after")).withField("n_chars", n_chars)
    )
    return unpack_row(redacted_df.withColumn("row", updated_row))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Resample the documents to match the source weights, returning each zero, one or two times.

    Documents with no words are never sampled, and duplicate rows are sampled as separate documents.
    Copies of a document are adjacent in the output.
    """
    mixed_df = mix_sources(
        pack_row(docs, source=F.col("source")),
        cyclic_source_weights(SOURCE_WEIGHTS),
        size=count_words("row.text"),
        quality=heuristic_quality_weight("row.text"),
        identity=["row.doc_id", F.xxhash64("row.text")],
        budget=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
    )
    return unpack_row(explode_copies(mixed_df))


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids`` (none for null text), the token count and a round-trip check flag.

    Adjacent duplicate texts are encoded once. Token ids use more memory than the text, so Arrow batches are kept small.
    """
    docs = with_settings(docs, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})
    encoded_df = pack_row(docs, tokens=Tokenizer.load().round_trip("text"))
    return unpack_row(
        encoded_df,
        token_ids=F.col("tokens.ids"),
        n_tokens=F.size("tokens.ids").cast("long"),
        round_trips=F.col("tokens.decoded") == utf8_bytes("row.text"),
    ).drop("text")


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_per_class),
    ("pii", redact_personal_data),
    ("mixing", mix_to_weights),
    ("bpe", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the source directory."""
    docs = read_corpus(spark, source_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = ScratchCopy(stage(spark, docs, source_dir), spark)
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source_dir", help="the folder that holds documents.parquet")
    parser.add_argument("target_dir", help="a new folder for the tokenised mix")
    arguments = parser.parse_args()
    run(get_session(), arguments.source_dir).write.parquet(arguments.target_dir)
