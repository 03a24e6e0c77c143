"""Corpus table reader and DataFrame helpers shared by several operators."""

from functools import reduce
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators.ordering import get_top_n_per_group

_MAX_BROADCAST_ROWS = 1_000_000
_OVERSAMPLING_FACTOR = 4


def read_corpus(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A to Z. On long texts, 26 byte-level replacements are faster than ``translate``."""
    replaced = reduce(
        lambda acc, letter: F.replace(acc, F.lit(letter.upper()), F.lit(letter)),
        ascii_lowercase,
        text,
    )
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        replaced
    )


def lane(rows: DataFrame, *identity: Column | str) -> Column:
    """Return a salt that distributes the rows of one key across all shuffle partitions.

    Aggregate by key and salt, combine the partial aggregates in a window, and join back on both. This adds a per-key
    aggregate to every row without moving all of a key's rows to one partition. A single-row key has one salt value.
    """
    return F.pmod(F.xxhash64(*identity), F.lit(get_shuffle_partitions(rows))).cast(
        "int"
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small enough; otherwise the join shuffles.

    Triggers a count, and expects materialized rows of a few dozen bytes each.
    """
    return F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_ROWS else keys


def sample_excerpts(
    docs: DataFrame, text: Column, label: Column, max_samples: int, max_chars: int
) -> list[tuple[str, str]]:
    """Return up to ``max_samples`` sorted (label, excerpt) pairs, with an equal quota per label.

    Excerpts have at most ``max_chars`` characters. Texts and excerpts are selected by a hash of the text, so row order
    has no effect and duplicates count once. Each label is downsampled map-side to a few times its quota, so neither
    the shuffle nor the result grows with the corpus.
    """
    labelled_df = docs.select(
        label.cast("string").alias("label"), F.make_valid_utf8(text).alias("text")
    )
    counts = (
        labelled_df.groupBy("label")
        .count()
        .dropna()
        .sort(F.desc("count"), "label")
        .limit(max_samples)
        .toArrow()
    )
    quota = max_samples // max(len(counts), 1)
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 11)
    start = (text_hash % F.greatest(F.length("text") - max_chars + 1, F.lit(1))).cast(
        "int"
    ) + 1
    candidates_df = (
        labelled_df.join(
            F.broadcast(docs.sparkSession.createDataFrame(counts)), "label"
        )
        .filter(
            F.col("text").isNotNull()
            & (text_hash / float(2**53) < _OVERSAMPLING_FACTOR * quota / F.col("count"))
        )
        .select(
            "label",
            text_hash.alias("draw"),
            F.substring("text", start, F.lit(max_chars)).alias("excerpt"),
        )
    )
    sampled_df = get_top_n_per_group(
        candidates_df.distinct(), ["label"], [F.col("draw")], quota, "place"
    )
    return sorted((row.label, row.excerpt) for row in sampled_df.collect())


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add the working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``pack_row`` and append the result columns, replacing any original columns of the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    original_cols = (F.col("row").getField(name).alias(name) for name in retained_names)
    return rows.select(
        *original_cols, *(column.alias(name) for name, column in results.items())
    )
