"""Group the spelling variants in a corpus under their most frequent form.

Words at edit distance 1 are found with a trie of letter counts; see ``frequency_trie``. The trie is range-partitioned
into roughly equal numbers of words. Each word traverses the top of the trie to find the ranges it must search, and is
replicated to those: a few in practice, and at most the ranges containing its 92 reachable leaves. Each task indexes one
range and probes it with the words routed there. Only a fixed-size sample of keys per range is collected to the driver.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.llm.arrays import chunked_udf
from slotflow.llm.frames import lower_ascii, get_shuffle_partitions
from slotflow.llm.frequency_trie import (
    SALT_BITS,
    FrequencyTrie,
    WordBatch,
    reachable_ranges,
)
from slotflow.operators.joins import join_dimension
from slotflow.sources.folders import ScratchCopy, materialize, materialized

# List every character: Java regexes use a lookup table for single characters but test ranges sequentially.
_LETTERS = ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
_SAMPLES_PER_RANGE = 64


def extract_words(
    docs_df: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of Latin-1 letters, lowercasing only A-Z and skipping nulls."""
    words = F.regexp_extract_all(
        text, F.lit(f"[{_LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    words_df = docs_df.select(
        F.col(doc_id).alias("doc_id"), F.explode(words).alias("word")
    )
    return words_df.withColumn("word", lower_ascii("word"))


def group_spellings(
    occurrences_df: DataFrame,
    word: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    words_per_task: int = 1 << 17,
) -> DataFrame:
    """Map each word with at least ``min_length`` code points and ``min_count`` occurrences to its canonical spelling.

    Each input row is one occurrence, so duplicates count. Null or empty words and other columns are ignored. Two words
    of any length are neighbours if they differ by one code point insertion, deletion or substitution. Output columns:

    - ``word`` and ``n``: the word and its occurrence count.
    - ``form`` and ``form_n``: the most frequent neighbour and its count, with ties broken by ascending code point
      order. Null unless that neighbour occurs at least ``dominance`` times as often as the word.
    - ``root``: the end of the chain of forms, or the word itself if it has no form. Identifies the variant group.
    - ``n_near``: the number of neighbours.

    Empty input produces an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    words_df = occurrences_df.select(F.make_valid_utf8(word).alias("word"))
    counts_df = words_df.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate on both columns cannot be pushed below the aggregate, so it runs once per distinct word.
    meets_thresholds = F.when(F.col("n") >= min_count, F.length("word")) >= max(
        min_length, 1
    )
    with materialized(counts_df.filter(meets_thresholds)) as vocabulary_df:
        edges_df = find_similar_word_pairs(vocabulary_df, words_per_task).selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        top_neighbour = F.min(
            F.struct((-F.col("near_n")).alias("rarity"), "near")
        ).alias("best")
        neighbours_df = edges_df.groupBy("word").agg(
            F.count("*").alias("n_near"), top_neighbour
        )
        is_dominant = -F.col("best.rarity") >= F.col("n") * dominance
        forms_df = materialize(
            vocabulary_df.join(neighbours_df, "word", "left").select(
                *("word", "n"),
                F.zeroifnull("n_near").alias("n_near"),
                F.when(is_dominant, F.col("best.near")).alias("form"),
                F.when(is_dominant, -F.col("best.rarity")).alias("form_n"),
            )
        )
    resolved_df = forms_df.join(_resolve_roots(forms_df, dominance), "word", "left")
    return resolved_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_similar_word_pairs(
    vocabulary_df: DataFrame, words_per_task: int = 1 << 17
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``vocabulary_df`` must have a unique, non-empty ``word`` and a count ``n`` per row. It is scanned several times.
    """
    n_words = vocabulary_df.count()
    n_ranges = max(
        math.ceil(n_words / words_per_task), get_shuffle_partitions(vocabulary_df)
    )
    salted_df = vocabulary_df.select(
        "word", "n", F.pmod(F.xxhash64("word"), F.lit(1 << SALT_BITS)).alias("salt")
    )
    splitters = _compute_split_points(salted_df, n_words, n_ranges)
    routed_df = salted_df.mapInArrow(
        partial(_route_to_ranges, splitters),
        "word string, n long, key long, range int, visits boolean",
    )
    partitioned_df = routed_df.repartitionById(
        len(splitters) + 1, "range"
    ).sortWithinPartitions("visits", "key")
    return partitioned_df.mapInArrow(
        _search_range, "word string, n long, other string, other_n long"
    )


def _compute_split_points(df: DataFrame, n_words: int, n_ranges: int) -> np.ndarray:
    """Sample the salted keys to choose the lower bound of every range except the first."""
    sampled_df = df.filter(
        F.pmod(
            F.hash("word"), F.lit(max(n_words // (_SAMPLES_PER_RANGE * n_ranges), 1))
        )
        == 0
    )
    trie_path = chunked_udf(lambda words: pa.array(WordBatch(words).paths), "long")(
        "word"
    )
    keys = np.sort(
        sampled_df.select(F.shiftleft(trie_path, SALT_BITS) + F.col("salt"))
        .toArrow()[0]
        .to_numpy()
    )
    return np.unique(
        keys[np.arange(1, n_ranges) * len(keys) // n_ranges] if len(keys) else keys
    )


def _route_to_ranges(
    splitters: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each word to every range it must search. ``visits`` is false only for the range containing its key."""
    for batch in batches:
        paths = WordBatch(batch["word"]).paths
        keys = paths << SALT_BITS | batch["salt"].to_numpy()
        rows, range_ids = reachable_ranges(paths, splitters)
        is_replica = range_ids != np.searchsorted(splitters, keys, "right")[rows]
        columns = [
            batch["word"].take(rows),
            batch["n"].take(rows),
            keys[rows],
            range_ids.astype(np.int32),
            is_replica,
        ]
        yield pa.record_batch(columns, ["word", "n", "key", "range", "visits"])


def _search_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a trie from the range's local words, which sort first, and probe it with local and replicated words."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["visits"].true_count:
            break
    if not (n_local := sum(batch["visits"].false_count for batch in buffered)):
        return
    local = pa.concat_batches(buffered)[:n_local]
    trie = FrequencyTrie(WordBatch(local["word"]))
    for batch in chain(buffered, batches):
        for probe, match in trie.search(WordBatch(batch["word"])):
            columns = [
                side[col].take(rows)
                for side, rows in ((batch, probe), (local, match))
                for col in ("word", "n")
            ]
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _resolve_roots(forms_df: DataFrame, dominance: float) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping. Counts grow at each hop, bounding the depth."""
    max_depth = math.log(
        forms_df.agg(F.max("form_n") / F.min("n")).first()[0] or 1, dominance
    )
    roots_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    checkpoints = []
    depth = 1
    while depth < max_depth:
        joined_df = join_dimension(
            roots_df, roots_df.toDF("root", "further"), ["root"], ["further"]
        )
        checkpoints.append(
            ScratchCopy(joined_df.selectExpr("word", "coalesce(further, root) AS root"))
        )
        roots_df, depth = checkpoints[-1].rows, 2 * depth
    for stale_checkpoint in checkpoints[:-1]:
        stale_checkpoint.release()
    return roots_df
