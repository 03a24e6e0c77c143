"""Tests that spelling groups match a brute-force search of all single-character edits. All words are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotflow.llm.frequency_trie import FrequencyTrie, WordBatch
from slotflow.llm.spelling import group_spellings, extract_words
from slotflow.operators.frames import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_texts_df


def _find_neighbours(words: set[str]) -> dict[str, set[str]]:
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ("", *alphabet)
        }
        for neighbour in (edits & words) - {word}:
            neighbours[word].add(neighbour)
            neighbours[neighbour].add(word)
    return neighbours


def brute_force_groups(
    occurrences: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in occurrences.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = _find_neighbours(set(counts))
    parents = {}
    rows = []
    for word, n in counts.items():
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parents[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 2 * n else None
        )
    for word, n in counts.items():
        root = word
        while parents[root]:
            root = parents[root]
        rows.append(
            (
                word,
                parents[word],
                root,
                n,
                len(neighbours[word]),
                counts.get(parents[word]),
            )
        )
    return rows


def _make_occurrences_df(spark, counts: dict):
    df = create_local_df(spark, counts.items(), "spelling string, n int")
    return df.selectExpr(
        "*", "explode(sequence(1, n)) AS word", "'own' AS root", "1 AS range"
    )


# "a" and "n" map to the same character group, so some edits leave the frequency vector unchanged.
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.text("anbé\U0001f3be", min_size=1, max_size=5), min_size=1),
    st.sampled_from(["", "a" * 13, "b" * 40]),
)
def test_trie_finds_each_neighbour_pair_once(stems, padding):
    words = [padding + stem for stem in stems]
    word_batch = WordBatch(pa.array(words))
    actual = [
        pair
        for batch in FrequencyTrie(word_batch).search(word_batch)
        for pair in zip(*batch, strict=True)
    ]
    expected = {
        frozenset((word, neighbour))
        for word, neighbours in _find_neighbours(set(words)).items()
        for neighbour in neighbours
    }
    assert Counter(frozenset((words[i], words[j])) for i, j in actual) == Counter(
        expected
    )


@pytest.mark.parametrize("words_per_task", [60, 1 << 17])
def test_dense_vocabulary_with_skewed_leaf_matches_brute_force_for_any_partitioning(
    spark, words_per_task
):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcnoü", k=rng.randint(4, 7))) for _ in range(2000)]
    counts = Counter({word: rng.choice([2, 3, 3, 6, 7, 12, 30]) for word in words})
    counts.update({"".join(letters): 3 for letters in permutations("abcnoü")})
    grouped = group_spellings(
        _make_occurrences_df(spark, counts), "spelling", words_per_task=words_per_task
    )
    assert_rows_equal(grouped, brute_force_groups(counts))


def test_breaks_ties_lexicographically_and_resolves_chains_to_root(spark):
    chain = {"z" * (5 + step): 3 * 2**step for step in range(10)}
    counts = chain | {
        "tiexd": 3,
        "tiebd": 6,
        "tieéd": 6,
        "tieYd": 6,
        "close": 3,
        "clove": 5,
    }
    grouped = {
        row.word: row
        for row in group_spellings(
            _make_occurrences_df(spark, counts), "spelling"
        ).collect()
    }
    assert {grouped[word].root for word in chain} == {"z" * 14}
    assert grouped["tiexd"] == ("tiexd", "tieYd", "tieYd", 3, 3, 6)
    assert grouped["close"] == ("close", None, "close", 3, 1, None)


def test_lowercases_only_ascii_letters(spark):
    words_df = extract_words(
        make_texts_df(spark, [(1, "École's ÉTÉ2×AbĀcD"), (2, None)])
    )
    assert_rows_equal(
        words_df, [(1, word) for word in ("École", "s", "ÉtÉ", "×ab", "cd")]
    )


def test_handles_edge_case_duplicate_and_long_texts(spark):
    long_word = "ab" * 100_000
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_word} {long_word} {long_word[:777]}{long_word[778:]}",
    ]
    docs = make_texts_df(
        spark, [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    )
    grouped = group_spellings(extract_words(docs)).selectExpr(
        "length(word)", "length(root)", "n", "n_near"
    )
    assert_rows_equal(
        grouped,
        [
            (150, 150, 3, 0),
            (9, 9, 3, 0),
            (200_000, 200_000, 6, 1),
            (199_999, 200_000, 3, 1),
        ],
    )


@pytest.mark.parametrize("counts", [{}, {None: 5, "": 5}])
def test_empty_vocabulary_returns_no_rows(spark, counts):
    assert group_spellings(
        _make_occurrences_df(spark, counts), "spelling", min_length=0
    ).isEmpty()
