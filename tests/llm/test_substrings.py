"""Check substring deduplication against a brute-force sliding-window implementation."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotflow.llm import substrings
from slotflow.llm.jobs import repeated_substrings
from slotflow.llm.substrings import remove_repeated_substrings
from slotflow.llm.suffix_sort import sort_suffixes
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_rows,
    make_texts_df,
)


def _brute_force_deduplicate(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, byte length, removed ranges and remaining bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, data in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, zlib.crc32(row[1]))
    ):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        kept_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        results[doc_id, data] = (
            doc_id,
            len(data),
            [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            kept_bytes,
        )
    return [results[row] for row in rows]


def _assert_matches_brute_force(
    spark, rows: list[tuple], window: int = 100, **options
) -> None:
    actual = remove_repeated_substrings(
        make_texts_df(spark, rows), min_bytes=window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert sorted(actual, key=repr) == sorted(
        _brute_force_deduplicate(rows, window), key=repr
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    results = _brute_force_deduplicate(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir)], 100
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in results
    ]
    assert_rows_equal(repeated_substrings(spark, sample_dir), expected)


def test_handles_edge_cases_overlaps_and_long_texts(spark):
    passage = generate_text(40, 1)
    long_text = generate_text(40_000, 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "a" * 100),
        (11, "b" * 101),
        (12, "abc" * 30_000),
    ]
    rows += [
        (13, long_text),
        (9, replace_random_words(long_text, 300, 1)),
        (20, passage[:99]),
        (21, passage[99:]),
    ]
    rows += [(22, passage), (22, passage), (22, f"- {passage}"), (None, passage)]
    rows += [
        (23, passage[:100] + long_text[:100]),
        (-1, passage[30:130]),
        (None, generate_text(30, 3)),
        (None, f"{generate_text(30, 3)}!"),
    ]
    _assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    _assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize(
    ("window", "group_limit"),
    [(100, 512), (100, 20), (100, 1), (50, 20), (12, 20), (8, 1)],
)
def test_splitting_skewed_groups_preserves_results(
    spark, monkeypatch, window, group_limit
):
    monkeypatch.setattr(substrings, "_LEAST_GROUP_LIMIT", group_limit)
    rng = random.Random(window)
    passages = [generate_text(length, length) for length in (8, 15, 40)]

    def random_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 60)))

    rows = [
        (doc_id, random_padding() + rng.choice(passages) + random_padding())
        for doc_id in rng.sample(range(900), 900)
    ]
    rows += [(doc_id, rows[0][1]) for doc_id in range(900, 1300)]
    _assert_matches_brute_force(spark, rows, window, block_bytes=6000)


def test_all_passes_reuse_one_text_shuffle(spark, sample_dir):
    result_df = repeated_substrings(spark, sample_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"a" * 30, b"ab" * 20]), max_size=20
    ),
    st.integers(1, 60),
)
def test_suffixes_sort_in_lexicographic_byte_order(parts, depth):
    data = b"".join(parts).ljust(depth)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    order, is_repeat = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert list(order) == sorted(range(len(windows)), key=windows.__getitem__)
    assert list(is_repeat) == [windows.index(windows[start]) < start for start in order]
