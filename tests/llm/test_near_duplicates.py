"""Tests that near-duplicate clusters match those from brute-force pairwise alignment."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from slotflow.llm import frames, near_duplicates
from slotflow.llm.arrays import to_list_array, word_hashes
from slotflow.llm.jobs import near_duplicates as classes_job
from slotflow.llm.near_duplicates import (
    OrderMinHash,
    banded_lcs_length,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparison import assert_rows_equal, to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_rows,
    make_texts_df,
)


def _lcs_length(left, right) -> int:
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row[-1]


def _shingle_text(text: str) -> tuple[list[int], list[int], set[int]]:
    words = list(map(hash, text.lower().encode().split()))
    shingles = [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
    return words, shingles, set(shingles)


def _get_anchored_words(shingled: tuple, other: tuple) -> list[int]:
    words, shingles, _ = shingled
    return [
        word
        for i, word in enumerate(words)
        if not other[2].isdisjoint(shingles[max(i - 4, 0) : i + 1])
    ]


def _are_similar(left: tuple, right: tuple) -> bool:
    min_overlap = 4 * max(len(left[0]), len(right[0])) / 5
    if min(len(left[0]), len(right[0])) < min_overlap or left[2].isdisjoint(right[2]):
        return False
    left_anchored = _get_anchored_words(left, right)
    right_anchored = _get_anchored_words(right, left)
    return (
        min(len(left_anchored), len(right_anchored)) >= min_overlap
        and _lcs_length(left_anchored, right_anchored) >= min_overlap
    )


def _brute_force_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    shingled = list(map(_shingle_text, texts))
    labels = np.arange(len(texts))
    multisets = [
        {(word, n) for word, count in Counter(doc[0]).items() for n in range(count)}
        for doc in shingled
    ]
    for a, b in itertools.combinations(range(len(texts)), 2):
        has_min_overlap = 5 * len(multisets[a] & multisets[b]) >= 4 * max(
            len(multisets[a]), len(multisets[b])
        )
        if (
            labels[a] != labels[b]
            and has_min_overlap
            and _are_similar(shingled[a], shingled[b])
        ):
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    sizes = Counter(labels)
    return [(doc_id, label, sizes[label]) for doc_id, label in enumerate(labels)]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in sorted(read_rows(sample_dir), key=lambda doc: doc["doc_id"])
    ]
    assert_rows_equal(
        classes_job(spark, sample_dir),
        [row[:2] for row in _brute_force_clusters(texts)],
    )


def test_finds_all_links_in_large_buckets_with_dissimilar_pivot(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 20)
    base = generate_text(100, 0)
    shared_prefix = generate_text(60, 1)
    texts = [replace_random_words(base, 1 + seed % 5, seed) for seed in range(80)] + [
        base
    ] * 80
    texts += [
        f"{replace_random_words(base, 1, seed)} {generate_text(20 + seed % 12, seed)}"
        for seed in range(300, 360)
    ]
    prefixed_texts = [
        f"{shared_prefix} {generate_text(30, seed)}" for seed in range(10, 50)
    ]
    texts += prefixed_texts + [
        replace_random_words(text, 1, seed)
        for seed, text in enumerate(prefixed_texts[5:])
    ]
    texts += itertools.accumulate(
        range(200, 230),
        lambda text, seed: replace_random_words(text, 2, seed),
        initial=generate_text(100, 2),
    )
    clusters = cluster_near_duplicates(
        make_texts_df(spark, list(enumerate(texts))),
        method=OrderMinHash(block_words=4000),
    )
    assert_rows_equal(clusters, _brute_force_clusters(texts))


def test_templated_texts_are_tiled_only_with_their_variants(spark, monkeypatch):
    original_tile_links = near_duplicates._tile_links
    block_counts = []

    def record_block_counts(members, layouts, *args):
        block_counts.extend(
            layout.open + layout.settled for layout in layouts.collect()
        )
        return original_tile_links(members, layouts, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", record_block_counts)
    texts = [
        f"{generate_text(115, 0)} {generate_text(35, seed)}" for seed in range(1, 500)
    ]
    texts += [
        f"{replace_random_words(text, 1, seed)} {generate_text(seed % 45, 900 + seed)}"
        for seed, text in enumerate(texts[:90] * 2)
    ]
    method = OrderMinHash(minima=1, sketches=8, block_words=8000)
    clusters = cluster_near_duplicates(
        make_texts_df(spark, list(enumerate(texts))), method=method
    )
    assert_rows_equal(clusters, _brute_force_clusters(texts))
    assert max(block_counts) == 2


def test_detects_copies_with_up_to_ten_percent_edits_but_not_half_overlap(spark):
    edit_percents = (1, 3, 5, 10, 30)
    originals = [generate_text(200, seed) for seed in range(250)]
    copies = [
        replace_random_words(text, 2 * edit_percents[seed % 5], seed)
        for seed, text in enumerate(originals)
    ]
    partial_copies = [
        " ".join([*text.split()[:100], generate_text(100, 1000 + seed)])
        for seed, text in enumerate(originals)
    ]
    rows = cluster_near_duplicates(
        make_texts_df(spark, list(enumerate(originals + copies + partial_copies)))
    ).collect()
    duplicates = {
        row.doc_id: row.class_id for row in rows if row.doc_id != row.class_id
    }
    assert all(
        copy_id == original_id + len(originals)
        for copy_id, original_id in duplicates.items()
    )
    detected = Counter(
        edit_percents[original_id % 5] for original_id in duplicates.values()
    )
    assert (
        detected[1] == detected[3] == detected[5] == 50
        and detected[10] >= 40
        and detected[30] == 0
    )


def test_prefix_and_upper_bound_filters_have_no_false_negatives_on_repetitive_texts():
    rng = random.Random(0)
    method = OrderMinHash()
    texts = ["", " ", "a b", "a  b"]
    for _ in range(30):
        words = rng.choices("abc", k=rng.randint(3, 40))
        texts += [
            " ".join(word for word in words if rng.random() > 0.06) for _ in range(5)
        ]
    words, offsets = word_hashes(pa.array(texts))
    sequences = near_duplicates._shingle_texts(
        to_list_array(offsets, words.astype(np.int32)), method
    )
    counts = Counter(np.concatenate([text.shingles for text in sequences]))
    reference = list(map(_shingle_text, texts))
    orders = (
        np.lexsort([text.shingles, [counts[shingle] for shingle in text.shingles]])
        for text in sequences
    )
    prefixes = [
        set(
            method.prefix(
                text, order[[counts[shingle] > 1 for shingle in text.shingles[order]]]
            )
        )
        for text, order in zip(sequences, orders, strict=True)
    ]
    bounds = near_duplicates._anchored_word_upper_bounds(sequences, 5)
    num_similar = 0
    for a, b in itertools.permutations(range(len(texts)), 2):
        assert bounds[a, b] >= len(_get_anchored_words(reference[a], reference[b]))
        assert method.similar(sequences[a], sequences[b]) == (
            is_similar := _are_similar(reference[a], reference[b])
        )
        assert prefixes[a] & prefixes[b] or not is_similar
        num_similar += is_similar
    assert num_similar > 200


def test_deduplicates_unsegmented_scripts_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "_MAX_BROADCAST_ROWS", 0)
    han, thai = (
        generate_text(400, 1, letters).replace(" ", "")
        for letters in ("一二三四の\U00020000", "กขคงจ")
    )
    expected = [(1, han), (2, thai), (3, han[::-1])]
    duplicates = [
        (4, f"{han[:900]}五{han[901:]}"),
        (5, f"{thai[:900]}ฉ{thai[900:]}"),
        expected[0],
    ]
    assert to_multiset(
        drop_near_duplicates(make_texts_df(spark, duplicates + expected))
    ) == to_multiset(make_texts_df(spark, expected))


def test_keeps_one_unmodified_row_per_cluster(spark):
    long_text = generate_text(100_000, 1)
    halves = (generate_text(200, 2), generate_text(200, 3))
    expected = [(0, None), *enumerate(EDGE_CASE_TEXTS[3:], 3), (10, long_text)]
    expected += [(12, " ".join(halves)), (12, " ".join(halves[::-1]))]
    expected += [(None, "only without an id"), (None, "another without one")]
    duplicates = [
        (1, ""),
        (2, " \t\n"),
        (11, replace_random_words(long_text, 1500, 1)),
        (None, long_text),
        (13, "É" * 150),
        expected[-1],
        expected[1],
    ]
    assert to_multiset(
        drop_near_duplicates(make_texts_df(spark, duplicates + expected))
    ) == to_multiset(make_texts_df(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).isEmpty()


def test_banded_alignment_is_exact_within_its_band(monkeypatch):
    monkeypatch.setattr(near_duplicates, "_STRIPE", 4)
    rng = random.Random(0)
    for _ in range(500):
        left, right = (
            np.array(rng.choices(range(3), k=rng.randint(1, 30))) for _ in range(2)
        )
        expected = _lcs_length(left, right)
        band = rng.randint(0, 8)
        actual = banded_lcs_length(left, right, band)
        assert (
            actual == expected
            if min(len(left), len(right)) - expected <= band
            else actual <= expected
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    halves = [generate_text(300, 1), generate_text(300, 2)]
    method = OrderMinHash(minima=4, sketches=400)
    texts = [
        " ".join(halves),
        replace_random_words(" ".join(halves), 6, 1),
        " ".join(halves[::-1]),
        " ".join(halves * 3),
    ]
    original, *variants = (
        np.array(row["buckets"]) for row in method.sketch(pa.array(texts)).to_pylist()
    )
    edited, reordered, repeated = ((original == variant).mean() for variant in variants)
    assert edited > 0.55 and reordered < 0.2 and repeated < 0.1
