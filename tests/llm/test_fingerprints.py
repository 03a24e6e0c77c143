"""Test that fingerprints give an unbiased estimate of full-text Jaccard similarity."""

from itertools import chain, count

import numpy as np
import pyarrow as pa
import pytest

from slotflow.llm.arrays import splitmix64, shingle_hashes, word_hashes
from slotflow.llm.fingerprints import Fingerprinter, densify, fingerprint_hex
from slotflow.operators.frames import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    make_texts_df,
)


def _estimate_similarity(spark, pairs, sketcher=Fingerprinter()) -> np.ndarray:
    pairs_df = create_local_df(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        sketcher.fingerprint("a").alias("a"), sketcher.fingerprint("b").alias("b")
    )
    return np.array(
        fingerprints_df.select(sketcher.likeness("a", "b")).collect()
    ).ravel()


def _jaccard(*texts: str) -> float:
    a, b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(str.split, texts)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "sketcher",
    [Fingerprinter(), Fingerprinter(bins=1024, bits=1), Fingerprinter(bits=16)],
)
@pytest.mark.parametrize("words", [20, 1500])
def test_similarity_estimates_are_unbiased(spark, sketcher, words):
    pairs = [
        (
            text := generate_text(words, seed),
            replace_random_words(text, (seed % 4 + 1) * words // 20, seed),
        )
        for seed in range(60)
    ]
    errors = _estimate_similarity(spark, pairs, sketcher) - [
        _jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.15


def _hash_value(value: int, salt: int = 0) -> int:
    return int(splitmix64(np.array([value], np.uint64), salt)[0])


def test_fingerprint_bits_match_reference_minhash(spark):
    texts = [generate_text(num_words, num_words) for num_words in (1, 7, 40, 900)]
    fingerprints_df = make_texts_df(spark, list(enumerate(texts))).select(
        "text", Fingerprinter(bins=32).fingerprint("text")
    )
    for text, packed in fingerprints_df.collect():
        min_hashes = {}
        for shingle in sorted(
            shingle_hashes(*word_hashes(pa.array([text])), 5)[0].tolist()
        ):
            min_hashes.setdefault(shingle % 32, shingle >> 1)
        for bin_index in range(32):
            probes = chain(
                [bin_index],
                (
                    _hash_value(_hash_value(bin_index), attempt) % 32
                    for attempt in count()
                ),
            )
            value = next(min_hashes[probe] for probe in probes if probe in min_hashes)
            assert (
                packed[bin_index // 16] >> bin_index % 16 * 4 & 15
                == _hash_value(value, bin_index) & 15
            )


def test_scripts_without_spaces_are_tokenized_per_character(spark):
    han_text = generate_text(400, 1, "一二三四五六七八九十").replace(" ", "")
    similarities = _estimate_similarity(
        spark,
        [
            (han_text, f"{han_text[:900]}百{han_text[901:]}"),
            ("abの\U00020000。é한국", "ab の \U00020000 。 é한국"),
        ],
    )
    assert similarities[0] > 0.95 and similarities[1] == 1


def test_short_unrelated_texts_have_low_similarity(spark):
    assert (
        _estimate_similarity(
            spark, [(f"a{seed}", f"b{seed}") for seed in range(200)]
        ).max()
        < 0.1
    )


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text(100_000, 1)
    (similarity,) = _estimate_similarity(
        spark,
        [
            (
                f"{prefix} {generate_text(100_000, 2)}",
                f"{prefix} {generate_text(100_000, 3)}",
            )
        ],
    )
    assert 0.23 < similarity < 0.43


def test_fingerprint_depends_only_on_normalized_words(spark):
    texts = [*EDGE_CASE_TEXTS, "Één  two\nthree", "één two three"] * 2
    docs_df = make_texts_df(spark, list(enumerate(texts))).select(
        "text", Fingerprinter().fingerprint("text").alias("print")
    )
    fingerprints = set(
        map(tuple, docs_df.select("text", fingerprint_hex("print")).collect())
    )
    by_text = dict(fingerprints)
    assert len(fingerprints) == len(by_text) and {
        len(value) for value in by_text.values()
    } == {256}
    assert (
        by_text[None] == by_text[""] == by_text[" \t\n"]
        and by_text["Één  two\nthree"] == by_text["één two three"]
    )
    assert len(set(by_text.values())) == len(by_text) - 3
    assert docs_df.limit(0).isEmpty()


def test_densify_fills_empty_bins_uniformly():
    min_hashes = np.full((1, 512), np.iinfo(np.uint64).max)
    min_hashes[0, :4] = range(4)
    densified = densify(min_hashes)[0]
    assert (
        list(densified[:4]) == [0, 1, 2, 3]
        and np.bincount(densified.astype(int)).min() > 95
    )


def test_rejects_bins_not_aligned_to_64_bit_words():
    with pytest.raises(ValueError, match="64-bit"):
        Fingerprinter(bins=10)
