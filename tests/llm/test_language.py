"""Tests for language identification accuracy on held-out texts and for ambiguity detection."""

import itertools
import math
import re
import string
import zlib
from functools import reduce

import numpy as np
import pytest

from slotflow.llm.jobs import language_id
from slotflow.llm.language import (
    LanguageModel,
    build_ecoc_codebook,
    fit_language_model,
    filter_identified_languages,
)
from slotflow.operators.frames import create_local_df
from tests.comparison import to_multiset
from tests.llm.corpora import generate_text, read_rows, make_texts_df, write_documents

# Synthetic languages. Each alphabet shares most of its letters with the next.
ALPHABETS = {f"l{i}": string.ascii_lowercase[2 * i : 2 * i + 7] for i in range(9)}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (generate_text(60, seed, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    rows += [(None, "l0"), ("12", "digits"), ("abc", None)]
    return fit_language_model(create_local_df(spark, rows, "text string, lang string"))


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_rows(sample_dir)
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1
    }
    result = language_id(spark, sample_dir)
    predicted = dict(result.filter("held_out").select("doc_id", "lang_pred").collect())
    assert predicted.keys() == held_out.keys()
    assert len(predicted.items() & held_out.items()) > 0.97 * len(held_out)

    masked_docs = [
        doc | {"lang": "xx", "source": None} if doc["doc_id"] in held_out else doc
        for doc in reversed(docs)
    ]
    assert to_multiset(
        language_id(spark, write_documents(tmp_path, masked_docs))
    ) == to_multiset(result)


def test_random_codebook_distinguishes_many_languages(spark, model):
    rows = [
        (generate_text(25, 100 + seed, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(10)
    ]
    predictions = create_local_df(spark, rows, "text string, lang string").withColumn(
        "verdict", model.identify("text")
    )
    assert model.languages == tuple(ALPHABETS)
    assert predictions.filter(
        "verdict.language <> lang OR verdict.ambiguous OR verdict.score > 1"
    ).isEmpty()


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoder_corrects_bit_errors(languages):
    codebook = build_ecoc_codebook(languages)
    min_distance = min(
        int((a != b).sum()) for a, b in itertools.combinations(codebook, 2)
    )
    assert min_distance >= codebook.shape[1] // 4
    margins = (
        3
        * codebook
        * np.where(np.arange(codebook.shape[1]) < (min_distance - 1) // 2, -1, 1)
    )
    decoder = LanguageModel(
        (), codebook, np.full(codebook.shape, 1 / codebook.shape[1]), np.empty(0)
    )
    assert list(decoder.decode(margins).argmax(axis=1)) == list(range(languages))


def _reference_features(text: str) -> np.ndarray:
    letters = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    counts = np.zeros(1 << 13)
    for start, length in itertools.product(range(len(letters)), range(1, 5)):
        if start + length <= len(letters):
            ngram_hash = reduce(
                lambda acc, byte: (acc + byte) * 0x9E3779B1 % 2**32,
                letters[start : start + length],
                0,
            )
            counts[ngram_hash >> 19] += 1
    return np.sqrt(counts / counts.sum())


def test_predictions_match_reference_features_and_weighted_decoder(spark, model):
    texts = [
        f"{generate_text(seed % 4 + 1, seed, string.ascii_letters)}, É-{seed}"
        for seed in range(30)
    ]
    for text, prediction in (
        make_texts_df(spark, list(enumerate(texts)))
        .select("text", model.identify("text"))
        .collect()
    ):
        margins, odds = _reference_features(text) @ model.weights, {}
        for language, bits, bit_weights in zip(
            model.languages, model.codewords, model.trust, strict=True
        ):
            losses = (
                w * math.log1p(math.exp(-bit * m))
                for bit, w, m in zip(bits, bit_weights, margins, strict=True)
            )
            odds[language] = math.exp(-len(bits) * sum(losses))
        assert prediction.language == max(odds, key=odds.get)
        assert prediction.score == pytest.approx(
            max(odds.values()) / sum(odds.values())
        )


def test_ties_resolve_to_first_language_and_empty_input_returns_no_rows(spark, model):
    zero_weight_model = LanguageModel(
        ("a", "b"),
        build_ecoc_codebook(2),
        np.ones((2, 1)),
        np.zeros((len(model.weights), 1)),
    )
    assert make_texts_df(spark, [(1, "text")]).select(
        zero_weight_model.identify("text")
    ).first()[0] == ("a", 0.5, True)
    empty_df = create_local_df(spark, [], "text string, lang string")
    assert (
        filter_identified_languages(empty_df, fit_language_model(empty_df)).isEmpty()
        and filter_identified_languages(empty_df, model).isEmpty()
    )


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_text(20_000, 1, ALPHABETS['l0'])} {generate_text(300_000, 2, ALPHABETS['l8'])}"
    assert (
        make_texts_df(spark, [(1, text)])
        .select(model.identify("text")["language"])
        .first()[0]
        == "l8"
    )


def test_filters_out_non_alphabetic_and_ambiguous_texts(spark, model):
    unambiguous_text = generate_text(30, 7, ALPHABETS["l3"])
    docs = make_texts_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 $ \U0001f3be"),
            (4, unambiguous_text),
            (None, unambiguous_text),
        ],
    )
    predictions = dict(
        docs.select("doc_id", model.identify("text", min_lead=1.1)).collect()
    )
    assert [tuple(predictions[doc_id]) for doc_id in (1, 2, 3)] == [
        ("und", 0.0, False)
    ] * 3 and predictions[4].ambiguous
    assert to_multiset(filter_identified_languages(docs, model)) == to_multiset(
        docs.filter("length(text) > 20")
    )
    zero_weight_model = LanguageModel(
        model.languages, model.codewords, model.trust, model.weights * 0
    )
    assert filter_identified_languages(docs, zero_weight_model).isEmpty()


@pytest.mark.parametrize(("label", "language"), [(None, "und"), ("en", "en")])
def test_fits_model_with_zero_or_one_language(spark, label, language):
    docs = create_local_df(
        spark, [("a", label), ("a", label), (None, label)], "text string, lang string"
    )
    model = fit_language_model(docs)
    assert dict(docs.select("text", model.identify("text")["language"]).collect()) == {
        "a": language,
        None: "und",
    }
    assert filter_identified_languages(docs, model).count() == 2
