"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotflow.llm.jobs import personal_data
from slotflow.llm.pii import PII_KINDS, find_pii, fit_pii_model, redact_pii
from slotflow.llm.pii_examples import bootstrap_examples
from slotflow.llm.pii_rules import RULE_KINDS, find_rule_spans
from slotflow.llm.semi_crf import SemiCrf, _Lattice, _TokenSequence
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_rows, make_texts_df

TEXT_FRAGMENTS = [
    *"a@._-+ (é0",
    "@b.c",
    "1.2",
    ".256",
    ".0255",
    "4242424242424242",
    "+31 20",
]


def _reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char in "0123456789"]

    def is_luhn_valid(match: str) -> bool:
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> SemiCrf:
    return fit_pii_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_linear_scans_match_reference_regexes(parts):
    assert find_rule_spans("".join(parts)) == _reference_pii_spans("".join(parts))


def test_sample_includes_rule_spans_and_has_no_false_positives_on_clean_texts(
    spark, sample_dir
):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    for doc in read_rows(sample_dir):
        row, expected = rows_by_id[doc["doc_id"]], _reference_pii_spans(doc["text"])
        serialized = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in RULE_KINDS] == [
            [span[0] for span in expected].count(k) for k in RULE_KINDS
        ]
        assert set(serialized) <= set(row.spans.split(","))
        assert re.search(
            "[0-9]{3}|@|AKIA|password=|token =", doc["text"]
        ) or row.spans == ",".join(serialized)
    assert sum("secret" in row.spans for row in rows_by_id.values()) > 10


def test_exact_match_precision_and_recall_on_held_out_entities(model):
    examples = bootstrap_examples(
        [generate_text(30, seed) for seed in range(50)], 600, seed=99
    )
    predictions = model.tag([text for text, _ in examples])
    true_positives = sum(
        len(set(predicted) & set(spans))
        for predicted, (_, spans) in zip(predictions, examples, strict=True)
    )
    assert true_positives > 0.97 * sum(map(len, predictions))
    assert true_positives > 0.95 * sum(len(spans) for _, spans in examples)


def test_dynamic_programming_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    text = "a 1-2 b@c"
    kinds = ("x", "y")
    tokens = _TokenSequence([text])
    (passage_start, passage_end), (segment_starts, segment_ends, features) = (
        *tokens.passages,
        tokens.segments(np.arange(len(tokens.text))),
    )

    def enumerate_paths(pos: int) -> list[tuple]:
        steps = [(None, 0, pos + 1)] + [
            (s, label, segment_ends[s])
            for s in np.flatnonzero(segment_starts == pos)
            for label in (1, 2)
        ]
        return (
            [(step, *suffix) for step in steps for suffix in enumerate_paths(step[2])]
            if pos < passage_end
            else [()]
        )

    for _ in range(20):
        transitions = rng.normal(size=(3, 3)) * (np.arange(9).reshape(3, 3) > 0)
        crf = SemiCrf(kinds, rng.normal(size=(1 << 16, 2)) / 3, transitions)
        scores, paths = crf.weights[features].sum(axis=1), enumerate_paths(
            passage_start
        )
        path_scores = [
            sum(scores[segment, label - 1] for segment, label, _ in path if label)
            + sum(
                transitions[pair]
                for pair in itertools.pairwise([0, *(step[1] for step in path), 0])
            )
            for path in paths
        ]
        best_segments = [step for step in paths[np.argmax(path_scores)] if step[1]]
        assert crf.tag([text]) == [
            [
                (kinds[k - 1], tokens.start[segment_starts[s]], tokens.end[end - 1])
                for s, k, end in best_segments
            ]
        ]
        marginals = np.zeros_like(scores)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum(), strict=True
        ):
            for segment, label, _ in (step for step in path if step[1]):
                marginals[segment, label - 1] += probability
        assert np.allclose(
            _Lattice([(text, [])], kinds).expectations(scores, transitions)[0],
            marginals,
        )


def test_redacts_obfuscated_pii_and_preserves_non_pii_numbers(spark, model):
    expected = {
        "\U0001f3be write to ann.lee@example.org today": "\U0001f3be write to [EMAIL] today",
        "write to annlee [at] example [dot] org today": "write to [EMAIL] today",
        "or call (202) 555-0147, please": "or call [PHONE], please",
        "use password=0123abcd4567ef89 there": "use password=[SECRET] there",
        "on +1 (202) 555-0147 4242424242424242 now": "on [PHONE] [CARD] now",
        "see +4222222222222 here": "see [PHONE] here",
    }
    clean_texts = [
        "Version 2.4.1 of 2023-06-15 has 1,250,000 rows, see page 12.",
        *EDGE_CASE_TEXTS,
    ]
    expected |= dict(zip(clean_texts, clean_texts, strict=True))
    redacted = make_texts_df(spark, list(enumerate(expected))).select(
        "text", redact_pii("text", model)
    )
    assert dict(redacted.collect()) == expected


def test_detects_pii_at_end_of_long_texts(spark, model):
    fillers = ["a" * 500_000, "1" * 500_000, "9, " * 5_000, generate_text(100_000, 1)]
    docs = make_texts_df(
        spark, [(None, f"{filler} and ann@example.org") for filler in fillers]
    )
    for length, spans in docs.select(
        F.length("text"), find_pii("text", model)
    ).collect():
        assert ("email", length - 15, length, True) in spans


def test_fits_model_and_returns_no_rows_for_empty_corpus(spark):
    docs = make_texts_df(spark, [])
    model = fit_pii_model(docs, invented=100)
    assert model.kinds == PII_KINDS and docs.select(find_pii("text", model)).isEmpty()
