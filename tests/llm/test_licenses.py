"""Tests that the filtered join matches a brute-force comparison of blocks and templates. All texts are synthetic."""

import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter

from slotflow.llm.jobs import license_mentions
from slotflow.llm.license_notices import PHRASES, TEMPLATES
from slotflow.llm.licenses import (
    DEFAULT_CONTAINMENT_THRESHOLD,
    find_notices,
    scan_licenses,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_rows,
    make_texts_df,
)


def _tokenize(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def _reference_notices(
    texts: list[str | None], templates: dict, threshold: float
) -> list[list[tuple]]:
    bigrams_by_template = {
        (label, n): [*pairwise(_tokenize(text))]
        for label, variants in templates.items()
        for n, text in enumerate(variants)
    }
    stride = max(map(len, bigrams_by_template.values()))
    notices = []
    for text in texts:
        bigrams = list(pairwise(_tokenize(text)))
        blocks = {
            start: set(bigrams[start : start + 2 * stride])
            for start in range(0, len(bigrams), stride)
        }
        candidates = (
            (
                start,
                *template_key,
                len(block.intersection(template_bigrams)) / len(set(template_bigrams)),
            )
            for start, block in blocks.items()
            for template_key, template_bigrams in bigrams_by_template.items()
        )
        notices.append([notice for notice in candidates if notice[-1] >= threshold])
    return notices


def _reference_scan(rows: list[tuple]) -> list[tuple]:
    results = []
    for (doc_id, text), notices in zip(
        rows,
        _reference_notices(
            [text for _, text in rows], TEMPLATES, DEFAULT_CONTAINMENT_THRESHOLD
        ),
        strict=True,
    ):
        words = _tokenize(text)
        phrase_matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        label_sets = {*phrase_matches.values()}, {
            *phrase_matches.values(),
            *(notice[1] for notice in notices),
        }
        score = (
            1.0
            if phrase_matches
            else max((notice[-1] for notice in notices), default=0.0)
        )
        match_bounds = min(phrase_matches, default=None), max(
            phrase_matches, default=None
        )
        results.append(
            (
                doc_id,
                len(words),
                len(phrase_matches),
                *match_bounds,
                *(",".join(sorted(labels)) for labels in label_sets),
                score,
            )
        )
    return results


def test_sample_scan_matches_brute_force(spark, sample_dir):
    expected = _reference_scan(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir)]
    )
    assert_rows_equal(license_mentions(spark, sample_dir), expected)
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc", "reserved"} <= {
        row[6] for row in expected
    }


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_filters_have_no_false_negatives_when_all_tokens_are_frequent(spark, threshold):
    rng = random.Random(5)

    def make_random_text(length: int) -> str:
        return " ".join(rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 1], k=length))

    templates = {
        f"label {i}": [make_random_text(rng.randint(3, 12)) for _ in range(3)]
        for i in range(8)
    }
    texts = [make_random_text(rng.randrange(90)) for _ in range(80)]
    expected = [
        (doc_id, *notice)
        for doc_id, notices in enumerate(
            _reference_notices(texts, templates, threshold)
        )
        for notice in notices
    ]
    docs = make_texts_df(spark, list(enumerate(texts)))
    assert_rows_equal(
        find_notices(docs, templates=templates, threshold=threshold), expected
    )
    assert len(expected) > 100


def test_detects_wrapped_and_reworded_notices_and_distinguishes_related_licenses(spark):
    wrapped = replace_random_words(TEMPLATES["mit"][-1], 1, 3).replace(" a", "\n * a")
    expected_labels = {
        f"{generate_text(500, 1)} {wrapped} {generate_text(500, 2)}": "mit",
        "Under the GNU Lesser General Public License, version 3.": "gpl,lgpl",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991": "gpl,gpl-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "The license that MIT holds reserved all rights": "",
    }
    rows = (
        scan_licenses(make_texts_df(spark, list(enumerate(expected_labels))))
        .sort("doc_id")
        .collect()
    )
    assert [row.labels for row in rows] == list(expected_labels.values())
    assert DEFAULT_CONTAINMENT_THRESHOLD <= rows[0].score < 1 and rows[-1].score == 0


def test_returns_one_result_per_row_for_edge_case_duplicate_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC cc BY cc-by",
        "cc\xa0by ALL RIGHTS RESERVEDÉ K",
        "all rights reserved " * 100_000,
    ]
    rows = [
        (doc_id, text)
        for text in [*texts, "the MIT license"]
        for doc_id in (None, 1, 1)
    ]
    assert_rows_equal(scan_licenses(make_texts_df(spark, rows)), _reference_scan(rows))
    assert scan_licenses(make_texts_df(spark, [])).isEmpty()


def test_physical_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, sample_dir, monkeypatch
):
    stage_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            stage_dfs.append(writer._df),
            original_parquet(writer, path),
        ),
    )
    stage_dfs.append(license_mentions(spark, sample_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in stage_dfs
    )
    assert len(stage_dfs) == 4 and not re.search(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", plans
    )


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"templates": {}}, {"templates": {"short": ["word"]}}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        scan_licenses(make_texts_df(spark, []), **options)
