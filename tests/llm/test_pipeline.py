"""Tests for the output of each corpus pipeline stage. The injected email address is synthetic."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from slotflow.llm.frames import read_corpus
from slotflow.sources.folders import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_documents,
)


def _make_document(
    doc_id: int | None, text: str | None, lang: str | None = None
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": f"s{(doc_id or 0) % 3}",
        "n_chars": len(text or ""),
    }


def test_handles_injected_bad_records_and_preserves_clean_documents(spark, tmp_path):
    alphabets = {"aa": "abcdefg", "zz": "tuvwxyz"}
    clean_docs = [
        _make_document(seed, generate_text(80, seed, alphabets[lang]), lang)
        for seed, lang in enumerate([*alphabets] * 30)
    ]
    pii_doc = _make_document(70, f"{generate_text(80, 70, 'abcdefg')} ann@example.org")
    duplicates = [
        _make_document(71, clean_docs[0]["text"]),
        _make_document(None, replace_random_words(clean_docs[1]["text"], 1, 1)),
        clean_docs[2],
    ]
    source_dir = write_documents(
        tmp_path,
        [
            *clean_docs,
            pii_doc,
            *duplicates,
            _make_document(72, None),
            _make_document(73, "12 34"),
        ],
    )

    docs = read_corpus(spark, source_dir)
    stage_outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
        stage_outputs[name] = docs.collect()
        assert name == "bpe" or docs.dtypes == input_dtypes
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    assert id_counts["language_id"] == Counter([*range(60), 70, 71, None, 2])
    assert id_counts["near_dedup"] == id_counts["pii"] == Counter([*range(60), 70])
    (redacted_row,) = set(stage_outputs["pii"]) - set(stage_outputs["near_dedup"])
    assert redacted_row.text.endswith(" [EMAIL]") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert set(stage_outputs["mixing"]) < set(stage_outputs["pii"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["mixing"].total() == pytest.approx(1.5 * 61, abs=2)
    assert id_counts["bpe"] == id_counts["mixing"] and all(
        row.round_trips and row.n_tokens > 80 for row in stage_outputs["bpe"]
    )


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("language_id", [9]),
        ("near_dedup", [6]),
        ("pii", [24]),
        ("mixing", range(16, 30)),
        ("bpe", [24]),
    ],
)
def test_stage_handles_edge_case_duplicate_and_long_rows_in_isolation(
    spark, tmp_path, name, rows_out
):
    rows = [
        {"doc_id": doc_id, "text": text}
        for text in (*EDGE_CASE_TEXTS, generate_text(150_000, 1))
        for doc_id in (None, 1, 1)
    ]
    source_dir = write_documents(tmp_path, rows)
    original_conf = spark.conf.getAll
    result = dict(STAGES)[name](
        spark, read_corpus(spark, source_dir), source_dir
    ).toArrow()
    assert len(result) in rows_out and spark.conf.getAll == original_conf
    assert all(
        result[column].unique().to_pylist() == ["own"] for column in CONFLICTING_COLUMNS
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert run(spark, write_documents(tmp_path, [])).isEmpty()
