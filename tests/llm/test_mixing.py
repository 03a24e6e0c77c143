"""Tests that source mixing meets its targets with full epochs first, then quality-weighted sampling."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from slotflow.llm.jobs import source_mixture
from slotflow.llm.mixing import mix_sources, source_weights_by_name, explode_copies
from tests.comparison import to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_rows, write_documents


def _reference_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, iteratively capping over-allocated sources and redistributing the remainder."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped: dict = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name, weight in uncapped.items()
                if scale * weight > 2 * sizes[name]
            }
        ):
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def _assert_mix_matches_targets(spark, source_dir: str) -> None:
    docs = read_rows(source_dir)
    result = source_mixture(spark, source_dir)
    word_counts = [
        (doc["doc_id"], doc["source"], len((doc["text"] or "").encode().split()))
        for doc in docs
    ]
    assert to_multiset(result.select("doc_id", "source", "size")) == Counter(
        word_counts
    )
    by_source = defaultdict(list)
    for row in result.collect():
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in _reference_targets(sizes).items():
        rows, epochs = by_source[name], int(target // (sizes[name] or 1))
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[name]
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
            for row in rows
        )


def test_sample_mix_matches_targets(spark, sample_dir):
    _assert_mix_matches_targets(spark, sample_dir)


@pytest.mark.parametrize(
    "texts",
    [[], [None], [*EDGE_CASE_TEXTS, generate_text(9, 1), generate_text(100_000, 2)]],
)
def test_mix_matches_targets_with_edge_case_and_duplicate_rows(spark, tmp_path, texts):
    sources = [None, "", "Z", "a", "é", "\uffff", "\U0001f3be"]
    pairs = [(name, text) for i, name in enumerate(sources) for text in texts[: 9 - i]]
    rows = [
        {"doc_id": doc_id, "text": text, "source": name}
        for name, text in pairs
        for doc_id in (None, 1, 1)
    ]
    _assert_mix_matches_targets(spark, write_documents(tmp_path, rows))


def test_sampling_matches_reference_sort_and_prefix_sum(spark):
    docs = spark.range(3000).selectExpr(
        "id", "string(id % 2) AS source", "1 + id % 91 AS size", "1 + id % 5 AS worth"
    )
    mixed = mix_sources(
        docs,
        source_weights_by_name({"0": 3, "1": 1}),
        F.col("size"),
        F.col("worth"),
        ["id"],
        seed=4,
    )
    rows = mixed.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(4), "id"), 12)
    ).collect()
    cumulative_sizes = Counter()
    for row in sorted(
        rows, key=lambda row: -math.log((row.draw + 0.5) / 2**52) / row.worth
    ):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source] + row.size / 2 < remainder
        )
        cumulative_sizes[row.source] += row.size
    assert {row.copies for row in rows} == {0, 1, 2}


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs = spark.range(60_000).selectExpr(
        "id", "IF(id < 40000, 'web', 'spam') AS source", "1 + id % 2 * 2 AS quality"
    )

    def run_mix(df, seed=0):
        return mix_sources(
            df,
            source_weights_by_name({"web": 1}),
            F.lit(1),
            F.col("quality"),
            ["id"],
            budget=0.03,
            seed=seed,
        )

    sampled = to_multiset(
        explode_copies(run_mix(docs)).select("id", "source", "quality")
    )
    by_quality = Counter(quality for _, source, quality in sampled if source == "web")
    assert (
        by_quality.total() == len(sampled) == 1800
        and 2.5 < by_quality[3] / by_quality[1] < 3.4
    )
    assert (
        to_multiset(
            explode_copies(run_mix(docs.repartition(5))).select(
                "id", "source", "quality"
            )
        )
        == sampled
    )
    assert (
        to_multiset(
            explode_copies(run_mix(docs, seed=1)).select("id", "source", "quality")
        )
        != sampled
    )
