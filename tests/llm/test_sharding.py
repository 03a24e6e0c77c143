"""Tests that shards are balanced and deterministic, have contiguous slots, and optionally keep groups together."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from slotflow.llm.jobs import document_shards
from slotflow.llm.sharding import assign_shards, write_shards
from slotflow.operators.frames import create_local_df
from tests.comparison import to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, read_rows, make_texts_df


def _loads(rows) -> Counter:
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return loads


def test_sample_shards_are_balanced_and_colocate_identical_texts(spark, large_dir):
    rows = document_shards(spark, large_dir, whole_groups=True).collect()
    sizes = {
        doc["doc_id"]: len(doc["text"].encode()) + 16 for doc in read_rows(large_dir)
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    group_sizes = Counter()
    for row in rows:
        group_sizes[row.text_crc32, row.shard] += row.size
    assert len(group_sizes) == len({row.text_crc32 for row in rows})
    loads = _loads(rows)
    mean = sum(sizes.values()) / 40
    deviations = sorted(abs(load - mean) for load in loads.values())
    assert (
        sorted(loads) == list(range(40))
        and deviations[-1] <= max(group_sizes.values())
        and deviations[20] < 0.01 * mean
    )


def test_shard_boundaries_match_reference_prefix_sum(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in read_rows(sample_dir)}
    rows = document_shards(spark, sample_dir).sort("shard", "slot").collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text) for doc_id, text in texts.items()
    }
    assert len(list(groupby(texts[row.doc_id] for row in rows))) == len(
        set(texts.values())
    )
    mean = sum(_loads(rows).values()) / 40
    for row, end in zip(rows, accumulate(row.size for row in rows), strict=True):
        assert row.shard - 0.005 <= (end - row.size / 2) / mean <= row.shard + 1.005


def test_splits_skewed_group_regardless_of_row_order(spark):
    rng = random.Random(0)
    rows = [(i, 0 if i % 3 == 0 else i, rng.randint(1, 100)) for i in range(30_000)]
    records = create_local_df(spark, rows, "id long, group long, size long")
    sharded = assign_shards(records, 12, F.col("size"), "group", "id").collect()
    loads = _loads(sharded)
    assert len(loads) == 12 and max(loads.values()) < 1.011 * min(loads.values())
    assert Counter(map(tuple, sharded)) == to_multiset(
        assign_shards(records.repartition(5), 12, F.col("size"), "group", "id")
    )


def test_single_shard_group_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = session.range(7000).withColumn("group", F.col("id") % 7)
    sharded = assign_shards(records, 5, F.lit(1), "group", "id", whole_groups=True)
    rows = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert len({(row.group, row.shard) for row in rows}) == 7
    assert max(Counter(row.task for row in rows).values()) < 1000


@pytest.mark.parametrize("texts", [[], [None], [*EDGE_CASE_TEXTS, "x" * 1_000_000]])
def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark, target_dir, texts):
    docs = make_texts_df(
        spark, [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    )
    sharded = assign_shards(
        docs.withColumn("SHARD", F.lit("own")), 40, F.length("text"), "text", "doc_id"
    )
    assert sharded.columns == [*docs.columns, "shard", "slot"] and to_multiset(
        sharded.drop("shard", "slot")
    ) == to_multiset(docs)
    assert all(
        0 <= shard < 40
        for shard in _loads(sharded.withColumn("size", F.lit(1)).collect())
    )
    write_shards(sharded, target_dir)
    stored = spark.read.schema(sharded.schema).parquet(target_dir)
    assert to_multiset(stored.select("shard", "slot")) == to_multiset(
        sharded.select("shard", "slot")
    )
