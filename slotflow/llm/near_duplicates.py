"""Near-duplicate clustering with Order MinHash (Marçais et al., 2019), verified by banded alignment.

Similarity is word-level edit similarity: the fraction of the longer text matched by the best alignment of the two.
Only *anchored* words, those inside a shingle common to both texts, are aligned, so coincidental word matches are
ignored. A changed word costs one word rather than all its shingles, and a moved passage costs its length. Texts at or
above the threshold are connected by an edge, and each connected component is a cluster.

Texts that share a sketch value form a bucket. Buckets are never capped or expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket member is aligned with the bucket's pivot, which connects most of a large cluster in linear time.
3. Remaining members that are still in different clusters are compared in bounded-size tiles, each of which returns
   a spanning forest of the clusters to merge. A hot bucket that would need many tiles (e.g. templated texts) is
   first split by a prefix filter on the rarest shingles, which never separates similar texts.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.llm.arrays import (
    slice_by_weight,
    ragged_indices,
    to_list_array,
    matrix_to_list_array,
    splitmix64,
    offsets_of,
    run_offsets,
    shingle_hashes,
    chunked_udf,
    word_hashes,
)
from slotflow.llm.frames import (
    broadcast_if_small,
    lane,
    unpack_row,
    utf8_bytes,
    pack_row,
)
from slotflow.operators.components import connected_components
from slotflow.operators.frames import repartition_for_fanout
from slotflow.operators.joins import join_dimension, allow_skew_split
from slotflow.operators.ordering import get_top_n_per_group
from slotflow.sources.folders import materialize, materialized

_RANK_BATCH_SIZE = 1 << 16
_SELECTED_SENTINEL = np.iinfo(np.uint32).max
_STRIPE = 1024
_NARROW_BAND_WIDTH = 64
_COLUMN_BATCH_SIZE = 2048
_MIN_MEMBER_WORDS = 512
_LINKS_PER_TASK = 1 << 19
_HOT_BUCKET_BLOCKS = 4


class ShingledText(NamedTuple):
    """The word hashes of a text and its shingle hashes, indexed by starting word."""

    words: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash with ``sketches`` values per text, each a hash of ``minima`` sampled shingles in text order.

    Texts with shingle Jaccard similarity ``j`` collide on a value with probability about ``j ** minima``. The defaults
    therefore miss fewer than one in a million duplicates with 5% of their words changed at random, and about one in a
    hundred with 10%, which is close to the threshold. A tile holds two blocks of about ``block_words`` words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 3
    sketches: int = 64
    block_words: int = 1 << 18

    def sketch(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = word_hashes(texts)
        shingles, offsets = shingle_hashes(words, word_offsets, self.shingle_words)
        permutations = (splitmix64(np.arange(self.sketches)).astype(np.uint32) | 1)[
            :, None
        ]
        sampled = np.zeros((len(texts), self.sketches, self.minima), np.uint64)
        for row, (start, end) in zip(sampled, pairwise(offsets.tolist()), strict=True):
            hashes = shingles[start:end]
            k = min(self.minima, end - start)
            labelled = label_occurrences(hashes).astype(np.uint32)
            step = max(_RANK_BATCH_SIZE // len(hashes), 1)
            for i in range(0, self.sketches, step):
                row[i : i + step, :k] = hashes[
                    _bottom_k_indices(labelled * permutations[i : i + step], k)
                ]
        values = splitmix64(
            splitmix64(sampled, np.arange(self.minima)).sum(axis=2),
            np.arange(self.sketches),
        )
        buckets = matrix_to_list_array(values.view(np.int64))
        return pa.StructArray.from_arrays(
            [buckets, np.diff(word_offsets)], ["buckets", "length"]
        )

    def needed(self, words: int) -> int:
        """Return the minimum number of matching words, given the word count of the longer text."""
        return ceil(words * self.threshold - 1e-9)

    def similar(self, left: ShingledText, right: ShingledText) -> bool:
        """Return whether two texts meet the similarity threshold."""
        min_matches = self.needed(max(len(left.words), len(right.words)))
        anchored = []
        for text, other in ((left, right), (right, left)):
            anchored.append(
                text.words[
                    self._greatest_per_word(
                        text, _fast_isin(text.shingles, other.shingles)
                    )
                ]
            )
            if len(anchored[-1]) < min_matches:
                return False
        return _has_common_subsequence(*anchored, min_matches)

    def prefix(self, text: ShingledText, shared: np.ndarray) -> np.ndarray:
        """Return the rarest shingles, just enough that too few words can be anchored without them.

        ``shared`` holds the positions of the shingles that other texts may contain, rarest first. A similar text must
        contain a prefix shingle, so the rarest shingle common to two similar texts is in both prefixes.
        """
        ranks = np.zeros(len(text.shingles), np.int64)
        ranks[shared] = np.arange(len(shared)) + 1
        slack = len(text.words) - self.needed(len(text.words))
        cutoff = (
            np.sort(self._greatest_per_word(text, ranks))[slack]
            if slack < len(text.words)
            else len(shared)
        )
        return np.unique(text.shingles[shared[:cutoff]])

    def _greatest_per_word(
        self, text: ShingledText, shingle_values: np.ndarray
    ) -> np.ndarray:
        """Return, for each word, the maximum value over the shingles that contain it."""
        maxima = np.zeros(
            len(shingle_values) + self.shingle_words - 1, shingle_values.dtype
        )
        for shift in range(self.shingle_words):
            window = maxima[shift : shift + len(shingle_values)]
            np.maximum(window, shingle_values, out=window)
        return maxima[: len(text.words)]


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of each row's ``k`` smallest values, overwriting those values in place."""
    rows = np.arange(len(ranks))
    indices = np.empty((k, len(ranks)), np.int64)
    for min_indices in indices:
        ranks[rows, ranks.argmin(axis=1, out=min_indices)] = _SELECTED_SENTINEL
    return np.sort(indices.T)


def _fast_isin(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Like ``np.isin``, but several times faster on the shingles of one text. ``others`` must not be empty."""
    sorted_others = np.sort(others)
    return (
        sorted_others.take(np.searchsorted(sorted_others, values), mode="clip")
        == values
    )


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each repeat of a shingle with its occurrence index, so that repeats within a text count separately."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    order = np.argsort(shingles, kind="stable")
    occurrence_idx = np.empty(len(shingles), np.int64)
    occurrence_idx[order] = ragged_indices(np.diff(run_offsets(shingles[order])))[1]
    return np.where(occurrence_idx > 0, splitmix64(shingles, occurrence_idx), shingles)


def _has_common_subsequence(left: np.ndarray, right: np.ndarray, needed: int) -> bool:
    """Return whether there is a common subsequence of at least ``needed`` items.

    The common prefix and suffix always match, and a narrow band confirms most of the remaining cases.
    """
    for _ in range(2):
        min_len = min(len(left), len(right))
        prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
        left, right, needed = (
            left[prefix_len:][::-1],
            right[prefix_len:][::-1],
            needed - prefix_len,
        )
    slack = min(len(left), len(right)) - needed
    bands = sorted({min(slack, _NARROW_BAND_WIDTH), slack})
    return needed <= 0 or any(
        banded_lcs_length(left, right, band) >= needed for band in bands
    )


def banded_lcs_length(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return a lower bound on the LCS length, exact if the LCS skips at most ``band`` items of the shorter input.

    Each alignment table row is a bit vector whose zeros mark where the score increases (Crochemore et al., 2001).
    Rows are processed in stripes, each restricted to the columns near the diagonal.
    """
    rows, columns = sorted((left, right), key=len)
    prefix_matches = window_start = width = row_bits = 0
    for row_start in range(0, len(rows), _STRIPE):
        stripe = rows[row_start : row_start + _STRIPE]
        shift = max(row_start - band, 0) - window_start
        prefix_matches += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        window_start += shift
        window = columns[
            window_start : row_start + len(stripe) + len(columns) - len(rows) + band
        ]
        window_mask = (1 << len(window)) - 1
        row_bits = row_bits >> shift | window_mask >> (width - shift) << (width - shift)
        width = len(window)
        match_masks: dict[int, int] = defaultdict(int)
        match_columns = np.flatnonzero(np.isin(window, stripe))
        for column, item in zip(
            match_columns.tolist(), window[match_columns].tolist(), strict=True
        ):
            match_masks[item] |= 1 << column
        for item in stripe.tolist():
            match_bits = row_bits & match_masks[item]
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & window_mask
    return prefix_matches + width - row_bits.bit_count()


def cluster_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum id) and ``class_size`` (rows in the cluster).

    Case and whitespace type are ignored. A text shorter than a shingle only matches texts with the same words, so
    null, empty and blank texts form one cluster. Texts are sketched and aligned without truncation. Null ids sort
    last, and duplicate rows are counted separately.
    """
    return _assign_clusters(docs, doc_id, text, method).select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per cluster found by ``cluster_near_duplicates``."""
    join_key = F.struct("doc_id", "digest").alias("identity")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    clustered = _assign_clusters(docs, doc_id, text, method).filter("class_size > 1")
    duplicates = materialize(
        clustered.groupBy(join_key, is_first.alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    rows = pack_row(docs, doc_id=F.col(doc_id), digest=_digest(text)).select(
        "row", join_key
    )
    deduped = rows.join(broadcast_if_small(duplicates), "identity", "left_anti")
    if not duplicates.filter("stays").isEmpty():
        tied_rows = rows.join(
            broadcast_if_small(duplicates.filter("stays")), "identity", "left_semi"
        )
        deduped = deduped.unionByName(
            get_top_n_per_group(
                tied_rows, ["identity"], [F.to_json("row")], 1, "place"
            ).drop("place")
        )
    return unpack_row(deduped)


def _digest(text: str) -> Column:
    return F.unhex(F.sha1(utf8_bytes(text)))


def _assign_clusters(
    docs: DataFrame, doc_id: str, text: str, method: OrderMinHash
) -> DataFrame:
    """Return each row's ``doc_id`` and ``digest``, those of its cluster's ``first`` row, and ``class_size``."""
    texts = docs.select(doc_id, F.make_valid_utf8(text), _digest(text)).toDF(
        "doc_id", "text", "digest"
    )
    sketch = chunked_udf(method.sketch, "buckets array<long>, length long")("text")
    # The generated ids are arbitrary but stable once materialized, and the clusters do not depend on them.
    numbered = texts.select(
        "doc_id",
        "digest",
        sketch.alias("sketch"),
        F.monotonically_increasing_id().alias("number"),
    )
    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        with materialized(numbered) as sketched:
            rows = materialize_temp(
                _with_group_aggregates(sketched, "digest", node=("number", F.min))
            )
        nodes = rows.filter("number = node").select(
            "node", "doc_id", "digest", "sketch.*"
        )
        node_keys = nodes.select("node", "doc_id", "digest")

        weight = F.greatest("length", F.lit(_MIN_MEMBER_WORDS)).alias("weight")
        members = materialize_temp(
            _filter_colliding_buckets(
                nodes.select("node", weight, F.explode("buckets").alias("bucket"))
            )
        )
        words = materialize_temp(
            _hash_node_words(
                texts,
                materialize_temp(
                    node_keys.join(members.select("node").distinct(), "node")
                ),
            )
        )

        pivot_components = _label_components(
            _verify_pivot_edges(members, words, method)
        )
        non_pivots = join_dimension(
            members.filter("node <> pivot"), pivot_components, ["node"], ["component"]
        )
        non_pivots = materialize_temp(
            non_pivots.selectExpr(
                "bucket", "node", "coalesce(component, node) AS component", "weight"
            )
        )
        layouts = materialize_temp(_plan_bucket_layouts(non_pivots, method))
        if not (
            hot_buckets := layouts.filter(F.col("open") > _HOT_BUCKET_BLOCKS)
        ).isEmpty():
            non_pivots = materialize_temp(
                _split_hot_buckets(non_pivots, hot_buckets, words, method)
            )
            layouts = _plan_bucket_layouts(non_pivots, method)
        for components in (
            pivot_components,
            _label_components(_tile_links(non_pivots, layouts, words, method)),
        ):
            rows = join_dimension(rows, components, ["node"], ["component"])
            rows = rows.select(
                "doc_id",
                "digest",
                "number",
                F.coalesce("component", "node").alias("node"),
            )
        rows = materialize(rows)
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_last"), "doc_id", "digest")
    ranked = rows.withColumns({"rank": sort_key, "one": F.lit(1)})
    return _with_group_aggregates(
        ranked, "node", first=("rank", F.min), class_size=("one", F.sum)
    )


def _with_group_aggregates(rows: DataFrame, key: str, **aggregates: tuple) -> DataFrame:
    """Add per-key aggregates, salting to handle skew. Each is a column paired with ``min``, ``max`` or ``sum``."""
    salted = rows.withColumn("lane", lane(rows, "number"))
    partial_aggs = [
        agg_fn(column).alias(name) for name, (column, agg_fn) in aggregates.items()
    ]
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (_, agg_fn) in aggregates.items()
    }
    return salted.join(
        salted.groupBy(key, "lane").agg(*partial_aggs).withColumns(final_aggs),
        [key, "lane"],
    ).drop("lane")


def _filter_colliding_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets with multiple nodes, adding each bucket's minimum node as ``pivot``."""
    pivots = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("nodes")
    )
    return entries.join(
        allow_skew_split(pivots.filter("nodes > 1").drop("nodes")), "bucket"
    )


def _hash_node_words(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute 32-bit word hashes for the given nodes. Later stages use these instead of the texts."""

    def hash_words_32(batch: pa.Array) -> pa.Array:
        words, offsets = word_hashes(batch)
        return to_list_array(offsets, words.astype(np.int32))

    join_key = F.struct("doc_id", "digest").alias("identity")
    node_texts = texts.select(join_key, "text").join(
        broadcast_if_small(nodes.select(join_key, "node")), "identity"
    )
    hashed = node_texts.select(
        "node", chunked_udf(hash_words_32, "array<int>")("text").alias("words")
    )
    return hashed.dropDuplicates(["node"])


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its connected ``component``.

    Each task first contracts a bounded number of edges into star graphs. Components that span tasks are then merged
    by the distributed algorithm.
    """
    with materialized(edges) as materialized_edges:
        num_tasks = max(ceil(materialized_edges.count() / _LINKS_PER_TASK), 1)
        stars = materialized_edges.repartition(num_tasks).mapInArrow(
            _contract_edges, "a long, b long"
        )
        return materialize(
            connected_components(stars, [])
            if num_tasks > 1
            else stars.toDF("node", "component")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node of its partition-local component, using hooking and pointer jumping."""
    edges = np.concatenate(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)],
        axis=1,
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while np.not_equal(*root[endpoints]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes[root]], ["a", "b"])


def _shingle_texts(
    texts: pa.Array | pa.ChunkedArray, method: OrderMinHash
) -> list[ShingledText]:
    words = pc.list_flatten(texts).to_numpy()
    word_offsets = offsets_of(pc.list_value_length(texts).to_numpy())
    shingles, offsets = shingle_hashes(
        splitmix64(words), word_offsets, method.shingle_words
    )
    return list(
        map(
            ShingledText,
            np.split(words, word_offsets[1:-1]),
            np.split(shingles, offsets[1:-1]),
        )
    )


def _iter_shingled_texts(
    texts: pa.Array, method: OrderMinHash
) -> Iterator[ShingledText]:
    """Yield the texts of a batch, shingling one block at a time."""
    for start, end in slice_by_weight(
        pc.list_value_length(texts).to_numpy(), method.block_words
    ):
        yield from _shingle_texts(texts[start:end], method)


def _verify_pivot_edges(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                method.similar,
                _iter_shingled_texts(left, method),
                _iter_shingled_texts(right, method),
            ),
            pa.bool_(),
        )

    pairs = (
        members.filter("node <> pivot").selectExpr("node AS a", "pivot AS b").distinct()
    )
    text_pairs = pairs.join(words.toDF("a", "left"), "a").join(
        words.toDF("b", "right"), "b"
    )
    verified = text_pairs.select(
        "a",
        "b",
        F.arrow_udf(verify, "boolean")
        .asNondeterministic()("left", "right")
        .alias("ok"),
    )
    return verified.filter("ok").select("a", "b")


def _plan_bucket_layouts(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute block counts for each bucket with multiple components.

    ``settled`` is the number of blocks for the ``largest`` component, and ``open`` is the number for all the others.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(F.struct("weight", "component"))
    buckets = component_weights.groupBy("bucket").agg(
        largest.alias("top"), F.sum("weight").alias("all")
    )
    return buckets.filter("top.weight < all").select(
        "bucket",
        F.col("top.component").alias("largest"),
        F.ceil((F.col("all") - F.col("top.weight")) / method.block_words).alias("open"),
        F.ceil(F.col("top.weight") / method.block_words).alias("settled"),
    )


def _split_hot_buckets(
    members: DataFrame, hot_buckets: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Split hot buckets by prefix group (``family``). Members without a group match no others and are dropped."""
    hot_members, other_members = (
        members.join(hot_buckets, "bucket", how) for how in ("left_semi", "left_anti")
    )
    grouped = hot_members.join(
        _group_by_shared_prefix(words.join(hot_members, "node", "left_semi"), method),
        "node",
    )
    return other_members.unionByName(
        grouped.withColumn("bucket", F.xxhash64("bucket", "family")).drop("family")
    )


def _group_by_shared_prefix(words: DataFrame, method: OrderMinHash) -> DataFrame:
    """Assign a group (``family``) to each node whose prefix overlaps another's. Similar texts always share a group."""

    def pack_hashes(hashes: list[np.ndarray]) -> pa.Array:
        return to_list_array(
            offsets_of(list(map(len, hashes))), np.concatenate(hashes).view(np.int64)
        )

    def compute_shingles(batch: pa.Array) -> pa.Array:
        return pack_hashes([text.shingles for text in _shingle_texts(batch, method)])

    def compute_prefixes(batch: pa.Array, shared: pa.Array) -> pa.Array:
        return pack_hashes(
            list(
                map(
                    method.prefix,
                    _iter_shingled_texts(batch, method),
                    shared.to_numpy(zero_copy_only=False),
                )
            )
        )

    entries = words.select(
        "node",
        F.posexplode(chunked_udf(compute_shingles, "array<long>")("words")).alias(
            "place", "shingle"
        ),
    )
    shared_entries = entries.join(
        allow_skew_split(entries.groupBy("shingle").count().filter("count > 1")),
        "shingle",
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle", "place")))[
        "place"
    ].alias("shared")
    ranked = shared_entries.groupBy("node").agg(rarest_first).join(words, "node")
    prefixes = ranked.select(
        "node",
        F.explode(
            F.arrow_udf(compute_prefixes, "array<long>")("words", "shared")
        ).alias("shingle"),
    )
    with materialized(prefixes) as prefix_index:
        min_nodes = prefix_index.groupBy("shingle").agg(F.min("node").alias("b"))
        edges = (
            prefix_index.join(allow_skew_split(min_nodes), "shingle")
            .selectExpr("node AS a", "b")
            .filter("a <> b")
            .distinct()
        )
        return _label_components(edges).withColumnRenamed("component", "family")


def _tile_links(
    members: DataFrame, layouts: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find edges between the components in each bucket, after its members have been aligned with the pivot.

    Members of the largest component need no comparison with each other, so they get separate blocks that are paired
    only with the remaining blocks. The tile count is quadratic only in the dissimilar members of a prefix group.
    """
    blocks = members.join(allow_skew_split(layouts), "bucket").selectExpr(
        *("bucket", "node", "component"),
        "IF(component = largest, open + pmod(xxhash64(node), settled), pmod(xxhash64(node), open)) AS block",
        "explode(sequence(0, IF(component = largest, open, open + settled) - 1)) AS partner",
    )
    tiles = blocks.filter("block <> partner").selectExpr(
        "node",
        "component",
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
    )
    tile_words = repartition_for_fanout(
        tiles.join(words, "node").drop("node"), ["tile"]
    )
    return tile_words.groupBy("tile").applyInArrow(
        lambda tile: _tile_spanning_forest(tile, method), "a long, b long"
    )


def _tile_spanning_forest(tile: pa.Table, method: OrderMinHash) -> pa.Table:
    """Return a spanning forest of the tile's edges, aligning only pairs that could have enough anchored words."""
    texts = _shingle_texts(tile["words"], method)
    components = tile["component"].to_numpy().copy()
    min_matches = np.array([method.needed(len(text.words)) for text in texts])
    can_match = _anchored_word_upper_bounds(texts, method.shingle_words) >= np.maximum(
        min_matches[:, None], min_matches
    )
    is_candidate = np.triu(can_match & can_match.T) & (
        components[:, None] != components
    )
    edges = []
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (components != components[i])):
            if components[i] != components[j] and method.similar(texts[i], texts[j]):
                edges.append((components[i], components[j]))
                components[components == components[j]] = components[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _anchored_word_upper_bounds(texts: list[ShingledText], width: int) -> np.ndarray:
    """Return, for each pair of distinct texts, an upper bound on the words of the first anchored by the second.

    A run of ``n`` shared shingles covers ``n + width - 1`` words, and two adjacent shingles that are shared as a
    bigram belong to the same run.
    """
    bigrams = [splitmix64(text.shingles[:-1]) + text.shingles[1:] for text in texts]
    return width * _pairwise_overlap_counts([text.shingles for text in texts]) - (
        width - 1
    ) * _pairwise_overlap_counts(bigrams)


def _pairwise_overlap_counts(sequences: list[np.ndarray]) -> np.ndarray:
    """Count, for each pair of distinct sequences, the positions in the first whose item also occurs in the second."""
    items = np.concatenate(sequences)
    order = np.argsort(items)
    freqs = np.diff(run_offsets(items[order]))
    seq_idx = ragged_indices([len(sequence) for sequence in sequences])[0][
        order[np.repeat(freqs > 1, freqs)]
    ]
    col_idx = ragged_indices(freqs[freqs > 1])[0]
    overlaps = np.zeros((len(sequences), len(sequences)))
    for start, end in pairwise(run_offsets(col_idx // _COLUMN_BATCH_SIZE)):
        num_cols = col_idx[end - 1] - col_idx[start] + 1
        flat_idx = seq_idx[start:end] * num_cols + col_idx[start:end] - col_idx[start]
        counts = (
            np.bincount(flat_idx, minlength=len(sequences) * num_cols)
            .reshape(-1, num_cols)
            .astype(np.float64)
        )
        overlaps += counts @ np.minimum(counts, 1).T
    return overlaps
