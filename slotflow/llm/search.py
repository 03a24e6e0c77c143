"""Exact top-k search by integer inner product, using score-at-a-time traversal of an impact-ordered index.

Candidates are partitioned into shards. Each task indexes one shard once and streams the queries through it, so nothing
that grows with the data is broadcast or held in memory. A shard's postings are grouped into segments by dimension and
quantised impact (Anh and Moffat, 2006), which are added to the accumulators in descending impact order. Traversal
terminates early once all but a few candidates provably cannot reach the top k, and those few are rescored exactly.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.llm.arrays import ragged_indices, run_offsets
from slotflow.operators.ordering import get_top_n_per_group

_IMPACT_LEVELS = 24
_QUERY_BATCH_SIZE = 128
_RESCORE_CANDIDATES_PER_RESULT = 24
_RESCORE_BATCH_SIZE = 1 << 20
_MIN_WIDTH = 32
# Scores that overflow 64 bits are clamped to these limits, preserving their order relative to in-range scores.
_SCORE_LIMITS = (-(2**63) + 1, 2**63 - 1)


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``. Return null for a null vector or any null or non-finite component."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vec_id: str,
    vector: str,
    block_values: int = 1 << 19,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer id and an integer array under the given column names; other columns are ignored. Ties
    go to the smaller id, and a query never matches its own id. Rows with a null id, vector or component are dropped,
    and shorter vectors are zero-padded. Duplicate candidates are ranked separately. Queries are deduplicated on id and
    vector; those that share only an id each get their own ranking. An error is raised if a returned score overflows
    64 bits. Each shard holds about ``block_values`` components.
    """
    valid_candidates = _filter_valid_vectors(candidates, vec_id, vector)
    count, width = valid_candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_shards = max(math.ceil(count * max(width or 0, _MIN_WIDTH) / block_values), 1)
    row_hash = F.xxhash64("id", "vector")
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    sharded = valid_candidates.withColumns(
        {
            "is_query": F.lit(False),
            "shard": F.pmod(row_hash, F.lit(num_shards)).cast("int"),
        }
    ).union(
        _filter_valid_vectors(queries, vec_id, vector)
        .distinct()
        .withColumns({"is_query": F.lit(True), "shard": all_shards})
    )
    partitioned = (
        sharded.repartitionById(num_shards, "shard")
        .sortWithinPartitions("is_query")
        .withColumn("variant", row_hash)
    )
    shard_hits = partitioned.mapInArrow(
        partial(_search_shard, k),
        "query_id long, variant long, vec_id long, score long",
    )
    ranked = get_top_n_per_group(
        shard_hits,
        ["query_id", "variant"],
        [F.desc("score"), F.asc("vec_id")],
        k,
        "rank",
    )
    overflow_error = F.raise_error(
        F.concat(F.lit("a score does not fit 64 bits for query "), "query_id")
    )
    score = F.when(F.col("score").isin(*_SCORE_LIMITS), overflow_error).otherwise(
        F.col("score")
    )
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return vectors.filter(F.col("id").isNotNull() & ~F.exists("vector", F.isnull))


def _search_shard(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the shard's candidates, which must precede the queries, then run the queries in batches."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if batch["is_query"].true_count:
            break
    if not (num_candidates := sum(batch["is_query"].false_count for batch in buffered)):
        return
    rows = pa.concat_batches(buffered)
    width = max(
        pc.max(pc.list_value_length(rows["vector"][:num_candidates])).as_py(), 1
    )
    index = ImpactIndex(
        rows["id"][:num_candidates].to_numpy(),
        _to_padded_matrix(rows["vector"][:num_candidates], width),
    )
    for batch in chain([rows[num_candidates:]], batches):
        for queries in (
            batch[start : start + _QUERY_BATCH_SIZE]
            for start in range(0, len(batch), _QUERY_BATCH_SIZE)
        ):
            query_idx, hit_ids, scores = index.search(
                queries["id"].to_numpy(), _to_padded_matrix(queries["vector"], width), k
            )
            columns = [
                queries["id"].take(query_idx),
                queries["variant"].take(query_idx),
                hit_ids,
                scores,
            ]
            yield pa.record_batch(columns, ["query_id", "variant", "vec_id", "score"])


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate the vectors to ``width``. Components beyond the longest candidate do not affect scores."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width)), np.int64)
    matrix[ragged_indices(lengths)] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :width]


class ImpactIndex:
    """An inverted index of one shard, with postings in tiers of descending impact.

    Each tier holds a list of ``(dimension, signed impact, rows)`` segments and the residual norm of every row after
    this tier and all earlier ones have been processed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.tiers: list[tuple[list[tuple[int, float, np.ndarray]], np.ndarray]] = []
        residuals = vectors.astype(np.float64)
        self._longest = np.linalg.norm(residuals, axis=1).max()
        step = max(np.abs(residuals).max() / _IMPACT_LEVELS, 1)
        levels = np.rint(residuals.T / step).astype(np.int8)
        for level in range(max(np.abs(levels).max(), 1), 0, -1):
            segments = []
            for signed_level in (level, -level):
                dimensions, rows = np.nonzero(levels == signed_level)
                residuals[rows, dimensions] -= signed_level * step
                segments += [
                    (dimensions[a], signed_level * step, rows[a:b])
                    for a, b in pairwise(run_offsets(dimensions))
                ]
            self.tiers.append((segments, np.linalg.norm(residuals, axis=1)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` hits per query as arrays of query indices, candidate ids and scores."""
        row_idx, query_idx = np.nonzero(self.possible_members(query_ids, queries, k)[0])
        scores = self._score(queries, row_idx, query_idx)
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        top_k = order[ragged_indices(np.diff(run_offsets(query_idx[order])))[1] < k]
        return query_idx[top_k], self.ids[row_idx[top_k]], scores[top_k]

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a rows-by-queries mask guaranteed to include each query's top ``k``, and the number of tiers read.

        By the Cauchy-Schwarz inequality, a row's residual adds at most its norm times the query's norm. A row is
        pruned when this upper bound on its score is below the exact scores of ``k`` other rows.
        """
        weights = np.ascontiguousarray(queries.T, np.float64)
        query_norms = np.linalg.norm(weights, axis=0)
        is_eligible = self.ids[:, None] != query_ids
        if len(self.ids) <= k:
            return is_eligible, 0
        accumulators = np.where(is_eligible, 0.0, -np.inf)
        query_idx = np.arange(len(query_ids))
        tolerance = self._longest * 1e-9
        for tiers_read, (segments, residual_norms) in enumerate(self.tiers, 1):
            for dimension, impact, rows in segments:
                accumulators[rows] += impact * weights[dimension]
            if (
                tiers_read < len(self.tiers)
                and np.median(residual_norms) > self._longest / 2
            ):
                continue
            top_rows = np.argpartition(accumulators, -k, axis=0)[-k:]
            exact_scores = self._score(
                queries, top_rows.ravel(), np.tile(query_idx, k)
            ).reshape(k, -1)
            threshold = np.where(
                is_eligible[top_rows, query_idx] & (exact_scores > _SCORE_LIMITS[0]),
                exact_scores,
                -np.inf,
            ).min(axis=0)
            is_candidate = is_eligible & (
                accumulators + np.outer(residual_norms + tolerance, query_norms)
                >= threshold
            )
            if np.count_nonzero(
                is_candidate
            ) <= _RESCORE_CANDIDATES_PER_RESULT * k * len(query_ids):
                break
        return is_candidate, tiers_read

    def _score(
        self, queries: np.ndarray, row_idx: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products, using Python integers if the norms are large enough to overflow 64 bits."""
        dtype = (
            np.int64
            if np.linalg.norm(queries, axis=1).max() * self._longest < 2**62
            else object
        )
        batches = np.array_split(
            np.arange(len(row_idx)),
            len(row_idx) * queries.shape[1] // _RESCORE_BATCH_SIZE + 1,
        )
        scores = [
            np.vecdot(
                self.vectors[row_idx[batch]].astype(dtype, copy=False),
                queries[query_idx[batch]],
            )
            for batch in batches
        ]
        return np.concatenate(scores).clip(*_SCORE_LIMITS).astype(np.int64)
