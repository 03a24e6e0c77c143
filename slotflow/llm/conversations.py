"""Repair the structure of chat logs with minimum-cost edits. See ``turn_edits`` for the algorithm.

The unit of work is a segment: a size-bounded run of consecutive turns, nearly always a whole conversation. Texts are
shuffled once and stay in the JVM; Python receives one character per turn. A conversation too large for one segment is
sorted across partitions and split. Each segment is summarised by its state transition costs, which determine the states
of the optimal edit script at the segment boundaries. Each segment is then repaired independently. Results do not
depend on the split points.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from slotflow.llm.turn_edits import (
    FINISHED,
    START,
    UNUSABLE_KIND,
    min_cost_state_path,
    min_cost_edit_script,
    segment_transitions,
    apply_edit_script,
)
from slotflow.operators.joins import anti_join, semi_join
from slotflow.sources.folders import materialize, materialized

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

_TURN_SIZE_SQL = "bigint(octet_length(role)) + octet_length(text) + 128"
_DEFECT_SQL = r"""
    CASE WHEN NOT text RLIKE '[^ \\t-\\r]' THEN 'blank' WHEN is_repeat THEN 'duplicate'
    WHEN NOT text RLIKE '[.!?][ \\t-\\r]*+\\z' THEN 'truncated' END"""
_ROLE_KIND_SQL = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_TURN_KIND_SQL = f"IF(fault IS NULL, {_ROLE_KIND_SQL}, IF(fault = 'truncated', upper({_ROLE_KIND_SQL}), '{UNUSABLE_KIND}'))"

_EDIT_SCRIPT_SCHEMA = "cost long, audit string, results array<struct<edit: string, place: int, role: string>>"
_EDIT_RESULT_TYPE = pa.struct(
    {"edit": pa.string(), "place": pa.int32(), "role": pa.string()}
)


def repair_conversations(
    turns_df: DataFrame,
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_bytes: int = 1 << 22,
) -> DataFrame:
    """Edit each conversation to be either empty or an optional system turn followed by user/assistant pairs.

    Roles are identified by their first letter. A turn's defect is the first that applies: blank; duplicate, if the
    same role and text appeared earlier; truncated, if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate
    turns must be deleted. Any deletion costs 3, changing a role or inserting an empty turn costs 2, and keeping a
    truncated turn costs 1.

    Turns are ordered by number, nulls first, then by role and text. A null role or text becomes a single space, null
    ids form one conversation, repeated rows count as duplicates, and other columns are ignored. Texts are kept whole
    regardless of length.

    Returns one row per ``conv_id`` and ``segment``, with ascending segment numbers, and no rows for empty input. A
    conversation of up to about ``segment_bytes`` is a single segment flagged ``is_whole``. Each row has the
    ``repaired`` turns, the ``audit`` of edits and the ``COUNT_COLUMNS``, which are additive within a conversation:
    skipped turn numbers (null on 64-bit overflow), each defect type, illegal role transitions and the edit cost.
    """
    filled_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit(" "))
        for name in (role_col, text_col)
    )
    df = turns_df.select(conv_id_col, F.col(turn_col).cast("long"), *filled_cols).toDF(
        "conv_id", "turn", "role", "text"
    )
    sizes_df = df.groupBy("conv_id").agg(F.expr(f"sum({_TURN_SIZE_SQL}) AS weight"))
    large_ids = materialize(sizes_df.where(F.col("weight") > segment_bytes))
    segments = _build_unsplit_segments(anti_join(df, large_ids, ["conv_id"]))
    if not large_ids.isEmpty():
        segments = segments.unionByName(
            _split_large_conversations(
                semi_join(df, large_ids, ["conv_id"]), segment_bytes
            )
        )

    scripts_df = segments.withColumns(
        {
            "script": F.arrow_udf(_compute_edit_scripts, _EDIT_SCRIPT_SCHEMA)(
                "kinds", "entry", "goal"
            ),
            "numbers": F.expr(
                "array_distinct(array_compact(array_append(turns.turn, turn_before)))"
            ),
            "roles": F.expr(
                "transform(array_prepend(turns.role, role_before), role -> left(role, 1))"
            ),
        }
    )
    return scripts_df.selectExpr(
        *("conv_id", "segment", "is_whole"),
        "IF(size(numbers) = 0, 0, try_subtract(array_max(numbers), array_min(numbers)) - (size(numbers) - 1)) AS gaps",
        *(
            f"bigint(size(filter(turns, turn -> turn.fault = '{defect}'))) AS {defect}"
            for defect in DEFECT_TYPES
        ),
        "bigint(size(filter(roles, (role, at) -> role || get(roles, at + 1) NOT IN ('su', 'ua', 'au')))) AS illegal",
        *("script.cost", "script.audit"),
        """transform(script.results, result -> struct(
            coalesce(result.role, get(turns, result.place).role) AS role,
            coalesce(get(turns, result.place).text, '') AS text,
            result.edit AS edit, get(turns, result.place).turn AS turn)) AS repaired""",
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` to one row per turn, to be sorted by ``segment`` and ``place``.

    Each row has the ``role``, ``text``, applied ``edit`` and original ``turn`` number, which is null for insertions.
    """
    turns_df = segments.select(
        "conv_id", "segment", F.posexplode("repaired").alias("place", "repaired")
    )
    return turns_df.select("conv_id", "segment", "place", "repaired.*")


def summarise_repairs(segments: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS``, ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    Partial digests cannot be combined, so the segments of a split conversation stream sequentially through one task.
    """
    lines = F.array_join(
        F.transform("repaired", lambda turn: F.concat_ws(":", turn.role, turn.text)),
        "\n",
    )
    lines_df = segments.select(
        "conv_id",
        "segment",
        "is_whole",
        *COUNT_COLUMNS,
        "audit",
        lines.cast("binary").alias("lines"),
    )
    unsplit_df = lines_df.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    split_df = (
        lines_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    schema = unsplit_df.schema.toNullable()
    return unsplit_df.union(
        split_df.mapInArrow(partial(_merge_segments, to_arrow_schema(schema)), schema)
    )


def _build_unsplit_segments(df: DataFrame) -> DataFrame:
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy(
        F.asc_nulls_first("turn")
    )
    flagged_df = df.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(duplicate_window) > 1
    )
    return _collect_segment_turns(flagged_df, "conv_id").selectExpr(
        *(
            "*",
            "0L AS segment",
            "true AS is_whole",
            f"{START} AS entry",
            f"{FINISHED} AS goal",
        ),
        *("bigint(NULL) AS turn_before", "string(NULL) AS role_before"),
    )


def _split_large_conversations(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Split large conversations into segments, each with its entry and goal states and its preceding turn."""
    # Including the source partition in the sort key lets even identical rows spread across tasks.
    sorted_df = df.withColumn("origin", F.spark_partition_id()).sort(
        "conv_id", "turn", "role", "text", "origin"
    )
    position_cols = {
        "task": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    with materialized(sorted_df.withColumns(position_cols)) as numbered_df:
        first_seen_df = numbered_df.groupBy("conv_id", "role", F.sha2("text", 256)).agg(
            F.min("number").alias("number")
        )
        flagged_df = numbered_df.join(
            first_seen_df.selectExpr("number", "false AS is_repeat"), "number", "left"
        ).fillna(True)
        running_bytes = F.expr(f"sum({_TURN_SIZE_SQL})").over(
            Window.partitionBy("conv_id", "task").orderBy("number")
        )
        segment_id = F.shiftleft(F.col("task").cast("long"), 40) + F.floor(
            running_bytes / segment_bytes
        )
        segments = materialize(
            _collect_segment_turns(
                flagged_df.withColumn("segment", segment_id),
                "conv_id",
                "task",
                "segment",
            )
        )

    boundaries_df = materialize(
        _resolve_segment_boundaries(segments)
    ).withColumnsRenamed({"conv_id": "its_id", "segment": "its_segment"})
    joined_df = segments.join(
        boundaries_df, F.expr("conv_id <=> its_id AND segment = its_segment")
    )
    return joined_df.drop("task", "its_id", "its_segment").withColumn(
        "is_whole", F.lit(False)
    )


def _resolve_segment_boundaries(segments: DataFrame) -> DataFrame:
    """Compute each segment's boundary states and preceding turn, shuffling only a small summary per segment."""

    @F.arrow_udf("array<array<long>>")
    def compute_transitions(kinds: pa.Array) -> pa.Array:
        return pa.array(
            [segment_transitions(kind_seq.as_py()) for kind_seq in kinds],
            pa.list_(pa.list_(pa.int64())),
        )

    def assign_states(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("segment")
        states = pa.array(
            min_cost_state_path(summaries["brief"].to_pylist()), pa.int32()
        )
        return (
            summaries.drop_columns("brief")
            .append_column("entry", states[:-1])
            .append_column("goal", states[1:])
        )

    last_turn_cols = (
        F.element_at(f"turns.{name}", -1).alias(name) for name in ("turn", "role")
    )
    summaries = segments.select(
        "conv_id",
        "segment",
        *last_turn_cols,
        compute_transitions("kinds").alias("brief"),
    )
    schema = f"{summaries.drop('brief').schema.toDDL()}, entry int, goal int"
    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    prev_turn_cols = (
        F.lag(name).over(segment_window).alias(f"{name}_before")
        for name in ("turn", "role")
    )
    states_df = summaries.groupBy("conv_id").applyInArrow(assign_states, schema)
    return states_df.select("conv_id", "segment", "entry", "goal", *prev_turn_cols)


def _collect_segment_turns(flagged_df: DataFrame, *group_cols: str) -> DataFrame:
    """Classify turns and collect each segment's sorted ``turns`` array and ``kinds`` string."""
    classified_df = flagged_df.withColumn("fault", F.expr(_DEFECT_SQL)).withColumn(
        "kind", F.expr(_TURN_KIND_SQL)
    )
    turn_struct = F.struct("turn", "role", "text", "is_repeat", "fault", "kind")
    segments = classified_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    return segments.withColumn("kinds", F.array_join("turns.kind", ""))


def _compute_edit_scripts(
    kinds: pa.Array, entries: pa.Array, goals: pa.Array
) -> pa.Array:
    """Return each segment's minimum-cost edit script, computed once per distinct (kinds, entry, goal) in the batch."""
    key_to_idx: dict[tuple, int] = {}
    keys = zip(kinds.to_pylist(), entries.to_pylist(), goals.to_pylist(), strict=True)
    script_idx = pa.array(
        [key_to_idx.setdefault(key, len(key_to_idx)) for key in keys], pa.int64()
    )
    scripts = []
    for kind_seq, entry, goal in key_to_idx:
        cost, audit, _ = min_cost_edit_script(kind_seq, entry, goal)
        scripts.append((cost, audit, list(apply_edit_script(kind_seq, entry, audit))))
    script_type = pa.struct(
        {
            "cost": pa.int64(),
            "audit": pa.string(),
            "results": pa.list_(_EDIT_RESULT_TYPE),
        }
    )
    return pa.array(scripts, script_type).take(script_idx)


def _merge_segments(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for segment in segments:
            totals = {
                name: total + segment[name]
                for name, total in totals.items()
                if segment[name] is not None
            }
            audits.append(segment["audit"])
            if segment["lines"]:
                digest.update(separator + segment["lines"])
                separator = b"\n"
        summary = {name: total for name, total in totals.items() if total < 2**63}
        summary |= {
            "conv_id": conv_id,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([summary], schema)
