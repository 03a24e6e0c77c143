"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document draws an
exponential key scaled by its quality, and documents are selected in key order until their total size covers it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.llm.frames import unpack_row, get_shuffle_partitions, pack_row
from slotflow.sources.folders import materialize

_LEAST_QUALITY, _MOST_QUALITY = 1e-12, 1e12


def count_words(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def heuristic_quality_weight(text: Column | str) -> Column:
    """Return a sampling weight for texts with no quality score: 1, halved for every 2% of markup and filler symbols."""
    symbol_count = F.regexp_count(text, F.lit(r"[#$%&*<>\\^_{|}~]"))
    return F.pow(0.5, F.try_divide(symbol_count, F.octet_length(text) * 0.02))


def source_weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> Column:
    """Look up source weights by name for ``mix_sources``. Unlisted and null sources get ``default``."""
    entries = (
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    )
    return F.coalesce(
        F.try_element_at(F.create_map(*entries), F.col("source")), F.lit(default)
    )


def cyclic_source_weights(pattern: Sequence[float]) -> Column:
    """Assign weights for ``mix_sources`` by cycling ``pattern`` over the sources in code point order, nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*(F.lit(float(weight)) for weight in pattern))[
        source_idx % len(pattern)
    ]


def mix_sources(
    docs: DataFrame,
    source_weight: Column,
    size: Column,
    quality: Column,
    identity: Sequence[Column | str],
    source: str = "source",
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled, and its source's ``source_size`` and ``target``.

    The sources split ``budget`` times the total size in proportion to ``source_weight``, an expression over one row
    per source with the columns ``source`` and ``source_size``. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed. The sampled size is within half a document of the target.

    Sampling hashes ``identity`` and ``seed``, so it is deterministic; duplicate rows sort together and count
    separately. Null is treated as its own source. A null size is treated as 0, and documents with zero size or from a
    zero-weight source are never sampled. A null quality defaults to 1, and a non-positive quality sorts last. The new
    columns overwrite any with the same names. Documents are never split, regardless of length.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 12) + 0.5
    ) / float(2**52)
    weight = F.coalesce(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1.0))
    sampling_key = -F.log(uniform) / F.least(
        F.greatest(weight, F.lit(_LEAST_QUALITY)), F.lit(_MOST_QUALITY)
    )
    keyed_df = pack_row(
        docs,
        source=F.col(source),
        size=F.greatest(size, F.lit(0)).cast("long"),
        key=sampling_key,
    )
    # The log of an exponential key has a density below 0.37 regardless of its weight. Equal-width bands in log space
    # therefore split even the largest source into ranges smaller than a shuffle partition, without a sampling pass.
    banded_df = keyed_df.withColumn(
        "band", F.floor(F.log("key") * get_shuffle_partitions(docs))
    )
    band_sizes = materialize(
        banded_df.groupBy("source", "band").agg(F.sum("size").alias("band_size"))
    )
    source_sizes = band_sizes.groupBy("source").agg(
        F.sum("band_size").alias("source_size")
    )
    targets = _allocate_budget(
        source_sizes.withColumn("weight", source_weight), budget, max_epochs
    )

    band_offset = F.sum("band_size").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("band_size")
    sampling_plan = _join_null_safe(
        band_sizes.withColumn("earlier_bands", band_offset), targets, "source"
    )
    joined_df = _join_null_safe(banded_df, materialize(sampling_plan), "source", "band")
    cumulative_window = (
        Window.partitionBy("join_key")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col("earlier_bands")
        + F.sum("size").over(cumulative_window)
        - F.col("size") / 2
    )
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    copies = full_epochs + (
        midpoint < F.col("target") - full_epochs * F.col("source_size")
    ).cast("long")
    copies = F.when(F.col("size") > 0, copies).otherwise(0).cast("int")
    return unpack_row(
        joined_df,
        copies=copies,
        source_size=F.col("source_size"),
        target=F.col("target"),
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``epoch``."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by water-filling: every source gets the same level per unit of weight, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Each source gives a candidate level by assuming that exactly the
    sources before it are saturated. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capped_df = sources.withColumns(
        {
            "weight": weight,
            "cap": F.col("source_size") * float(max_epochs) * F.sign(weight),
        }
    )
    asc_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(full_window) * float(budget) - (
        F.sum("cap").over(asc_window) - F.col("cap")
    )
    desc_window = Window.orderBy(F.try_divide("cap", "weight").desc(), F.desc("source"))
    levels_df = capped_df.withColumn(
        "level", F.try_divide(remaining_budget, F.sum("weight").over(desc_window))
    )
    target = F.least("cap", F.max("level").over(full_window) * F.col("weight"))
    return levels_df.select("source", "source_size", target.alias("target"))


def _join_null_safe(left_df: DataFrame, right_df: DataFrame, *keys: str) -> DataFrame:
    """Join on a ``join_key`` struct of the keys, so that nulls match and a downstream window can partition by it."""
    join_key = F.struct(*keys)
    return left_df.withColumn("join_key", join_key).join(
        right_df.withColumn("join_key", join_key).drop(*keys), "join_key"
    )
