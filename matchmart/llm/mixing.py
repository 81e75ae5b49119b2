"""Mix sources according to target weights, truncating each at its exact token budget.

Documents are sorted within each source by a deterministic pseudorandom key. A running total of
their sizes then determines which ones fit the source's budget. Sorting and summing use range
partitioning, so there is no limit on the size or number of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.corpus import deduplicate_by_id, unpack_row, pack_row, word_count
from matchmart.operators.sequences import add_row_numbers, add_running_totals
from matchmart.operators.skew import sharded_join
from matchmart.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""
    weight_cases = [
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(default_weight))
    )


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order_by = [F.asc_nulls_last("source")]
        single_group = sources.withColumn("list", F.lit(0))
        ranked = add_row_numbers(
            single_group, ["list"], order_by, "rank", sources.columns
        )
        weight_index = ((F.col("rank") - 1) % len(pattern)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, pattern)))[weight_index]
        )

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each document (doc_id, source, text).

    The total budget is ``share`` times the corpus size, allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its own size; the excess is redistributed by weight and is
    dropped only if all sources are capped. ``size`` is a document's token count and defaults to its
    word count.

    Returns doc_id, source, ``size``, ``source_size``, the source's ``target`` and ``taken``. Each
    source contributes full epochs first, then documents in key order with the last one truncated,
    so that ``taken`` sums to exactly its rounded target. The mix is deterministic for a given
    ``seed``.

    Null or empty text has size 0, and long text is counted in full. Null is a valid source, and
    null or negative weights are treated as 0. Ties on the sort key are broken by id. Rows with a
    null id are dropped and duplicate ids count once. Extra columns are ignored, and empty input
    returns no rows.
    """
    token_count = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    # Wrap the source in a struct, which is never null, to get a null-safe grouping and join key.
    source_key = F.struct("source").alias("pool")
    doc_sizes = materialize(
        deduplicate_by_id(documents).select(
            "doc_id", source_key, token_count.alias("size")
        )
    )
    targets = materialize(
        _compute_source_targets(doc_sizes, weighting, share, max_epochs)
    )

    random_order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    shuffled = add_row_numbers(
        doc_sizes, ["pool"], random_order, "place", ["doc_id", "size"]
    )
    running_totals = materialize(
        add_running_totals(shuffled, ["pool"], "place", {"through": F.col("size")})
    )

    budget = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    full_epochs = F.call_function("div", budget, source_size)
    remaining_budget = budget % source_size - (F.col("through") - F.col("size"))
    sampled_tokens = full_epochs * F.col("size") + F.greatest(
        F.least(remaining_budget, F.col("size")), F.lit(0)
    )
    return sharded_join(running_totals, targets, "pool").select(
        "doc_id",
        "pool.source",
        "size",
        "source_size",
        "target",
        sampled_tokens.alias("taken"),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weighting: Weighting, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's token target as its weight times a common scale factor, up to its cap.

    Uses water-filling: the scale factor is raised until the targets sum to the total budget. Each
    iteration caps at least one more source and collects only two sums to the driver.
    """
    source_sizes = doc_sizes.groupBy("pool.source").agg(
        F.sum("size").alias("source_size")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize(
        weighting(source_sizes).select("source", "source_size", weight.alias("weight"))
    )
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining_tokens, uncapped_weight = sources.agg(
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_tokens / uncapped_weight <= scale * (
            1 + 1e-12
        ):
            break
        scale = remaining_tokens / uncapped_weight
    target = F.least(F.col("weight") * scale, cap)
    return sources.select(
        F.struct("source").alias("pool"), "source_size", target.alias("target")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply a word-count plan, emitting each document once per epoch in which it is sampled.

    The copy that exhausts a source's budget is truncated after its last sampled word, and its
    ``n_chars`` is updated if that column exists. Documents with no sampled words, including empty
    ones, are dropped. All columns are preserved; ids are handled as in :func:`plan_mix`.
    """
    documents = deduplicate_by_id(documents)
    sampled = plan.where("taken > 0").select("doc_id", "size", "taken")
    remaining_words = F.explode(
        F.sequence("taken", F.lit(1).cast("long"), -F.col("size"))
    )
    copies = documents.select("doc_id", pack_row(documents)).join(sampled, "doc_id")
    copies = copies.select("row", "size", remaining_words.alias("words"))

    is_truncated = F.col("words") < F.col("size")
    n_words = F.col("words").cast("int")
    truncated_text = F.array_join(
        F.slice(F.split("row.text", F.lit(_WORD_END_PATTERN), n_words + 1), 1, n_words),
        "",
    )
    truncated_row = F.col("row").withField("text", truncated_text)
    if "n_chars" in documents.columns:
        n_chars = F.length(truncated_text).cast(documents.schema["n_chars"].dataType)
        truncated_row = truncated_row.withField("n_chars", n_chars)
    return unpack_row(
        copies.select(
            F.when(is_truncated, truncated_row).otherwise(F.col("row")).alias("row")
        )
    )
