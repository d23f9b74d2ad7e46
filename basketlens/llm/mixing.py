"""Temperature sampling: flatten the source distribution and sample a token budget per source.

A source's weight is its token share raised to a common exponent, then normalized. The exponent is
found by bisection. Each source's documents are then hashed into blocks, which are sampled in a new
random order every epoch until the source's budget is reached. The implementation uses only
built-in functions and supports any number of sources.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from basketlens.llm.corpus import WORD_PATTERN, unique_column_name, text_or_empty
from basketlens.llm.offsets import sum_before, with_offsets
from basketlens.operators.skew import lookup_join
from basketlens.sources.scratch import materialize

# Number of bisection steps covered by a single pass over the sources.
_BISECTIONS_PER_PASS = 7
_PASSES = 3
_TOLERANCE = 1e-12
_DRAW_FIELDS = (
    "tokens",
    "epoch",
    "block",
    "offset",
    "progress",
    "weight",
    "budget",
    "exponent",
)


@dataclass(frozen=True)
class MixSettings:
    """Settings to sample ``budget`` times the corpus's tokens in blocks of about ``block_tokens``.

    ``target_entropy`` interpolates the entropy of the weights between the natural source
    distribution (0) and the uniform distribution (1). Flattening stops short of this target if a
    source would otherwise be repeated for more than ``max_epochs``.
    """

    target_entropy: float = 0.9
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 2**15
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "the target entropy runs from 0 to 1, and blocks cannot be empty"
            )
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and within the limit on epochs"
            )


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
    output_col: str = "draw",
) -> DataFrame:
    """Return each row once per time it is sampled, with a struct of sampling metadata.

    The struct holds the row's ``tokens``, the ``epoch`` and ``block``, the ``offset`` in the
    source's stream, the source's ``weight`` and ``budget``, and the ``exponent``. Rows in a block
    share a ``progress`` value in [0, 1]; sorting by it interleaves the sources evenly. Each source
    meets its budget to within half a document. The result does not depend on the partitioning.

    ``tokens`` defaults to the word count. Rows with no tokens, such as null and empty texts, are
    never sampled, and long texts are never truncated. Null sources are grouped as one source. Rows
    with the same source, id and text (null-safe) are sampled together as one document. Empty input
    gives empty output. All columns are preserved except ``output_col``, which is overwritten.
    """
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    doc_hash = F.xxhash64(F.lit(settings.seed), "doc_id", text_or_empty())
    unit_key = F.struct(F.struct("source").alias("pool"), doc_hash.alias("lot"))
    token_counts = docs.groupBy(unit_key.alias("unit")).agg(
        F.sum(tokens).cast("long").alias("tokens")
    )
    units = materialize(token_counts.filter("tokens > 0").select("unit.*", "tokens"))
    sources = materialize(
        units.groupBy("pool").agg(F.sum("tokens").alias("source_tokens"))
    )
    samples = materialize(
        _sample_units(units, with_source_weights(sources, settings), settings)
    )

    join_key = unique_column_name(docs.withColumn(output_col, F.lit(None)), "unit")
    return (
        docs.withColumn(join_key, unit_key)
        .drop(output_col)
        .join(samples.toDF(join_key, output_col), join_key)
        .drop(join_key)
    )


def resample(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> DataFrame:
    """Return the rows sampled by :func:`mix_sources` with exactly the input columns."""
    metadata_col = unique_column_name(docs, "draw")
    return mix_sources(docs, settings, tokens, metadata_col).drop(metadata_col)


def with_source_weights(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to sources with positive ``source_tokens``."""
    exponent = 1.0
    normalizer = 1.0
    corpus_tokens = 0.0
    if endpoints := _evaluate_exponents(sources, [0.0, 1.0]):
        uniform, natural = endpoints
        best_trial = _bisect_exponent(sources, uniform, natural, settings)
        exponent = best_trial.exponent
        normalizer = best_trial.mass
        corpus_tokens = natural.mass
    weight = F.pow("source_tokens", exponent) / normalizer
    budget = F.round(weight * settings.budget * corpus_tokens).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _bisect_exponent(
    sources: DataFrame, uniform: Row, natural: Row, settings: MixSettings
) -> Row:
    """Return the trial with the lowest exponent that satisfies the entropy and epoch limits.

    Entropy and epochs both decrease as the exponent increases, and both limits hold at 1.
    """
    max_entropy = natural.entropy + settings.target_entropy * (
        uniform.entropy - natural.entropy
    )
    max_weight_per_token = settings.max_epochs / (settings.budget * natural.mass)

    def is_feasible(trial: Row) -> bool:
        return (
            trial.entropy <= max_entropy + _TOLERANCE
            and trial.weight_per_token <= max_weight_per_token
        )

    low, high = uniform, natural
    if is_feasible(low):
        return low
    num_steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        step = (high.exponent - low.exponent) / num_steps
        trials = [
            low,
            *_evaluate_exponents(
                sources, [low.exponent + i * step for i in range(1, num_steps)]
            ),
            high,
        ]
        first_feasible = bisect_left(trials, True, 1, num_steps, key=is_feasible)
        low, high = trials[first_feasible - 1], trials[first_feasible]
    return high


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute the normalizing constant, entropy and maximum weight per token for each exponent."""
    sql_literals = ", ".join(f"{exponent!r}D" for exponent in exponents)
    source_exponents = sources.selectExpr(
        "source_tokens", f"explode(array({sql_literals})) AS exponent"
    )
    raw_weight = F.pow("source_tokens", "exponent")
    normalizer = F.sum(raw_weight)
    trials = source_exponents.groupBy("exponent").agg(
        normalizer.alias("mass"),
        (F.log(normalizer) - F.sum(raw_weight * F.log(raw_weight)) / normalizer).alias(
            "entropy"
        ),
        (F.max(raw_weight / F.col("source_tokens")) / normalizer).alias(
            "weight_per_token"
        ),
    )
    return sorted(trials.collect())


def _sample_units(
    units: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return one row of ``unit`` and ``draw`` for each time a unit is sampled."""
    num_blocks = F.ceil(F.col("source_tokens") / settings.block_tokens)
    bucketed_units = lookup_join(units, weights, ["pool"]).withColumn(
        "block", F.pmod("lot", num_blocks)
    )
    offset_in_block = sum_before(
        "tokens", Window.partitionBy("pool", "block").orderBy("lot")
    )
    scheduled_units = bucketed_units.withColumn("in_block", offset_in_block).join(
        _schedule_blocks(bucketed_units, settings.seed), ["pool", "block"]
    )
    unit_offsets = scheduled_units.withColumn(
        "offset", F.col("block_offset") + F.col("in_block")
    )
    sampled_units = unit_offsets.filter("2 * offset + tokens <= 2 * budget")
    metadata = F.struct(*_DRAW_FIELDS)
    return sampled_units.select(
        F.struct("pool", "lot").alias("unit"), metadata.alias("draw")
    )


def _schedule_blocks(bucketed_units: DataFrame, seed: int) -> DataFrame:
    """Compute each block's start offset in its source's stream for every epoch within budget."""
    blocks = bucketed_units.groupBy("pool", "block", "source_tokens", "budget").agg(
        F.sum("tokens").alias("size")
    )
    epochs = F.sequence(F.lit(0), F.expr("int((budget - 1) div source_tokens)"))
    epoch_blocks = blocks.filter("budget > 0").withColumn("epoch", F.explode(epochs))
    permuted = epoch_blocks.withColumn(
        "turn", F.xxhash64(F.lit(seed), "pool", "epoch", "block")
    )
    block_offsets = with_offsets(
        permuted, "size", ["epoch", "turn", "block"], by=["pool"]
    )
    return block_offsets.filter("offset < budget").selectExpr(
        "pool",
        "block",
        "epoch",
        "offset AS block_offset",
        "(offset + least(offset + size, budget)) / (2 * budget) AS progress",
    )
