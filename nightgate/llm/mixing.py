"""Mixing sources by temperature, with built-in expressions only.

A source with a share p of the tokens gets a weight in proportion to p ** exponent, and that part of the token
budget. Its documents are hashed into blocks, and each epoch reads the blocks in a fresh permutation until the
budget is spent. The plan comes down to one stopping point per source, so the texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import fsum, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from nightgate.llm.frames import (
    unique_column_name,
    hash_to_unit_interval,
    with_prefix_sum,
)
from nightgate.operators.keyed import broadcast_if_small, lookup
from nightgate.session import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixConfig:
    """What a mix must meet.

    `budget` is its tokens as a multiple of the corpus's. The weights are flattened just until their entropy is
    `target_entropy` times that of equal weights, but never so far that a source is read over `max_epochs` times.
    With `fill`, `budget` is only the least: the mix is the largest that those weights allow within `max_epochs`.
    """

    budget: float = 1.0
    target_entropy: float = 0.99
    max_epochs: float = 4.0
    block_tokens: int = 1 << 14
    seed: int = 0
    fill: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and no larger than max_epochs allows."
            )


def solve_temperature_exponent(
    sources_by_tokens: Mapping[int, int], mix: MixConfig
) -> float:
    """The exponent from 0 to 1 that `mix` asks for, given how many sources have each positive number of tokens."""
    sources = sum(sources_by_tokens.values())
    if sources < 2:
        return 1.0
    budget = mix.budget * _power_sum(sources_by_tokens, 1)
    smallest = min(sources_by_tokens)

    def too_uneven(exponent: float) -> bool:
        total = _power_sum(sources_by_tokens, exponent)
        weights = (
            (count, tokens**exponent / total)
            for tokens, count in sources_by_tokens.items()
        )
        return -fsum(
            count * weight * log(weight) for count, weight in weights
        ) < mix.target_entropy * log(sources)

    def within_limit(exponent: float) -> bool:
        return (
            budget * smallest**exponent / _power_sum(sources_by_tokens, exponent)
            <= mix.max_epochs * smallest
        )

    return max(_find_min_exponent(too_uneven), _find_min_exponent(within_limit))


def plan_mix(
    docs: DataFrame, mix: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """One stored row per source that has tokens: its `tokens`, `weight`, `budget`, `blocks` and where reading stops.

    `tokens` counts a row's tokens and defaults to the words of its `text`. Only the distinct token totals of the
    sources are collected, and n tokens allow fewer than √(2n) of those, however many sources there are.
    """
    if tokens is None:
        tokens = regexp_count("text", lit(r"\S+"))
    counted = docs.select(
        "source",
        _sampling_hash(mix).alias("draw"),
        greatest(tokens.cast("long"), lit(0)).alias("size"),
    )
    units = materialize(
        counted.groupBy("source", "draw").agg(F.sum("size").alias("size")), "units"
    )
    totals = (
        units.groupBy("source").agg(F.sum("size").alias("tokens")).filter("tokens > 0")
    )

    sources_by_tokens = dict(totals.groupBy("tokens").count().collect())
    exponent = solve_temperature_exponent(sources_by_tokens, mix)
    weight = F.pow("tokens", exponent) / _power_sum(sources_by_tokens, exponent)
    budget = (
        _max_budget(sources_by_tokens, exponent, mix)
        if mix.fill and sources_by_tokens
        else mix.budget
    )
    asked = F.round(weight * budget * _power_sum(sources_by_tokens, 1)).cast("long")
    budgets = totals.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": least(asked, floor(col("tokens") * mix.max_epochs)),
            "blocks": ceil(col("tokens") / mix.block_tokens),
        }
    )
    budgets = materialize(
        budgets.withColumn("last_epoch", expr("budget div tokens")), "budgets"
    )
    return materialize(
        lookup(
            budgets,
            _find_epoch_cutoffs(units, broadcast_if_small(budgets), mix),
            ["source"],
        ),
        "plan",
    )


def mix_sources(
    docs: DataFrame, mix: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Each row of `docs` once per epoch that reads it, with its source's `weight`, the `epoch` and a `position`.

    Sorting by `position` interleaves the sources evenly and keeps each block together. A source gets as many
    tokens as fit in its budget without cutting a document. Null is a source like any other. A row without
    tokens, such as one with a null text, costs nothing and follows its block; a source with no tokens at all
    has no weight and is left out. Rows that agree in source, id and text are taken or left together, and a
    hash of those breaks all other ties. Columns named like the three results are replaced; no rows give none.
    """
    drawn, plan, epoch = _sample_mix(docs, mix, tokens)
    epochs = try_divide(drawn[plan]["budget"], drawn[plan]["tokens"])
    progress = col(epoch) + hash_to_unit_interval(
        _shuffled_block_position(
            _sampling_hash(mix), drawn[plan]["blocks"], col(epoch), mix
        )
    )
    results = {
        "weight": drawn[plan]["weight"],
        "epoch": col(epoch),
        "position": try_divide(progress, epochs),
    }
    return drawn.withColumns(results).drop(plan, epoch)


def resample_sources(
    docs: DataFrame, mix: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """The rows of `mix_sources`, in the columns of `docs` alone."""
    drawn, *working_columns = _sample_mix(docs, mix, tokens)
    return drawn.drop(*working_columns)


def _sample_mix(
    docs: DataFrame, mix: MixConfig, tokens: Column | None
) -> tuple[DataFrame, str, str]:
    """The rows of the mix, and the names of their added columns: the source's plan and the epoch."""
    plan = unique_column_name(docs, "source_plan")
    epoch = unique_column_name(docs, "drawn_epoch")
    plans = plan_mix(docs, mix, tokens).select("source", struct("*").alias(plan))
    last, blocks, stop = (col(plan)[name] for name in ("last_epoch", "blocks", "stop"))
    place = struct(
        _shuffled_block_position(_sampling_hash(mix), blocks, last, mix).alias("turn"),
        _sampling_hash(mix).alias("draw"),
    )
    times = last + (place < stop).cast("long")
    epochs = explode(when(times > 0, sequence(lit(0), times - 1)))
    return (
        lookup(docs, broadcast_if_small(plans), ["source"]).withColumn(epoch, epochs),
        plan,
        epoch,
    )


def _find_epoch_cutoffs(
    units: DataFrame, budgets: DataFrame, mix: MixConfig
) -> DataFrame:
    """For each source, the place (`turn` of the block, `draw`) of the first document that its last epoch leaves out."""
    turn = _shuffled_block_position(
        col("draw"), col("blocks"), col("last_epoch"), mix
    ).alias("turn")
    room = (col("budget") % col("tokens")).alias("room")
    placed = lookup(units.filter("size > 0"), budgets, ["source"]).select(
        "source", turn, "draw", "size", "blocks", room
    )

    blocks = placed.groupBy("source", "turn", "blocks", "room").agg(
        F.sum("size").alias("size")
    )
    blocks = with_prefix_sum(blocks, "source", ["turn"], col("size"), col("blocks"))
    left = col("room") - col("before")
    last_blocks = blocks.filter((left >= 0) & (left < col("size"))).select(
        "source", "turn", left.alias("left")
    )

    in_last_block = lookup(placed, last_blocks, ["source", "turn"]).filter(
        isnotnull("left")
    )
    spent = F.sum("size").over(Window.partitionBy("source", "turn").orderBy("draw"))
    beyond = in_last_block.withColumn("spent", spent).filter(col("spent") > col("left"))
    return beyond.groupBy("source").agg(F.min(struct("turn", "draw")).alias("stop"))


def _sampling_hash(mix: MixConfig) -> Column:
    return xxhash64(lit(mix.seed), "doc_id", "text")


def _shuffled_block_position(
    draw: Column, blocks: Column, epoch: Column, mix: MixConfig
) -> Column:
    """Where a document's block comes in the permutation of an epoch."""
    return xxhash64(lit(mix.seed), "source", epoch, pmod(draw, blocks))


def _max_budget(
    sources_by_tokens: Mapping[int, int], exponent: float, mix: MixConfig
) -> float:
    """The budget at which the source with the least tokens per weight, the smallest, is read `max_epochs` times."""
    tokens_per_weight = min(sources_by_tokens) ** (1 - exponent) * _power_sum(
        sources_by_tokens, exponent
    )
    return mix.max_epochs * tokens_per_weight / _power_sum(sources_by_tokens, 1)


def _power_sum(sources_by_tokens: Mapping[int, int], exponent: float) -> float:
    return fsum(count * tokens**exponent for tokens, count in sources_by_tokens.items())


def _find_min_exponent(holds: Callable[[float], bool]) -> float:
    """Bisect for the exponent from which on `holds` is true; 1 if it never is."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high
