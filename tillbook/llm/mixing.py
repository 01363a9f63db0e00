"""Sample a training mixture that meets target token proportions for source, language and topic simultaneously.

Tokens are summed per cell (a combination of one value from each margin). Iterative proportional fitting
(Deming and Stephan's raking) then adjusts the cell sampling rates to each margin in turn until convergence.
Documents are sampled at their cell's rate using a hash, so results are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    nullif,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from tillbook.frames import union_all
from tillbook.llm.rows import unique_column_name
from tillbook.operators.joins import join_aggregate, prevent_broadcast
from tillbook.scratch import materialize

# Replaces nulls so that they group and join like any other value.
_NULL_SENTINEL = "\x00"
# Caps the scale factor, which would otherwise grow on every pass for a cell that cannot meet its targets.
_HEADROOM = 1e3


@dataclass(frozen=True)
class Margin:
    """A document attribute and the target distribution of its values in the mixture.

    `weights` maps values to relative weights. Omitted values get weight 0, and the key None matches null.
    Without `weights`, each value is weighted by its token count raised to `exponent`: 1 preserves the
    corpus distribution and 0 makes it uniform.
    """

    name: str
    column: Column | None = None
    weights: Mapping[object, float] | None = None
    exponent: float = 0.5

    @property
    def value(self) -> Column:
        return _to_margin_value(col(self.name) if self.column is None else self.column)

    def weight(self, value: Column, token_count: Column) -> Column:
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        if any(weight < 0 for weight in self.weights.values()):
            raise ValueError(f"the weights of {self.name} must not be negative")
        keys = array([_to_margin_value(lit(key)) for key in self.weights]).cast(
            "array<string>"
        )
        weight_map = map_from_arrays(
            keys, lit([float(weight) for weight in self.weights.values()])
        )
        return coalesce(try_element_at(weight_map, value), lit(0.0))


@dataclass(frozen=True)
class RakingConfig:
    """Sampling budget and convergence settings for raking.

    The mixture targets `token_share` of the corpus's tokens, with at most `max_copies` copies per document.
    Fitting stops when no rate changes by more than `tolerance` in a pass. Up to `local_cells` cells are
    fitted in memory and broadcast; larger tables use Spark jobs and a shuffle join, with the same result.
    """

    token_share: float = 0.5
    max_copies: int = 1
    tolerance: float = 1e-7
    max_passes: int = 200
    local_cells: int = 200_000


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. `cells` holds each cell's `tokens`, sampling `rate` and per-margin `targets`."""

    margins: Sequence[Margin]
    cells: DataFrame
    small: bool

    def report(self) -> DataFrame:
        """Return the `available`, `target` and `expected` token counts for each `margin` and `value`."""
        return union_all(
            self.cells.groupBy(
                lit(margin.name).alias("margin"),
                nullif(col("cell")[axis], lit(_NULL_SENTINEL)).alias("value"),
            ).agg(
                F.sum("tokens").alias("available"),
                F.max(col("targets")[axis]).alias("target"),
                F.sum(col("tokens") * col("rate")).alias("expected"),
            )
            for axis, margin in enumerate(self.margins)
        )


def _to_margin_value(column: Column) -> Column:
    return coalesce(column.cast("string"), lit(_NULL_SENTINEL))


def _cell_key(margins: Sequence[Margin]) -> Column:
    return array([margin.value for margin in margins])


def _with_targets(
    cells: DataFrame, margins: Sequence[Margin], token_share: float
) -> DataFrame:
    """Add a `targets` array with the target token total for each of the cell's margin values."""
    targets_df = cells.withColumn("targets", array().cast("array<double>"))
    for axis, margin in enumerate(margins):
        totals_df = cells.groupBy(col("cell")[axis].alias("value")).agg(
            F.sum("tokens").alias("available")
        )
        weights_df = totals_df.withColumn(
            "weight", margin.weight(col("value"), col("available"))
        )
        total_tokens, total_weight = weights_df.agg(
            F.sum("available"), F.sum("weight")
        ).first()
        target = col("weight") * (
            token_share * total_tokens / total_weight if total_weight else 0.0
        )
        joined_df = join_aggregate(
            targets_df.withColumn("value", col("cell")[axis]), weights_df, "value"
        )
        targets_df = joined_df.select(
            "cell", "tokens", array_append("targets", target).alias("targets")
        )
    return targets_df


def _rake_in_memory(
    cells: DataFrame, num_margins: int, raking: RakingConfig
) -> DataFrame:
    table = cells.toArrow().combine_chunks()
    token_counts = table["tokens"].to_numpy()
    scale = np.ones(len(table))
    value_codes = (
        table["cell"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
        .reshape(-1, num_margins)
    )
    targets = (
        table["targets"].combine_chunks().flatten().to_numpy().reshape(-1, num_margins)
    )
    for _ in range(raking.max_passes):
        prev_rates = scale.clip(max=raking.max_copies)
        for codes, target in zip(value_codes.T, targets.T, strict=True):
            expected_tokens = np.bincount(
                codes, token_counts * scale.clip(max=raking.max_copies)
            )[codes]
            factor = np.divide(
                target,
                expected_tokens,
                out=np.zeros(len(table)),
                where=expected_tokens > 0,
            )
            scale = (scale * factor).clip(max=_HEADROOM * raking.max_copies)
        if (
            np.abs(scale.clip(max=raking.max_copies) - prev_rates).max(initial=0)
            <= raking.tolerance
        ):
            break
    return cells.sparkSession.createDataFrame(
        table.append_column("scale", pa.array(scale))
    )


def _rake_with_spark(
    cells: DataFrame, num_margins: int, raking: RakingConfig
) -> DataFrame:
    rate = least("scale", lit(float(raking.max_copies)))
    cells = materialize(cells.withColumn("scale", lit(1.0)))
    for _ in range(raking.max_passes):
        cells = cells.withColumn("before", rate)
        for axis in range(num_margins):
            keyed_df = cells.withColumn("value", col("cell")[axis])
            totals_df = keyed_df.groupBy("value").agg(
                F.sum(col("tokens") * rate).alias("drawn")
            )
            factor = coalesce(try_divide(col("targets")[axis], "drawn"), lit(0.0))
            scale = least(col("scale") * factor, lit(_HEADROOM * raking.max_copies))
            cells = materialize(
                join_aggregate(keyed_df, totals_df, "value")
                .withColumn("scale", scale)
                .drop("value", "drawn")
            )
        if cells.filter(F.abs(rate - col("before")) > raking.tolerance).isEmpty():
            break
    return cells.drop("before")


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_count: Column,
    raking: RakingConfig = RakingConfig(),
) -> Mixture:
    """Fit per-cell sampling rates by raking the documents' token counts to the margin targets.

    Null is treated as its own category, and null or negative token counts as 0. If the corpus cannot meet all
    targets, scarce values are fully sampled and later margins take precedence; `Mixture.report` shows the gap.
    """
    counts_df = docs.select(
        _cell_key(margins).alias("cell"),
        greatest(token_count.cast("bigint"), lit(0)).alias("tokens"),
    )
    cells = materialize(
        counts_df.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .filter(col("tokens") > 0)
    )
    fits_in_memory = 0 < cells.count() <= raking.local_cells
    rake = _rake_in_memory if fits_in_memory else _rake_with_spark
    raked_df = rake(
        _with_targets(cells, margins, raking.token_share), len(margins), raking
    )
    # Round to remove floating-point differences caused by summation order across tasks.
    rate = F.round(least("scale", lit(float(raking.max_copies))), 9)
    return Mixture(
        margins,
        raked_df.select("cell", "tokens", "targets", rate.alias("rate")),
        fits_in_memory,
    )


def _with_sampling_struct(
    docs: DataFrame, mixture: Mixture, seed: int
) -> tuple[DataFrame, str]:
    """Add a struct column of `rate` and `copies`, and return the DataFrame and the new column's name."""
    cell_col = unique_column_name(docs, "cell")
    sampling_col = unique_column_name(docs, "draw")
    rates_df = mixture.cells.select(
        col("cell").alias(cell_col), col("rate").alias(sampling_col)
    )
    rate = coalesce(sampling_col, lit(0.0))
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    keyed_df = docs.withColumn(cell_col, _cell_key(mixture.margins))
    joined_df = keyed_df.join(
        broadcast(rates_df) if mixture.small else prevent_broadcast(rates_df),
        cell_col,
        "left",
    ).drop(cell_col)
    return (
        joined_df.withColumn(
            sampling_col,
            struct(
                rate.alias("rate"),
                ceil(rate - uniform_hash).cast("int").alias("copies"),
            ),
        ),
        sampling_col,
    )


def with_sample_counts(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add each row's fitted sampling `rate` and its number of `copies`, whose expected value is that rate.

    Rows with the same ID, text and cell get the same count. Rows whose cell had no tokens are never sampled.
    """
    sampling_df, sampling_col = _with_sampling_struct(docs, mixture, seed)
    return sampling_df.withColumns(
        {name: col(sampling_col)[name] for name in ("rate", "copies")}
    ).drop(sampling_col)


def sample_mixture(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each row unchanged, repeated `copies` times as computed by `with_sample_counts`."""
    sampling_df, sampling_col = _with_sampling_struct(docs, mixture, seed)
    return sampling_df.withColumn(
        sampling_col, explode(array_repeat(lit(0), col(sampling_col)["copies"]))
    ).drop(sampling_col)
