"""Root cause analysis for acceptance rate drops.

A *cell* groups one day's payments by country, currency, gateway, CVV use and amount band. A *segment*
filters on up to three of these dimensions; the unfiltered segment covers all payments. Each segment's
daily rate is compared with its own trailing baseline. On days when acceptance dropped overall or in any
country, segments are selected greedily by the binomial log-likelihood ratio of their shortfall, minus a
penalty per condition, so a narrow segment is selected only if the drop is confined to it. A selected
segment's cells are excluded from later iterations to avoid reporting the same incident twice (e.g. MXN
after Mexico).
"""

from collections.abc import Iterable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.analyses.acceptance import (
    DROP_Z_THRESHOLD,
    acceptance_count_aggs,
    compare_to_baseline,
)
from tendermill.functions.measures import amount_band, binomial_z, percent
from tendermill.operators.groups import aggregate_dated_rows, sum_columns
from tendermill.operators.joins import lookup_join
from tendermill.storage.scratch import materialize

DIMENSIONS = ("country", "currency", "source", "cvv_provided", "amount_band")
MAX_CONDITIONS = 3
# Log-likelihood gain required to add a condition: about ln(12), where 12 is a typical number of choices.
CONDITION_PENALTY = 2.5
# A secondary cause needs this much evidence after penalties, and this share of the primary cause's lost acceptances.
MIN_SECONDARY_EVIDENCE = 6
MIN_SECONDARY_SHARE = 0.1
# Significance level: a cause is significant if one as strong would occur by chance on less than this fraction of days.
FALSE_ALARMS_PER_DAY = 0.001

_DATE_COLUMN = "transaction_date"
_CELL_KEYS = (_DATE_COLUMN, *DIMENSIONS)
# The `fixed` bitmask marks the dimensions a segment filters on, distinguishing an unfiltered one from a null value.
_SEGMENT_KEYS = ("fixed", *(f"segment_{dimension}" for dimension in DIMENSIONS))
_SEGMENT_DAY_KEYS = (_DATE_COLUMN, *_SEGMENT_KEYS)


def find_drop_causes(weighted_txns: DataFrame, per_day: int) -> DataFrame:
    """Return up to `per_day` ranked segments for each day with a drop. The primary cause has `place` 1.

    A segment's metrics exclude payments assigned to a higher-ranked segment, so `lost_acceptances` is
    additive within a day. Dimensions the segment does not filter on are null. Many segments are tested
    each day, so a primary cause may be a false positive; `is_significant` corrects for multiple comparisons.
    """
    banded_txns = weighted_txns.withColumn("amount_band", amount_band("amount_usd"))
    cells = materialize(
        aggregate_dated_rows(banded_txns, _CELL_KEYS, *acceptance_count_aggs()), "cells"
    )
    candidates = materialize(_find_candidate_segments(cells), "suspects")
    cells_on_drop_days = lookup_join(
        cells, candidates.select(_DATE_COLUMN).distinct(), [_DATE_COLUMN], "semi"
    )
    unassigned_cells = lookup_join(
        _explode_segments(cells_on_drop_days), candidates, _SEGMENT_DAY_KEYS, "inner"
    )

    cells_by_rank = []
    for rank in range(1, per_day + 1):
        scored_cells = materialize(_assign_best_segments(unassigned_cells), "claims")
        cells_by_rank.append(
            scored_cells.filter("is_best").withColumn("place", F.lit(rank))
        )
        unassigned_cells = scored_cells.filter("NOT is_claimed").select(
            *unassigned_cells.columns
        )
    return _build_report(reduce(DataFrame.union, cells_by_rank))


def _dimension_bitmask(dimensions: Iterable[str]) -> int:
    return sum(1 << DIMENSIONS.index(dimension) for dimension in dimensions)


def _if_fixed(dimension: str, value: Column) -> Column:
    return F.when(F.col("fixed").bitwiseAND(_dimension_bitmask([dimension])) > 0, value)


def _explode_segments(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per segment that contains it."""
    masks = [
        _dimension_bitmask(subset)
        for size in range(MAX_CONDITIONS + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    return cells.withColumn("fixed", F.explode(F.lit(masks))).withColumns(
        {
            f"segment_{dimension}": _if_fixed(dimension, F.col(dimension))
            for dimension in DIMENSIONS
        }
    )


def _find_candidate_segments(cells: DataFrame) -> DataFrame:
    """Return segments whose acceptance rate dropped on a day with an overall or country-level drop."""
    segment_days = (
        _explode_segments(cells)
        .groupBy(*_SEGMENT_DAY_KEYS)
        .agg(*sum_columns("transactions", "accepted"))
    )
    is_top_level = F.col("fixed").isin(
        _dimension_bitmask([]), _dimension_bitmask(["country"])
    )
    day_window = Window.partitionBy(_DATE_COLUMN)
    return (
        compare_to_baseline(segment_days, _SEGMENT_KEYS)
        .withColumns(
            {
                "tried": F.count("*").over(day_window),
                "is_drop_day": F.bool_or(is_top_level & F.col("is_drop")).over(
                    day_window
                ),
            }
        )
        .filter("is_drop AND is_drop_day")
        .select(*_SEGMENT_DAY_KEYS, "baseline_transactions", "baseline_rate", "tried")
    )


def _assign_best_segments(unassigned_cells: DataFrame) -> DataFrame:
    """Score candidates on their unassigned cells. Flag each day's top segment `is_best` and its cells `is_claimed`.

    All windows reuse one shuffle by date. Each day has only a few rows per cell, regardless of payment volume.
    """
    segment_window = Window.partitionBy(*_SEGMENT_DAY_KEYS)
    rank_window = Window.partitionBy(_DATE_COLUMN).orderBy(
        F.desc("has_dropped"), F.desc("evidence"), *_SEGMENT_KEYS
    )
    accepted = F.col("segment_accepted")
    transactions = F.col("segment_transactions")
    baseline_transactions = F.col("baseline_transactions")
    baseline_accepted = baseline_transactions * F.col("baseline_rate")
    # Compare separate day and baseline rates with a pooled rate, so a small baseline sample gives weak evidence.
    log_likelihood_ratio = (
        _log_likelihood(accepted, transactions)
        + _log_likelihood(baseline_accepted, baseline_transactions)
        - _log_likelihood(
            accepted + baseline_accepted, transactions + baseline_transactions
        )
    )
    return (
        unassigned_cells.repartition(_DATE_COLUMN)
        .withColumns(
            {
                f"segment_{metric}": F.sum(metric).over(segment_window)
                for metric in ("transactions", "accepted")
            }
        )
        .withColumns(
            {
                "z_score": binomial_z(
                    "segment_accepted", "segment_transactions", "baseline_rate"
                ),
                "evidence": log_likelihood_ratio
                - CONDITION_PENALTY * F.bit_count("fixed"),
                # Bonferroni correction: a segment's log-likelihood ratio exceeds t by chance with probability < e ** -t.
                "is_significant": log_likelihood_ratio
                > F.ln(F.col("tried") / FALSE_ALARMS_PER_DAY),
            }
        )
        .withColumn("has_dropped", F.col("z_score") < -DROP_Z_THRESHOLD)
        .withColumn("rank", F.rank().over(rank_window))
        .withColumn("is_best", F.col("has_dropped") & (F.col("rank") == 1))
        .withColumn(
            "is_claimed", F.bool_or("is_best").over(Window.partitionBy(*_CELL_KEYS))
        )
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the binomial log-likelihood at the observed rate, treating 0 * ln(0) as 0."""
    failures = trials - successes
    return F.zeroifnull(successes * F.ln(successes / trials)) + F.zeroifnull(
        failures * F.ln(failures / trials)
    )


def _build_report(selected_cells: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(_DATE_COLUMN).orderBy("place")
    lost_acceptances = F.col("lost_acceptances")
    meets_thresholds = (F.col("evidence") >= MIN_SECONDARY_EVIDENCE) & (
        lost_acceptances >= MIN_SECONDARY_SHARE * F.col("main_lost")
    )
    conditions = (
        _if_fixed(name, F.format_string(f"{name} = %s", f"segment_{name}"))
        for name in DIMENSIONS
    )
    return (
        selected_cells.groupBy(
            *_SEGMENT_DAY_KEYS,
            "place",
            "baseline_rate",
            "z_score",
            "evidence",
            "is_significant",
        )
        .agg(*sum_columns("transactions", "accepted"))
        .withColumn(
            "lost_acceptances",
            F.col("transactions") * F.col("baseline_rate") - F.col("accepted"),
        )
        .withColumn("main_lost", F.first(lost_acceptances).over(rank_window))
        .filter((F.col("place") == 1) | meets_thresholds)
        .select(
            _DATE_COLUMN,
            F.row_number().over(rank_window).cast("bigint").alias("place"),
            F.when(F.col("fixed") == 0, "all payments")
            .otherwise(F.concat_ws(", ", *conditions))
            .alias("segment"),
            *(F.col(f"segment_{name}").alias(name) for name in DIMENSIONS),
            "transactions",
            percent("accepted", "transactions").alias("acceptance_rate_pct"),
            (100 * F.col("baseline_rate")).alias("baseline_rate_pct"),
            lost_acceptances,
            "z_score",
            "evidence",
            "is_significant",
        )
        .orderBy(_DATE_COLUMN, "place")
    )
