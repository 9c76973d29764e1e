"""Draw calibration: predicted versus observed draw rates, binned by ``prob_d``.

A forecast's bin index is the number of edges strictly below its probability, so bins are
right-closed and equal probabilities always fall in the same bin. Empty bins are omitted.
``run_col`` names the column that identifies the model run.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.config import CALIBRATION_BINS
from formguide.operators.ordered import with_running_total
from formguide.operators.skew import lookup_join
from formguide.runtime import checkpoint

# Approximate bin edges have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def _to_draw_counts(scored: DataFrame, run_col: str) -> DataFrame:
    return scored.selectExpr(
        run_col, "prob_d", "1 AS forecasts", "int(result = 'D') AS draws"
    )


def _bin_index_sql(edges: Iterable[str]) -> str:
    return " + ".join(f"int({edge} < prob_d)" for edge in edges)


def _summarise_bins(binned: DataFrame, *group_cols: str) -> DataFrame:
    return binned.groupBy(*group_cols).agg(
        F.expr("sum(forecasts) AS forecast_count"),
        F.expr("sum(prob_d * forecasts) / sum(forecasts) AS predicted_prob"),
        F.expr("sum(draws) / sum(forecasts) AS actual_freq"),
    )


def calibration_by_uniform_bins(
    scored: DataFrame, run_col: str, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute calibration using equal-width bins."""
    bin_sql = _bin_index_sql(f"{k / num_bins!r}D" for k in range(1, num_bins))
    return _summarise_bins(
        _to_draw_counts(scored, run_col).withColumn("bin", F.expr(bin_sql)),
        run_col,
        "bin",
    )


def calibration_by_quantile_bins(
    scored: DataFrame, run_col: str, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute calibration using exact quantile bins.

    For n sorted probabilities, edge k is at index ``k * (n - 1) // num_bins``. It is below a value
    exactly when the count of smaller forecasts exceeds that index. Bins can therefore be derived
    from a distributed running count, without loading a whole run into one task to find the edges.
    """
    value_counts = checkpoint(
        _to_draw_counts(scored, run_col)
        .groupBy(run_col, "prob_d")
        .agg(F.sum("forecasts").alias("forecasts"), F.sum("draws").alias("draws"))
    )
    run_sizes = value_counts.groupBy(run_col).agg(F.sum("forecasts").alias("run_size"))
    cumulative_counts = with_running_total(
        lookup_join(value_counts, run_sizes, [run_col]),
        run_col,
        ["prob_d"],
        F.col("forecasts"),
        "up_to_here",
    )
    count_below = "(up_to_here - forecasts)"
    bin_sql = f"int(if({count_below} = 0, 0, ({num_bins} * {count_below} - 1) DIV (run_size - 1)))"
    return _summarise_bins(
        cumulative_counts.withColumn("bin", F.expr(bin_sql)), run_col, "bin"
    )


def calibration_by_approx_quantile_bins(
    scored: DataFrame, run_col: str, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute calibration using approximate quantile edges. Avoids a sort; counts remain exact."""
    draw_counts = checkpoint(_to_draw_counts(scored, run_col))
    edge_cols = [f"edge_{k}" for k in range(1, num_bins)]
    quantiles = F.percentile_approx(
        "prob_d", [k / num_bins for k in range(1, num_bins)], _SKETCH_ACCURACY
    )
    run_edges = (
        draw_counts.groupBy(run_col)
        .agg(quantiles.alias("edges"))
        .selectExpr(
            run_col, *(f"edges[{i}] AS {edge}" for i, edge in enumerate(edge_cols))
        )
    )
    upper_edge_cases = " ".join(
        f"WHEN prob_d <= {edge} THEN {edge}" for edge in edge_cols
    )
    binned = lookup_join(draw_counts, run_edges, [run_col]).selectExpr(
        "*",
        f"{_bin_index_sql(edge_cols)} AS bin",
        f"CASE {upper_edge_cases} ELSE 1D END AS upper_edge",
    )
    return _summarise_bins(binned, run_col, "bin", "upper_edge")
