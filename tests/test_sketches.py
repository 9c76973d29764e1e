"""Check the error bounds of the two approximate jobs against exact results on the full data."""

import math
from collections import defaultdict

import numpy as np
import pytest

from formguide.plain_sql import build_standalone_sql
from formguide.plans.evaluation import calibration_quantile_approx
from formguide.plans.quality import elo_profile_approx
from tests.support import collect_by_key, get_data_dir, run_sql


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return get_data_dir("sf0.01") if request.param == "given" else awkward_dir


def assert_within_rank_error(
    estimate: float, values: np.ndarray, quantile: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_approx_elo_profile_is_within_error_bounds(spark, data_dir):
    rows_by_year = defaultdict(list)
    for row in run_sql(data_dir, "FROM elo_history").to_pylist():
        if None not in row.values() and math.isfinite(row["elo"]):
            rows_by_year[row["valid_from"].year].append(row)

    profile_by_year = collect_by_key(elo_profile_approx(spark, data_dir), "rating_year")
    assert set(profile_by_year) == set(rows_by_year)
    for year, rows in rows_by_year.items():
        actual = profile_by_year[year]
        values = np.array([row["elo"] for row in rows])
        assert actual.row_count == len(rows)
        assert (actual.min_elo, actual.max_elo) == (values.min(), values.max())
        assert actual.team_count == pytest.approx(
            len({row["team"] for row in rows}), rel=0.05
        )
        for percentile in (10, 50, 90):
            assert_within_rank_error(
                actual[f"p{percentile}_elo"], values, percentile / 100, 0.01
            )


def test_approx_deciles_are_within_rank_error_and_bin_stats_are_exact(spark, data_dir):
    scored_pdf = run_sql(data_dir, build_standalone_sql("scored_forecasts")).to_pandas()
    bins = calibration_quantile_approx(spark, data_dir).orderBy("bin").collect()
    assert sum(row.forecast_count for row in bins) == len(scored_pdf)
    for run_id, run_pdf in scored_pdf.groupby("run_id"):
        lower_edge = -1
        for row in (row for row in bins if row.run_id == run_id):
            assert_within_rank_error(
                row.upper_edge, run_pdf.prob_d.to_numpy(), (row.bin + 1) / 10, 0.005
            )
            bin_pdf = run_pdf[
                (run_pdf.prob_d > lower_edge) & (run_pdf.prob_d <= row.upper_edge)
            ]
            assert row.forecast_count == len(bin_pdf)
            assert row.predicted_prob == pytest.approx(bin_pdf.prob_d.mean())
            assert row.actual_freq == pytest.approx((bin_pdf.result == "D").mean())
            lower_edge = row.upper_edge
