from collections import Counter, defaultdict

import numpy as np
import pytest

from staygrade.listings import LIST_COLUMNS, LISTING_COLUMNS
from staygrade.operators.sketches import approx_top_values
from staygrade.queries import exploration
from staygrade.queries.runs import USABLE_PREDICTIONS_SQL, approx_residual_quantiles
from tests import brute_force
from tests.support import run_sql, read_table_rows


def assert_near_quantile(estimate, sorted_values, quantile, rank_error):
    lower_rank = np.searchsorted(sorted_values, estimate)
    upper_rank = np.searchsorted(sorted_values, estimate, "right")
    assert lower_rank < upper_rank
    assert (
        lower_rank <= (quantile + rank_error) * len(sorted_values) + 1
        and upper_rank >= (quantile - rank_error) * len(sorted_values) - 1
    )


def test_approx_feature_bins(spark, data_dir):
    rows = read_table_rows(data_dir, "x_train")
    sorted_values = {
        name: np.sort([row[name] for row in rows]) for name in list(rows[0])[1:]
    }
    edges = exploration.approx_feature_bins(spark, data_dir).collect()
    assert len(edges) == 255 * len(sorted_values)
    for edge in edges:
        assert edge.n_rows == len(rows)
        assert_near_quantile(
            edge.edge, sorted_values[edge.feature], edge.k / 256, 0.001
        )


def test_approx_residual_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql(data_dir, f"FROM {USABLE_PREDICTIONS_SQL} ORDER BY error"):
        groups[row["run_id"], row["split"]].append(row["error"])
    quantiles = approx_residual_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 7 * len(groups)
    for quantile in quantiles:
        residuals = groups[quantile.run_id, quantile.split]
        assert quantile.n_rows == len(residuals)
        assert_near_quantile(
            quantile.residual, residuals, quantile.percent / 100, 0.002
        )


def test_approx_distinct_values(spark, data_dir):
    values = defaultdict(list)
    for row in brute_force.city_rows(data_dir):
        for name in LISTING_COLUMNS:
            elements = (
                brute_force.string_list(row[name])
                if name in LIST_COLUMNS
                else [row[name]]
            )
            for scope in (row["city"], "all"):
                values[scope, name] += [
                    value for value in elements if value is not None
                ]
    estimates = exploration.approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == len(values)
    for row in estimates:
        exact_count = len(set(values[row.scope, row.column_name]))
        assert row.n_values == len(values[row.scope, row.column_name])
        assert abs(row.approx_distinct - exact_count) <= 0.03 * exact_count


def assert_near_top(top_rows, counts, k):
    tolerance = counts.total() / 2000
    assert [rank for rank, *_ in top_rows] == list(range(1, min(k, len(counts)) + 1))
    assert top_rows == sorted(top_rows, key=lambda row: (-row[2], row[1]))
    omitted = counts - Counter({value: counts[value] for _, value, *_ in top_rows})
    for _, value, estimate, total in top_rows:
        assert total == counts.total() and abs(estimate - counts[value]) <= tolerance
        assert max(omitted.values(), default=0) <= counts[value] + 2 * tolerance


def test_approx_top_amenities(spark, data_dir):
    amenity_lists = (
        brute_force.string_list(row["amenities"])
        for row in brute_force.city_rows(data_dir)
    )
    counts = Counter(amenity for amenities in amenity_lists for amenity in amenities)
    assert_near_top(
        exploration.approx_top_amenities(spark, data_dir).collect(), counts, 50
    )


@pytest.mark.parametrize("size", [0, 3, 300_000])
def test_approx_top_values_with_long_tail_distribution(spark, size):
    df = spark.range(size).selectExpr("string(if(id % 3 = 0, id % 4, id)) AS word")
    counts = Counter(str(n % 4 if n % 3 == 0 else n) for n in range(size))
    assert_near_top(approx_top_values(df, "word", 10).collect(), counts, 10)
