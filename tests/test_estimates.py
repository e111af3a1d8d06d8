"""Tests that compare sketch estimates with exact values and evaluate models on holdout data."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tenderlens.jobs import amounts, first_release, signals
from tenderlens.jobs.inputs_sql import LAYER_CTES
from tests.support.compare import collect_as_map, run_sql
from tests.support.tables import cig, make_lot, vat, write_tables


def contracts(data_dir: str) -> list[dict]:
    derived_columns = (
        "left(cod_cpv, 2) AS division, coalesce(pub_year >= 2026, false) AS is_new"
    )
    return run_sql(data_dir, f"{LAYER_CTES} SELECT *, {derived_columns} FROM contracts")


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in contracts(data_dir):
        if row["importo_lotto"] is not None:
            groups[row["procedure_type"], row["pub_year"]].append(row["importo_lotto"])
    estimates = amounts.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.procedure_type, row.pub_year]
        assert row.lots == len(values) and row.p50 <= row.p90 <= row.p99
        for q, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (q + 0.005) * row.lots + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (q - 0.005) * row.lots - 1
            )


def test_approx_quantiles_stay_accurate_after_sketch_compression(spark, tmp_path):
    lots = [make_lot(number, importo_lotto=str(number)) for number in range(50_000)]
    (row,) = amounts.approx_amount_quantiles(
        spark, write_tables(tmp_path, lots=lots)
    ).collect()
    assert [row.p50, row.p90, row.p99] == pytest.approx(
        [25_000, 45_000, 49_500], abs=250
    )


def test_approx_distinct_counts_each_company_once_per_group(spark, data_dir):
    query = f"""{LAYER_CTES}
        SELECT coalesce(region_code, 'NONE') AS region, pub_year, count(*) AS n,
            count(DISTINCT company_id) AS companies
        FROM awards LEFT JOIN region_codes USING (sezione_regionale)
        WHERE company_id NOTNULL AND pub_year NOTNULL
        GROUP BY CUBE (region, pub_year) HAVING n > 0"""
    exact = {(row["region"], row["pub_year"]): row for row in run_sql(data_dir, query)}
    estimates = amounts.approx_distinct_recipients(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row.region, row.pub_year]
        assert row.awards == expected["n"]
        assert row.companies == pytest.approx(expected["companies"], rel=0.05, abs=2)


def test_cpv_model_beats_majority_class_baseline(spark, data_dir):
    titled = [row for row in contracts(data_dir) if row["oggetto_lotto"]]
    train_counts = Counter(
        row["division"] for row in titled if row["division"] and not row["is_new"]
    )
    predictions = first_release.predict_missing_cpv(spark, data_dir).collect()
    assert {row.cig: (row.subset, row.division) for row in predictions} == {
        row["cig"]: ("holdout" if row["division"] else "missing", row["division"])
        for row in titled
        if row["is_new"] or not row["division"]
    }
    assert all(row.predicted_division in train_counts for row in predictions)
    if train_counts.total() >= 2000:
        holdout = [row for row in predictions if row.subset == "holdout"]
        model_correct = sum(row.predicted_division == row.division for row in holdout)
        baseline_correct = sum(
            row.division == train_counts.most_common(1)[0][0] for row in holdout
        )
        assert (model_correct - baseline_correct) / len(holdout) >= 0.25


def test_amount_model_beats_median_baseline(spark, data_dir):
    priced = [row for row in contracts(data_dir) if (row["importo_lotto"] or 0) > 0]
    train_amounts = [row["importo_lotto"] for row in priced if not row["is_new"]]
    scored = first_release.expected_lot_amount(spark, data_dir).collect()
    holdout_cigs = [row["cig"] for row in priced if row["is_new"]]
    assert sorted(row.cig for row in scored) == sorted(holdout_cigs)
    for row in scored:
        assert 0 < row.expected_amount < math.inf
        assert row.ratio == pytest.approx(
            float(row.importo_lotto) / row.expected_amount
        )
    if len(train_amounts) >= 2000:
        median = statistics.median(train_amounts)
        baseline_error = sum(
            abs(math.log(row.importo_lotto / median)) for row in scored
        )
        assert sum(abs(math.log(row.ratio)) for row in scored) <= 0.85 * baseline_error


@pytest.mark.parametrize("trained", [False, True])
def test_holdout_lots_are_excluded_from_training(spark, tmp_path, trained):
    holdout_fields = {
        "anno_pubblicazione": "2026",
        "cod_cpv": "33000000",
        "importo_lotto": "9000",
    }
    lots = [make_lot(number, oggetto_lotto="?", **holdout_fields) for number in (1, 2)]
    lots += [
        make_lot(3, oggetto_lotto="strade", cod_cpv="45000000", importo_lotto="50")
    ] * trained
    data_dir = write_tables(tmp_path, lots=lots)
    predicted = signals.predict_missing_cpv(spark, data_dir, holdout_from=2026)
    divisions = collect_as_map(predicted, "cig", "predicted_division")
    predicted_amounts = collect_as_map(
        signals.expected_lot_amount(spark, data_dir, 2026), "cig", "expected_amount"
    )
    assert divisions == dict.fromkeys([cig(1), cig(2)], "45" if trained else None)
    assert predicted_amounts == dict.fromkeys(
        [cig(1), cig(2)], pytest.approx(50) if trained else None
    )


def test_peer_group_clusters_are_compact_and_converged(spark, data_dir):
    division_counts = defaultdict(Counter)
    for row in contracts(data_dir):
        if row["authority_id"] and row["division"]:
            division_counts[row["authority_id"]][row["division"]] += 1
    result = signals.authority_peer_groups(spark, data_dir).collect()
    assert sorted(row.authority_id for row in result) == sorted(division_counts)
    for row in result:
        assert row.lots == division_counts[row.authority_id].total()
        assert (row.peer_group is None) == (row.distance is None) == (row.lots < 10)
    clustered = [row for row in result if row.lots >= 10]
    if not clustered:
        return
    counts = (
        pd.DataFrame([division_counts[row.authority_id] for row in clustered])
        .fillna(0)
        .to_numpy()
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = np.array([row.peer_group for row in clustered])
    distances = np.array([row.distance for row in clustered])
    centroid_distances = {
        label: np.linalg.norm(profiles - profiles[labels == label].mean(axis=0), axis=1)
        for label in set(labels)
    }
    assert set(labels) <= set(range(8))
    assert distances == pytest.approx(
        [centroid_distances[label][i] for i, label in enumerate(labels)]
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.95
    )
    if len(clustered) >= 100:
        assert np.sum(distances**2) <= 0.6 * np.sum(
            (profiles - profiles.mean(axis=0)) ** 2
        )


def test_peer_groups_handle_fewer_profiles_than_clusters(spark, tmp_path):
    lots = [
        make_lot(n, cf_amministrazione_appaltante=vat(n // 10), cod_cpv="45000000")
        for n in range(29)
    ]
    result = signals.authority_peer_groups(spark, write_tables(tmp_path, lots=lots))
    assert collect_as_map(result, "authority_id", "distance") == {
        vat(0): 0,
        vat(1): 0,
        vat(2): None,
    }
