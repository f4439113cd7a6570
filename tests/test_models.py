"""Tests that evaluate the ML models against independently computed stay and patient metrics."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from careloom import HospitalSource, Warehouse
from careloom.analytics.plain_sql import READMISSIONS
from careloom.extracts.plain_sql import DATED_STAYS
from careloom.models import queries as models
from careloom.models.features import (
    ADMISSION_FEATURES,
    DISCHARGE_FEATURES,
    fit_category_encoder,
    prepare_model_stays,
    with_features,
)
from careloom.vocabulary.plain_sql import PATIENT_CONDITIONS
from tests.comparison import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.hospitals import SMALL_HOSPITAL, parse_date, write_source

SCORED_DISCHARGES = f"""
SELECT idpat, sej, readmitted FROM ({READMISSIONS})
WHERE end_date BETWEEN DATE '2024-01-01' AND (SELECT max(start_date) - 30 FROM ({DATED_STAYS}))
"""
SCORED_ADMISSIONS = f"""
SELECT idpat, sej, (end_date - start_date)::INT AS nights FROM ({DATED_STAYS})
WHERE start_date >= DATE '2024-01-01'
"""


def stay(sej, start_date, nights, born="1950-01-01"):
    return (
        "P",
        sej,
        parse_date(born),
        parse_date(start_date),
        parse_date(start_date) + timedelta(nights),
    )


def spread(condition_sets):
    """Return the sum of squared distances from L2-normalized indicator vectors to their centroid."""
    vector_sum = Counter()
    for conditions in condition_sets:
        vector_sum.update(dict.fromkeys(conditions, 1 / math.sqrt(len(conditions))))
    return len(condition_sets) - sum(
        component**2 for component in vector_sum.values()
    ) / len(condition_sets)


def test_readmission_model_meets_auc_and_calibration_targets_on_holdout(
    spark, data_dir, tmp_path
):
    source_dir = str(data_dir / "sf0.1")
    scores_df = models.readmission_risk_model(spark, source_dir, tmp_path)
    assert_matches_sql(scores_df.drop("risk"), source_dir, SCORED_DISCHARGES)
    readmitted, risk = map(
        np.array,
        zip(*collect_sorted_rows(scores_df, "readmitted", "risk"), strict=True),
    )
    auc = (np.sign(risk[readmitted][:, None] - risk[~readmitted]).mean() + 1) / 2
    assert auc >= 0.75
    assert abs(risk.mean() - readmitted.mean()) <= 0.03

    model_card = Warehouse(spark, tmp_path).read("readmission_risk_model").first()
    assert model_card.area_under_roc == pytest.approx(auc, abs=0.01)
    _, encoder, classifier = PipelineModel.load(model_card.model_path).stages
    assert model_card.converged and classifier.numFeatures == len(encoder.vocabulary)


def test_length_of_stay_model_beats_median_baseline_on_holdout(
    spark, sample_dir, tmp_path
):
    scores_df = models.length_of_stay_model(spark, sample_dir, tmp_path)
    assert_matches_sql(
        scores_df.drop("predicted_nights"), sample_dir, SCORED_ADMISSIONS
    )
    baseline_sql = f"SELECT median(end_date - start_date) FROM ({DATED_STAYS}) WHERE year(end_date) < 2024"
    ((median,),) = fetch_sql_rows(sample_dir, baseline_sql)
    nights, predicted = np.array(
        collect_sorted_rows(scores_df, "nights", "predicted_nights")
    ).T
    mae = np.abs(nights - predicted).mean()
    assert mae <= 0.8 * np.abs(nights - median).mean()
    model_card = Warehouse(spark, tmp_path).read("length_of_stay_model").first()
    assert model_card.mean_absolute_error == pytest.approx(mae)


def test_scoring_handles_missing_and_unseen_values(spark, messy_dir):
    scores_df = models.readmission_risk_model(spark, messy_dir)
    assert_matches_sql(scores_df.drop("risk"), messy_dir, SCORED_DISCHARGES)
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(scores_df, "risk"))


def test_length_of_stay_model_predicts_without_training_data(spark, tmp_path):
    source_dir = write_source(tmp_path, rss=[stay("S", "2024-02-01", 3)])
    ((nights,),) = collect_sorted_rows(
        models.length_of_stay_model(spark, source_dir), "predicted_nights"
    )
    assert 0 <= nights < math.inf


def test_features_do_not_leak_future_data(spark, tmp_path):
    def compute_features(scenario, rss, columns):
        source = HospitalSource(spark, write_source(tmp_path / scenario, rss=rss))
        stays_df = prepare_model_stays(source["rss"], [])
        features_df = with_features(stays_df, stays_df, source["rum"], source["diag"])
        return collect_sorted_rows(features_df.filter("sej = 'now'"), *columns)

    past_stay = stay("past", "2024-01-01", 4)
    current_stay = stay("now", "2024-02-01", 2)
    later_discharges = [
        stay("later", "2024-02-10", 9, born="1920-01-01"),
        stay("running", "2024-01-20", 99),
    ]
    baseline = compute_features("known", [past_stay, current_stay], DISCHARGE_FEATURES)
    assert (
        compute_features(
            "later", [past_stay, current_stay, *later_discharges], DISCHARGE_FEATURES
        )
        == baseline
    )
    assert compute_features("alone", [current_stay], DISCHARGE_FEATURES) != baseline
    longer_stay_rows = [past_stay, stay("now", "2024-02-01", 50)]
    assert compute_features("longer", longer_stay_rows, ADMISSION_FEATURES) == [
        baseline[0][: len(ADMISSION_FEATURES)]
    ]


@pytest.mark.parametrize("fixture", ["sample_dir", "messy_dir", "small_dir"])
def test_clusters_are_non_empty_and_reduce_sum_of_squares(
    spark, request, fixture, tmp_path
):
    source_dir = request.getfixturevalue(fixture)
    conditions_sql = f"SELECT idpat, list(condition_concept_id) FROM ({PATIENT_CONDITIONS}) GROUP BY idpat"
    conditions = {
        idpat: frozenset(concept_ids)
        for idpat, concept_ids in fetch_sql_rows(source_dir, conditions_sql)
    }
    assignments = collect_sorted_rows(
        models.patient_phenotype_clusters(spark, source_dir, tmp_path)
    )
    expected_counts = {idpat: len(profile) for idpat, profile in conditions.items()}
    assert {
        idpat: n_conditions for idpat, n_conditions, _ in assignments
    } == expected_counts

    cluster_profiles = defaultdict(list)
    for idpat, _, cluster in assignments:
        cluster_profiles[cluster].append(conditions[idpat])
    n_profiles = len(set(conditions.values()))
    assert sorted(cluster_profiles) == list(range(min(12, n_profiles)))
    assert (
        sum(len(set(profiles)) for profiles in cluster_profiles.values()) == n_profiles
    )
    assert sum(map(spread, cluster_profiles.values())) <= 0.92 * spread(
        conditions.values()
    )

    assert Warehouse(spark, tmp_path).read("phenotype_fit").first().converged
    top_conditions_df = (
        Warehouse(spark, tmp_path)
        .read("phenotype_clusters")
        .filter("condition_rank = 1")
    )
    for cluster, size, n_patients in collect_sorted_rows(
        top_conditions_df, "cluster_id", "cluster_size", "n_patients"
    ):
        counts = Counter(
            condition for profile in cluster_profiles[cluster] for condition in profile
        )
        assert (size, n_patients) == (
            len(cluster_profiles[cluster]),
            max(counts.values()),
        )


def test_patients_with_identical_conditions_form_single_cluster(spark, tmp_path):
    identical_diagnoses = [(idpat, "S", "DP", "A001") for idpat in ("P1", "P2")]
    source_dir = write_source(
        tmp_path, **SMALL_HOSPITAL | {"diag": identical_diagnoses}
    )
    assignments_df = models.patient_phenotype_clusters(spark, source_dir)
    assert collect_sorted_rows(assignments_df) == [("P1", 1, 0), ("P2", 1, 0)]


def test_encoder_assigns_one_dimension_per_category(spark):
    categories_df = spark.range(50_000).selectExpr("array(string(id)) AS categories")
    encoded_df = fit_category_encoder(
        categories_df, "categories", "features"
    ).transform(categories_df)
    assert len(encoded_df.first().features) == 50_000


@pytest.mark.parametrize(
    ("query", "report"),
    [
        (models.length_of_stay_model, "length_of_stay_model"),
        (models.patient_phenotype_clusters, "phenotype_fit"),
    ],
)
def test_fit_reports_non_convergence_at_max_iterations(
    spark, data_dir, tmp_path, caplog, query, report
):
    query(spark, str(data_dir / "sf0.001"), tmp_path, max_iterations=2)
    assert collect_sorted_rows(
        Warehouse(spark, tmp_path).read(report), "n_iterations", "converged"
    ) == [(2, 0)]
    assert "not converged" in caplog.text
