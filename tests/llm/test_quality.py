import numpy as np
import pytest
from pyspark.sql.functions import avg

from careloom.llm import queries
from careloom.llm.corpus import read_table
from careloom.llm.pu_learning import (
    estimate_prior,
    compute_loss_sums,
    minimise_max_risk,
    compute_pu_risks,
)
from careloom.llm.quality import keep_good_documents, train_quality_model
from careloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
)


def test_text_statistics_match_hand_computed_values():
    rows = compute_text_statistics(["other", "AB ab cdef.\n\n#1\n#1", ""])
    stats = dict(zip(STATISTICS, rows[1], strict=True))
    assert stats["upper_case_share"] == pytest.approx(2 / 8)
    assert stats["symbol_share"] == pytest.approx(2 / 19)
    assert stats["stutter_share"] == pytest.approx(2 / 5)
    assert stats["repeated_line_share"] == pytest.approx(1 / 3)
    assert stats["open_line_share"] == pytest.approx(2 / 3)
    assert not rows[2].any()


@pytest.mark.parametrize("prior", [0.4, 0.9], ids=["unbiased risk", "clipped risk"])
def test_fit_minimises_the_non_negative_risk(prior):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 2)) + np.repeat([[2], [-2]], 200, axis=0)
    unlabelled = np.column_stack([np.ones(400), features])
    positives = unlabelled[:60]

    def compute_reference_risk(weights):
        def logistic_loss(rows, sign):
            return np.logaddexp(0, -sign * rows @ weights).mean()

        negative_class_risk = logistic_loss(unlabelled, -1) - prior * logistic_loss(
            positives, -1
        )
        l2_penalty = np.array([0.0001, 0.01, 0.01]) @ weights**2 / 2
        return (
            prior * logistic_loss(positives, 1)
            + max(0, negative_class_risk)
            + l2_penalty
        )

    def compute_risks(weights):
        means = (
            compute_loss_sums(rows, weights) / len(rows)
            for rows in (positives, unlabelled)
        )
        return compute_pu_risks(*means, weights, prior, 0.01)

    weights, _, converged = minimise_max_risk(compute_risks, 3, 1e-9, 100)
    assert converged and not minimise_max_risk(compute_risks, 3, 1e-9, 2)[2]
    assert max(risk.value for risk in compute_risks(weights)) == pytest.approx(
        compute_reference_risk(weights)
    )
    perturbed_weights = weights + rng.normal(scale=0.05, size=(300, 3))
    assert compute_reference_risk(weights) <= min(
        map(compute_reference_risk, perturbed_weights)
    )


def test_estimates_prior_from_positive_only_bins():
    positives = np.array([0.7, 0.3, 0.0])
    negatives = np.array([0.0, 0.5, 0.5])
    estimate = estimate_prior(positives, 0.6 * positives + 0.4 * negatives, 10_000)
    assert 0.58 < estimate < 0.6


def test_rejects_low_quality_documents_without_negative_labels(spread_out):
    clean_rows = [(n, generate_prose(n, 40 + n % 200)) for n in range(400)]
    low_quality_rows = [(n, generate_low_quality_text(n)) for n in range(400, 550)]
    docs_df = make_documents_df(
        spread_out, clean_rows + low_quality_rows + make_edge_case_rows()
    )
    trusted_df = make_documents_df(
        spread_out, clean_rows[::2] + clean_rows[:1] + [(None, ""), (-1, "")]
    )
    model, scores_df = train_quality_model(docs_df, trusted_df)
    assert model.converged and model.prior == pytest.approx(400 / 550, abs=0.05)

    scored_rows = collect_sorted_rows(scores_df)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [score >= 0.3 for _, score in scored_rows[:550]] == [True] * 400 + [
        False
    ] * 150
    filtered_df = keep_good_documents(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scored_rows if score >= 0.3
    ]
    assert (
        collect_sorted_rows(train_quality_model(docs_df.repartition(7), trusted_df)[1])
        == scored_rows
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rejects_nothing_without_trusted_documents(spark, rows):
    _, scores_df = train_quality_model(
        make_documents_df(spark, rows), make_documents_df(spark, [])
    )
    assert collect_sorted_rows(scores_df, "score") == [(0.5,)] * len(rows)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_df = scores_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("held_out")
    acceptance_rates = dict(
        collect_sorted_rows(held_out_df.groupBy("quality").agg(avg("predicted")))
    )
    assert acceptance_rates[0] < 0.1 and acceptance_rates[1] > 0.98
    assert held_out_df.join(
        queries.trusted_documents(spark, sample_dir), "doc_id"
    ).isEmpty()
