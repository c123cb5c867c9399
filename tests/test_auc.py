"""Tests for exact and approximate AUC against reference implementations."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.comparing import read_csv_parts, run_sql
from vouchercast.operators.significance import compare_aucs
from vouchercast.plans import scores, scores_sql
from vouchercast.sources.reports import report_table

# Monotonic transforms of [0, 1] that produce clustered, spread-out or tied scores.
SCORE_DISTRIBUTIONS = {
    "even": lambda x: x,
    "tied": lambda x: round(x, 1),
    "crowded": lambda x: 0.5 + x * 1e-13,
    "saturated": lambda x: 1 - (1 - x) ** 20,
    "tiny": lambda x: x**900,
    "constant": lambda x: 0.25,
}


def make_scored_rows(count):
    rand = random.Random(3).random
    samples = [(x, int(rand() < x**2)) for x in (rand() for _ in range(count))]
    return [
        (name, transform(x), label)
        for name, transform in SCORE_DISTRIBUTIONS.items()
        for x, label in samples
    ]


@pytest.mark.parametrize("name", ["sample_campaign", "odd_campaign"])
def test_approx_auc_is_within_tolerance_and_counts_are_exact(spark, request, name):
    campaign = request.getfixturevalue(name)
    exact_rows = run_sql(
        f"FROM ({scores_sql.SCORE_AUC}) WHERE receipts > 0", campaign
    ).to_pylist()
    assert {
        row[0]: row[1:] for row in scores.approx_score_auc(spark, campaign).collect()
    } == {
        row["model_name"]: (
            row["receipts"],
            row["positives"],
            approx(row["auc"], abs=0.005),
        )
        for row in exact_rows
    }


def test_blended_submission_contains_only_receipts_scored_by_all_three_models(
    spark, odd_campaign, tmp_path
):
    blended_rows = scores.blend_scores(spark, odd_campaign, str(tmp_path)).collect()
    submission_pdf = read_csv_parts(tmp_path / "blended_submission", header=None)
    complete_rows = [
        (*row[:3], row.blend_three)
        for row in blended_rows
        if None not in (row.prob_a, row.prob_b, row.prob_c)
    ]
    assert 0 < len(complete_rows) < len(blended_rows)
    assert sorted(submission_pdf.itertuples(index=False, name=None)) == sorted(
        complete_rows
    )


def test_auc_significance_matches_brute_force_pairwise_comparison(spark, eager_salting):
    rng = np.random.default_rng(1)
    labels = np.append([1, 0, 0], rng.integers(0, 2, 300))
    good_scores = dict(enumerate((rng.random(len(labels)) + labels * 0.5).round(1) / 2))
    scores_by_model = {
        "good": good_scores,
        "twin": {receipt: score / 2 for receipt, score in good_scores.items()},
        "Tied": dict.fromkeys(range(100, 303), 0.5),
        "ünsure": dict(enumerate(rng.random(200))),
        "one positive": {0: 0.9, 1: 0.2, 2: 0.9},
        "no positive": {1: 0.0, 2: 1.0},
    }
    expected = []
    for model_a, model_b in combinations(sorted(scores_by_model), 2):
        if shared_ids := sorted(
            scores_by_model[model_a].keys() & scores_by_model[model_b].keys()
        ):
            is_positive = labels[shared_ids] == 1
            score_arrays = (
                np.array([scores_by_model[name][receipt] for receipt in shared_ids])
                for name in (model_a, model_b)
            )
            wins_a, wins_b = (
                (np.sign(probs[is_positive, None] - probs[~is_positive]) + 1) / 2
                for probs in score_arrays
            )
            aucs = (wins_a.mean(), wins_b.mean()) if wins_a.size else (None, None)
            std_error = None
            if min(wins_a.shape) > 1:
                std_error = (
                    sum(
                        diffs.var(ddof=1) / len(diffs)
                        for diffs in map((wins_a - wins_b).mean, (0, 1))
                    )
                    ** 0.5
                )
            is_significant = std_error is not None and bool(
                abs(aucs[0] - aucs[1]) > 1.96 * std_error
            )
            expected.append(
                approx(
                    (
                        model_a,
                        model_b,
                        len(shared_ids),
                        is_positive.sum(),
                        *aucs,
                        std_error,
                        is_significant,
                    )
                )
            )
    rows = [
        (name, n, 1, 1, score, labels[n])
        for name, probs in scores_by_model.items()
        for n, score in probs.items()
    ]
    schema = "model_name string, user_id bigint, coupon_id bigint, date_received int, prob double, label int"
    actual = sorted(
        map(tuple, compare_aucs(report_table(spark, rows, schema)).collect())
    )
    assert actual == expected and {row[-1] for row in actual} == {True, False}
