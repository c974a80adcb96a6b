"""Classification reports on small hand-made scores."""

from __future__ import annotations

import pytest

from sylva.operators import model, reports


@pytest.fixture(scope="module")
def scored(spark):
    # made-up scores at the edges of the cut-offs
    rows = [(1, "A", 2020, 0.8), (2, "A", 2020, 0.2), (3, "A", None, 0.5), (4, "B", 2021, 0.500001), (5, None, 2021, 1.0)]
    found = spark.createDataFrame(rows, "rec_id long, institution string, year int, prob_eee double")
    return found.withColumn("category", model.predicted(found["prob_eee"]))


@pytest.fixture(scope="module")
def truth(spark, scored):
    verdicts = [(1, "EEE"), (2, "other"), (3, "EEE"), (4, "other"), (99, "EEE")]
    return reports.joined_truth(scored, spark.createDataFrame(verdicts, "rec_id long, verified_category string"))


def test_class_summary_and_trend(scored):
    rows = sorted((r.n, r.n_eee, r.n_other, round(r.pct_eee, 1)) for r in reports.class_summary(scored).collect())
    assert rows == [(1, 1, 0, 100.0), (1, 1, 0, 100.0), (3, 1, 2, 33.3), (5, 3, 2, 60.0)]
    trend = {(r.institution, r.year): r.share_eee for r in reports.eee_share_trend(scored).collect()}
    assert trend == {("A", 2020): 0.5, ("A", None): 0.0, ("B", 2021): 1.0, (None, 2021): 1.0}


def test_confusion_and_metrics(spark, truth):
    cells = {(r.truth, r.predicted): r.n for r in reports.confusion(truth, spark).collect()}
    assert cells == {("EEE", "EEE"): 1, ("EEE", "other"): 1, ("other", "EEE"): 1, ("other", "other"): 1}
    assert [r.n for r in reports.confusion(truth.limit(0), spark).collect()] == [0] * 4
    found = model.binary_metrics(truth.withColumn("label", model.label_column(truth["truth"])), "prob_eee", "label", []).first()
    assert (found.n, found.accuracy, found.kappa, found.sensitivity, found.specificity, found.roc_auc) == (4, 0.5, 0.0, 0.5, 0.5, 0.75)


def test_thresholds_and_calibration(spark, scored, truth):
    sweep = {r.threshold: r for r in reports.threshold_sweep(truth, spark).collect()}
    assert len(sweep) == 19 and (sweep[0.5].tp, sweep[0.5].fp, sweep[0.8].tp, sweep[0.85].precision) == (2, 1, 1, None)
    assert [r.custom_class for r in reports.apply_threshold(scored, 0.8).orderBy("rec_id").collect()] == ["EEE", "other", "other", "other", "EEE"]
    bins = {r.bin: (r.n, r.share_eee) for r in reports.calibration_bins(truth).collect()}
    assert bins == {8: (1, 1.0), 2: (1, 0.0), 5: (2, 0.5)}


def test_review_queues_at_their_limits(spark):
    rows = [(i, None, "t", None, p, False, False) for i, p in enumerate([0.8, 0.2, 0.20001, 0.5, 0.79999, 1.0])]
    found = spark.createDataFrame(
        rows, "rec_id long, institution string, title string, abstract string, prob_eee double, is_geo boolean, is_social boolean"
    )
    queues = {r.rec_id: (r.queue, r.predicted_class) for r in reports.review_queues(found).collect()}
    assert queues == {
        0: ("confident", "EEE"), 1: ("confident", "other"), 2: ("uncertain", "other"),
        3: ("uncertain", "other"), 4: ("uncertain", "EEE"), 5: ("confident", "EEE"),
    }
