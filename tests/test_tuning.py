"""The grid search against separate fits, and folds that hold out whole groups."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sylva.operators import model, sampling, tuning

GRID = [(0.001, 0.0), (0.02, 0.5), (0.05, 1.0), (5.0, 1.0)]


@pytest.fixture(scope="module")
def folds(spark):
    """Texts made up for the test: field words are more frequent in records of their class."""
    rng = np.random.default_rng(11)
    field = {"EEE": ["forest", "river", "species", "soil"], "other": ["market", "novel", "engine", "court"]}
    common = [f"word{i}" for i in range(30)]
    rows = []
    for i in range(240):
        category = "EEE" if i % 3 else "other"
        likely = field[category] if rng.random() < 0.85 else field["other" if category == "EEE" else "EEE"]
        rows.append((i, category, i % 4 + 1, " ".join([*rng.choice(common, 12), *rng.choice(likely, 2)])))
    return spark.createDataFrame(rows, "rec_id long, category string, fold int, combined_text string").cache()


def test_joint_fits_equal_separate_ones(spark, folds, monkeypatch):
    monkeypatch.setattr(tuning, "TOLERANCE", 1e-9)
    scores = tuning.held_out_scores([folds, folds.where("rec_id < 160")], GRID)
    joint = {(r["grid"], r["set"], r["fold"]): r["probs"] for r in scores.groupBy("grid", "set", "fold").agg(F.sort_array(F.collect_list("prob")).alias("probs")).collect()}
    assert len(joint) == len(GRID) * 2 * 4
    for point, fold in [(0, 1), (1, 2), (2, 4)]:
        stages, _ = tuning.fit_feature_stages(folds.where(F.col("fold") != fold))
        train, held = (tuning.PipelineModel(stages).transform(folds.where(rows).withColumn("label", model.label_column(F.col("category")))) for rows in (F.col("fold") != fold, F.col("fold") == fold))
        alone = model.estimator(*GRID[point], tolerance=1e-9).fit(train.select("label", "features")).transform(held)
        probs = sorted(r[0] for r in alone.select(vector_to_array("probability")[1]).collect())
        assert np.allclose(joint[point, 0, fold], probs, atol=2e-3)


def test_more_steps_leave_the_search_as_it_is(folds):
    found, longer = (tuning.tune(folds, GRID, max_iter=steps).collect() for steps in (model.MAX_ITER, 3 * model.MAX_ITER))
    ranked = [sorted(rows, key=lambda r: (-r["mean_roc_auc"], -r["penalty"])) for rows in (found, longer)]
    assert [r["penalty"] for r in ranked[0]] == [r["penalty"] for r in ranked[1]]
    assert [r["penalty"] for r in found if r["is_best"]] == [ranked[0][0]["penalty"]]
    assert ranked[0][0]["mean_roc_auc"] > 0.8 and ranked[0][-1]["mean_roc_auc"] == 0.5  # the last penalty leaves no term


def test_classifier_of_the_corpus_reaches_its_floor(spark, data_root):
    from sylva.plans import training

    best = tuning.tune(training.stored_folds(spark, f"{data_root}/sf0.01"), [(0.02, 0.2), (0.3, 0.2)]).where("is_best").first()
    assert best["mean_roc_auc"] >= 0.9


def test_simplest_model_near_the_best(spark):
    rows = [(0.1, 0.0, 0.90, 0.02), (0.2, 0.5, 0.89, 0.02), (0.2, 0.6, 0.885, 0.5), (1.0, 0.0, 0.87, 0.001), (2.0, 0.0, None, None)]
    points = spark.createDataFrame(rows, "penalty double, mixture double, mean_roc_auc double, error double")
    assert tuning.simplest_near_best(points) == (0.2, 0.6)
    assert tuning.simplest_near_best(points.where("penalty = 2.0")) is None


def test_group_folds_hold_out_whole_groups(spark):
    rows = [(i, "EEE" if i % 2 else "other", f"{i % 2}-{i % (6 if i % 2 else 10)}") for i in range(300)]
    df = spark.createDataFrame(rows, "rec_id long, category string, department string")
    found = sampling.group_folds(df, "category", "department", 5)
    assert found.count() == 300 and {r[0] for r in found.select("fold").distinct().collect()} == {1, 2, 3}
    assert found.groupBy("department").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    assert found.groupBy("fold").agg(F.count_distinct("category").alias("n")).where("n < 2").count() == 0
    assert sampling.group_folds(df.where("department = '1-1'"), "category", "department", 5).where("fold > 1").count() == 0
    assert sampling.group_folds(df.limit(0), "category", "department", 5).count() == 0


def test_fits_in_tasks_equal_distributed_ones(folds, monkeypatch):
    monkeypatch.setattr(tuning, "TOLERANCE", 1e-9)

    def probs() -> list[float]:
        return [r["prob"] for r in tuning.held_out_scores([folds], GRID[:3]).orderBy("grid", "fold", "prob").collect()]

    in_tasks = probs()
    monkeypatch.setattr(tuning, "TASK_VALUES", 0)
    assert len(in_tasks) == 3 * 240 and np.allclose(in_tasks, probs(), atol=2e-3)


def test_a_larger_grid_needs_no_more_jobs(spark, folds):
    def jobs_so_far() -> int:
        group = f"count-{uuid.uuid4()}"
        spark.sparkContext.setJobGroup(group, "numbers the next job")
        spark.sparkContext.parallelize([1], 1).count()
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    marks = [jobs_so_far()]
    for grid in (GRID[:1], [(penalty, mixture) for penalty in (0.01, 0.1, 1.0) for mixture in (0.0, 0.5, 1.0)]):
        tuning.held_out_scores([folds], grid)
        marks.append(jobs_so_far())
    assert marks[2] - marks[1] <= marks[1] - marks[0] + 5
