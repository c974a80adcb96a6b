"""Fitting, saving, loading and applying the classifier on texts made up for the test."""

from __future__ import annotations

import shutil

import pytest
from compare import spark_rows
from pyspark.ml import PipelineModel

from sylva.operators import model
from sylva.plans import refresh, review, training

FIELD = {"EEE": ["forest", "river", "species"], "other": ["market", "novel", "engine"]}


@pytest.fixture(scope="module")
def split(spark):
    rows = []
    for i in range(120):
        category = "EEE" if i % 2 else "other"
        words = FIELD[category]
        text = f"study of {words[i % 3]} and {words[(i + i // 3) % 3]} in region {i % 7}"
        rows.append((i, category, text, "test" if i % 5 == 0 else "train"))
    return spark.createDataFrame(rows, "rec_id long, category string, combined_text string, split string").cache()


@pytest.fixture(scope="module")
def store(spark, split, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    return folder, training.fit_and_save(spark, split, 0.01, 0.5, folder).first()


def test_metadata_describes_the_model(store):
    _, row = store
    assert (row.n_train, row.n_test, row.n_train_eee, row.n_train_other, row.penalty, row.mixture) == (96, 24, 48, 48, 0.01, 0.5)
    assert (row.test_accuracy, row.test_roc_auc, row.test_sensitivity, row.test_specificity) == (1.0, 1.0, 1.0, 1.0)
    # "of", "and", "in" are stop words
    assert row.vocabulary_size == len(["study", "region", *"0123456", *FIELD["EEE"], *FIELD["other"]])


def test_saved_model_scores_new_texts(spark, store):
    loaded = PipelineModel.load(f"{store[0]}/pipeline")
    texts = [(1, "Forest, RIVER"), (2, "the novel market"), (3, ""), (4, "unheard-of words"), (5, None)]
    clean = spark.createDataFrame([(i, text, None) for i, text in texts], "rec_id long, title string, abstract string")
    found = {r.rec_id: (r.prob_eee, r.category) for r in training.score_clean(loaded, clean).collect()}
    assert found[1][1] == "EEE" and found[2][1] == "other"
    assert found[1][0] > 0.9 > 0.1 > found[2][0] and found[3] == found[4] == found[5]


def test_top_terms_of_each_direction(spark, store):
    terms = training.top_terms_of(spark, PipelineModel.load(f"{store[0]}/pipeline"), top=3).collect()
    for direction, words in FIELD.items():
        ranked = sorted((r["rank"], abs(r.coefficient), r.term) for r in terms if r.direction == direction)
        assert {term for _, _, term in ranked} == set(words) and ranked[0][0] == 1
        assert [size for _, size, _ in ranked] == sorted((size for _, size, _ in ranked), reverse=True)
        assert all((r.coefficient > 0) == (direction == "EEE") for r in terms if r.direction == direction)


def test_predicted_class_needs_more_than_half(spark):
    probs = spark.createDataFrame([(0.5,), (0.500001,), (0.2,)], "p double")
    assert [r[0] for r in probs.select(model.predicted(probs["p"])).collect()] == ["other", "EEE", "other"]


def test_refresh_replaces_the_institutions_it_finds(spark, data_root, tmp_path, monkeypatch):
    def score(_, clean):
        return clean.selectExpr("*", "rec_id % 2 / 1D prob_eee", "if(rec_id % 2 = 1, 'EEE', 'other') category")

    monkeypatch.setattr(PipelineModel, "load", lambda _: None)
    monkeypatch.setattr(training, "score_clean", score)
    tables, out = tmp_path / "tables", str(tmp_path / "classified")
    tables.mkdir()
    for name in ["theses", "institutions"]:
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tables / f"{name}.parquet")
    scored = score(None, training.cleaning.clean_theses(spark, str(tables)))
    columns = refresh.SCORED_SCHEMA.fieldNames()
    expected = spark_rows(scored, columns)
    for _ in range(2):  # a second run leaves the table unchanged
        counts = {r.institution: (r.n, r.n_eee + r.n_other) for r in refresh.refresh(spark, str(tables), "any model", out).collect()}
        assert spark_rows(refresh.classified_table(spark, out), columns) == expected
        assert counts.pop(None) == (len(expected), len(expected)) == tuple(map(sum, zip(*counts.values())))
    (tmp_path / "classified" / "_stopped" / "institution=X").mkdir(parents=True)  # what a job stopped midway leaves
    assert refresh.classified_table(spark, out).count() == len(expected)


def test_uncertain_queue_leaves_out_reviewed_records(spark, monkeypatch):
    scored = spark.range(101).selectExpr(
        "id rec_id", "'A' institution", "'t' title", "'a' abstract", "id / 100 prob_eee", "false is_geo", "false is_social"
    )
    monkeypatch.setattr(review, "ambiguous_scored", lambda *_: scored)
    monkeypatch.setattr(review, "named_reviews", lambda *_: spark.createDataFrame([(30,), (30,), (50,), (90,)], "rec_id long"))
    queues = {r.rec_id: r.queue for r in review.review_queues(spark, "").collect()}
    assert queues == {i: "uncertain" if 20 < i < 80 else "confident" for i in range(101)}
    assert sorted(r.rec_id for r in review.unreviewed_uncertain(spark, "").collect()) == [i for i in range(21, 80) if i not in (30, 50)]
