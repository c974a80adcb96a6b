from __future__ import annotations

import datetime as dt
import glob
import os

from compare import assert_same, duck
from pyspark.sql import functions as F

from sylva.operators import reviews
from sylva.plans import review
from sylva.sources.tables import REVIEWS, THESES


def _t(days):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=days)


def _theses(spark):
    # made-up records: two share a generic title, two share a DOI in different case
    rows = [
        (1, "A-x.csv", 1, "Generic", None, None, None, None, None, "10.5555/A", None, _t(0)),
        (2, "A-x.csv", 2, "Generic", None, None, None, None, None, None, None, _t(0)),
        (3, "A-x.csv", 3, "Unique", None, None, None, None, None, " 10.5555/a ", None, _t(0)),
        (4, "A-x.csv", 4, "Other", None, None, None, None, None, None, None, _t(0)),
        (4, "A-x.csv", 4, "Other", None, None, None, None, None, None, None, _t(0)),
    ]
    return spark.createDataFrame(rows, THESES)


def _reviews(spark):
    rows = [
        (10, 4, None, None, " eee", "ann", 1, _t(1)),
        (11, 4, None, None, "OTHER ", "bob", 1, _t(2)),
        (12, None, "Generic", "10.5555/a", "other", "ann", 2, _t(3)),
        (13, None, "Generic", None, "EEE", "bob", 2, _t(3)),
        (14, None, "Nothing", "10.9/none", "eee", "bob", 2, _t(4)),
        (15, 4, None, None, "maybe", "cid", 3, _t(9)),
        (16, 4, None, None, None, "cid", 3, _t(9)),
        (17, 3, None, None, "eee", "ann", 3, _t(3)),
    ]
    return spark.createDataFrame(rows, REVIEWS)


def test_naming_rules(spark):
    named = reviews.named_reviews(_reviews(spark), _theses(spark))
    got = sorted((r.review_id, r.rec_id) for r in named.collect())
    # 12 names both DOI matches (1 and 3), 13 falls back to the shared title,
    # 14 matches neither DOI nor title, 15 and 16 are not valid verdicts
    assert got == [(10, 4), (11, 4), (12, 1), (12, 3), (13, 1), (13, 2), (17, 3)]


def test_current_verdicts_and_conflicts(spark):
    named = reviews.named_reviews(_reviews(spark), _theses(spark))
    cur = {r.rec_id: (r.verified_category, r.review_id, r.n_reviews) for r in reviews.current_verdicts(named).collect()}
    assert cur[4] == ("other", 11, 2)
    # reviews 12 and 17 of record 3 share a time: the greater review id wins
    assert cur[3] == ("EEE", 17, 2)
    assert cur[1] == ("EEE", 13, 2)
    conf = {r.rec_id: (r.n_eee, r.n_other, r.reviewers) for r in reviews.conflicts(named).collect()}
    assert conf[4] == (1, 1, ["ann", "bob"])
    agree = {(r.reviewer_a, r.reviewer_b): r for r in reviews.reviewer_agreement(named).collect()}
    ab = agree[("ann", "bob")]
    assert ab.n_shared == 2 and ab.n_agree == 0 and ab.agreement == 0.0


def test_review_queries_match_sql(spark, tables_dir):
    con = duck(tables_dir)
    assert_same(review.current_review_labels(spark, tables_dir), con, review.CURRENT_REVIEW_LABELS_SQL)
    assert_same(review.review_conflicts(spark, tables_dir), con, review.REVIEW_CONFLICTS_SQL)
    assert_same(review.reviewer_agreement(spark, tables_dir), con, review.REVIEWER_AGREEMENT_SQL)
    assert_same(review.override_labels(spark, tables_dir), con, review.OVERRIDE_LABELS_SQL)
    assert_same(review.round_progress(spark, tables_dir), con, review.ROUND_PROGRESS_SQL)


def test_review_queue_files_keep_review_order(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "queues")
    review.write_review_queues(spark, tables, out)
    expected = review.review_queues(spark, tables)
    for q in ("confident", "uncertain"):
        files = glob.glob(os.path.join(out, q, "part-*.csv"))
        assert len(files) == 1
        got = []
        for f in files:
            # a multi-line read keeps a file in one partition, in file order
            part = spark.read.option("header", True).option("multiLine", True).option("escape", "\\").csv(f)
            got += [int(r.rec_id) for r in part.select("rec_id").collect()]
        want = [r.rec_id for r in expected.where(F.col("queue") == q).select("rec_id").collect()]
        assert got == want


def test_reviews_of_a_shared_title_are_reduced_before_they_meet_its_records(spark):
    # made up: 300 records and 300 reviews share a title, which are 90,000 pairs
    theses = spark.range(300).selectExpr("id rec_id", "string(null) doi", "'Generic' title")
    revs = spark.range(300).selectExpr(
        "id review_id", "bigint(null) rec_id", "'Generic' title", "string(null) doi", "if(id % 3 = 0, 'eee', 'other') verified_category",
        "'ann' reviewer", "int(id % 2 + 1) review_round", "timestamp_seconds(id) reviewed_at",
    )
    per_round = reviews.named_reviews(revs, theses, ("review_round",))
    assert per_round.count() == 600
    want, got = (
        sorted(map(tuple, reviews.current_verdicts(named).collect())) for named in (reviews.named_reviews(revs, theses), per_round)
    )
    assert want == got and got[0][1:3] == ("other", 299) and got[0][-1] == 300
    weak = theses.selectExpr("rec_id", "if(rec_id < 100, 'EEE', null) category")
    progress = reviews.round_progress(per_round, weak, revs.select("review_round")).orderBy("review_round").collect()
    assert [tuple(r) for r in progress] == [(1, 300, 0, 0.0, 300), (2, 300, 0, 0.0, 300)]


def test_training_grows_by_the_latest_verdict_up_to_each_round(spark, monkeypatch):
    # made up: 200 ambiguous records and 200 reviews share a title, which are 40,000 pairs
    from sylva.plans import labelling, review, training

    theses = spark.range(200).selectExpr("id rec_id", "string(null) doi", "'Generic' title")
    revs = spark.range(200).selectExpr(
        "id review_id", "bigint(null) rec_id", "'Generic' title", "string(null) doi", "if(id < 100, 'eee', 'other') verified_category",
        "'ann' reviewer", "if(id < 100, 1, 2) review_round", "timestamp_seconds(id) reviewed_at",
    )
    texts = "'x' institution", "'ambiguous' label_status", "string(null) category", "'t' combined_text", "'Generic' title", "'a' abstract"
    weak = theses.selectExpr("rec_id", *texts)
    kept = []
    monkeypatch.setattr(review, "all_reviews", lambda *_: revs)
    monkeypatch.setattr(review.tables, "theses", lambda *_: theses)
    monkeypatch.setattr(labelling, "weak_labelled", lambda *_, **__: weak)
    monkeypatch.setattr(training, "stored_split", lambda *_: weak.where("rec_id = 0").selectExpr("*", "'train' split"))
    monkeypatch.setattr(review, "materialise", lambda df: kept.append(df.localCheckpoint()) or kept[-1])
    first, second = review.grown_training(spark, "", [1, 2])
    assert kept[0].count() == 400  # a row per record and round
    for rows, verdict in ((first, "EEE"), (second, "other")):
        assert rows.where("origin = 'review'").groupBy("category").count().collect() == [(verdict, 199)]


def test_ambiguous_records_are_scored_once_for_all_queues(spark, monkeypatch):
    from pyspark.sql.types import DoubleType

    from sylva.plans import labelling, training

    # made up: 100 ambiguous records; the stand-in for the model counts the records that it scores
    scored = spark.sparkContext.accumulator(0)

    def prob(rec_id):
        scored.add(1)
        return rec_id / 100

    weak = spark.range(100).selectExpr(
        "id rec_id", "'x' institution", "'t' title", "'a' abstract", "'t a' combined_text", "false is_geo", "false is_social", "'ambiguous' label_status"
    )
    monkeypatch.setattr(labelling, "weak_labelled", lambda *_, **__: weak)
    monkeypatch.setattr(training, "saved_model", lambda *_: None)
    monkeypatch.setattr(review, "score", lambda _, docs: docs.withColumn("prob_eee", F.udf(prob, DoubleType())("rec_id")))
    queues = review.review_queues(spark, "").collect()
    assert len(queues) == scored.value == 100
