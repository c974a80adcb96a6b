from __future__ import annotations

from compare import assert_same, duck, spark_rows
from pyspark.sql import Row
from pyspark.sql import functions as F

from sylva.functions import text
from sylva.plans import cleaning


def test_clean_theses_matches_sql(spark, tables_dir):
    assert_same(cleaning.clean_theses(spark, tables_dir), duck(tables_dir), cleaning.CLEAN_THESES_SQL)


def test_latest_records_matches_sql(spark, tables_dir):
    assert_same(cleaning.latest_records(spark, tables_dir), duck(tables_dir), cleaning.LATEST_RECORDS_SQL)


def test_drop_report_matches_sql_and_law(spark, tables_dir):
    df = cleaning.clean_drop_report(spark, tables_dir)
    assert_same(df, duck(tables_dir), cleaning.CLEAN_DROP_REPORT_SQL)
    for r in df.collect():
        assert r.raw_rows == r.repeated_rows + r.dropped_degree + r.kept


def test_validate_matches_sql(spark, tables_dir):
    assert_same(cleaning.validate_records(spark, tables_dir), duck(tables_dir), cleaning.VALIDATE_RECORDS_SQL)


def test_unmatched_and_reharvest_match_sql(spark, tables_dir):
    con = duck(tables_dir)
    assert_same(cleaning.unmatched_institutions(spark, tables_dir), con, cleaning.UNMATCHED_INSTITUTIONS_SQL)
    assert_same(cleaning.reharvest_changes(spark, tables_dir), con, cleaning.REHARVEST_CHANGES_SQL)


def test_author_and_year_rules(spark):
    rows = [
        Row(authors="(Fall 2023) Hill, Sara", pub_date=None),
        Row(authors=" (2023-05) Hill, Sara M.", pub_date="2021"),
        Row(authors="Hill, Sara|Department of Biology", pub_date="Fall 2020"),
        Row(authors="Hill, Sara; Supervisor Name", pub_date="2019-05-14"),
        Row(authors="  Hill,Sara.. ", pub_date=None),
        Row(authors="Sara Hill", pub_date=None),
        Row(authors=None, pub_date=None),
    ]
    df = spark.createDataFrame(rows, "authors string, pub_date string").select(
        text.strip_date_prefix(F.col("authors")).alias("author"),
        text.record_year(F.col("pub_date"), F.col("authors")).alias("year"),
    )
    got = [(r.author, r.year) for r in df.select("author", "year").collect()]
    names = [
        r[0]
        for r in df.select(text.firstname_lastname(F.col("author"))).collect()
    ]
    assert names == ["Sara Hill", "Sara Hill", "Sara Hill", "Sara Hill", "Sara Hill", "Sara Hill", None]
    assert [y for _, y in got] == [2023, 2021, 2020, 2019, None, None, None]
    assert got[0][0] == "Hill, Sara"


def test_degree_rule(spark):
    raw = ["PhD", "Ph.D.", "doctoral", "Doctor of Philosophy - PhD", "MSc", "M.Sc.", "masters", "Master",
           "Master of Science - MSc", "Master of Arts - MA", "Doctor of Civil Law", "Master of Education - MEd", None]
    df = spark.createDataFrame([(r,) for r in raw], "d string")
    got = [r[0] for r in df.select(text.resolve_degree(F.col("d"))).collect()]
    assert got == ["PhD", "PhD", "PhD", "PhD", "MSc", "MSc", "MSc", "MSc", "MSc", None, None, None, None]


def test_rollup_and_author_index_match_sql(spark, tables_dir):
    from sylva.plans import reports

    con = duck(tables_dir)
    assert_same(reports.institution_year_rollup(spark, tables_dir), con, reports.INSTITUTION_YEAR_ROLLUP_SQL)
    assert_same(reports.author_name_index(spark, tables_dir), con, reports.AUTHOR_NAME_INDEX_SQL)
    assert_same(reports.corpus_funnel(spark, tables_dir), con, reports.CORPUS_FUNNEL_SQL)


def test_written_records_replace_those_of_their_institutions(spark, data_root, tmp_path):
    theses = spark.read.parquet(f"{data_root}/sf0.001/theses.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/institutions.parquet").write.parquet(f"{tmp_path}/all/institutions.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/institutions.parquet").write.parquet(f"{tmp_path}/some/institutions.parquet")
    theses.write.parquet(f"{tmp_path}/all/theses.parquet")
    first, *_ = [r[0] for r in cleaning.clean_theses(spark, f"{tmp_path}/all").groupBy("institution").count().orderBy(F.desc("count")).select("institution").collect()]
    again = theses.where(F.col("file_name").startswith(first)).withColumn("title", F.lit("harvested again"))
    again.write.parquet(f"{tmp_path}/some/theses.parquet")
    out = f"{tmp_path}/clean"
    report = cleaning.write_clean_theses(spark, f"{tmp_path}/all", out)
    written = cleaning.written_clean_theses(spark, out)
    expected = cleaning.clean_theses(spark, f"{tmp_path}/all")
    assert written.columns == expected.columns and spark_rows(written, written.columns) == spark_rows(expected, written.columns)
    assert report.agg(F.sum("kept")).first()[0] == written.count()
    cleaning.write_clean_theses(spark, f"{tmp_path}/some", out)
    replaced = cleaning.written_clean_theses(spark, out)
    assert replaced.count() == written.count()
    assert {(r[0] == first) == (r[1] == "harvested again") for r in replaced.select("institution", "title").collect()} == {True}
