"""Text features: tokens, vocabulary, TF-IDF and standardisation statistics.

Two forms of the same definitions are provided:

* tables (``token_rows``, ``vocabulary``, ``tfidf_rows``,
  ``standardise_stats``) for reporting over the whole corpus, and
* ``fit_feature_stages``, which fits the same vocabulary, IDF and scaling
  on a training set and returns built-in MLlib stages (tokenizer,
  stop-word remover, fixed-vocabulary count vectorizer, L1 normaliser,
  element-wise IDF product and scaler), so the fitted pipeline is saved and
  loaded with standard ML persistence.

Tokens are maximal runs of Unicode letters or digits in the lower-cased
text; punctuation, apostrophes and hyphens separate tokens.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
MIN_TIMES = 5
MAX_TOKENS = 5000


def english_stop_words() -> list[str]:
    """The English stop-word list shipped with Spark ML."""
    return StopWordsRemover.loadDefaultStopWords("english")


def token_array(text: Column, stop_words: list[str]) -> Column:
    """Lower-cased tokens of ``text`` without stop words (JVM-side)."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), TOKEN_SPLIT)
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.filter(parts, lambda t: (t != F.lit("")) & ~F.array_contains(stops, t))


def term_counts(terms: Column) -> Column:
    """The distinct elements of an array, each with its number ``n``, as an array of structs.

    The last struct has no ``n`` and is to be dropped.
    """

    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        """``use(value)`` with ``value`` computed once, however often it is used."""
        return F.get(F.transform(F.array(value), use), 0)

    def counted(ordered: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(ordered))  # up to the place after the last element
        changes = F.filter(places, lambda at: ~F.get(ordered, at).eqNullSafe(F.get(ordered, at - 1)))
        entry = lambda at, end: F.struct(F.get(ordered, at).alias("term"), (end - at).alias("n"))
        return bound(changes, lambda starts: F.zip_with(starts, F.slice(starts, 2, F.size(starts)), entry))

    return bound(F.sort_array(terms), counted)


def token_rows(
    docs: DataFrame, text_col: str, stop_words: list[str], id_col: str = "rec_id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (document, term) with the term's occurrence count ``n`` and the columns ``keep``; ids are unique.

    Terms are counted within their row, so a task holds the terms of one
    document at a time and nothing is shuffled.
    """
    counts = term_counts(token_array(F.col(text_col), stop_words))
    return docs.select(id_col, *keep, F.inline(counts)).where("n is not null")


def vocabulary(tokens: DataFrame, min_times: int = MIN_TIMES, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Terms seen at least ``min_times`` times, the ``max_tokens`` most frequent.

    Occurrences (not documents) count.  Order is count descending, then
    term ascending by code point (Spark compares strings as UTF-8 bytes,
    which orders like code points).  ``limit`` after the sort is a bounded
    top-k, so the result has at most ``max_tokens`` rows.
    """
    totals = tokens.groupBy("term").agg(F.sum("n").cast("bigint").alias("n_occurrences"))
    top = totals.where(F.col("n_occurrences") >= min_times).orderBy(
        F.col("n_occurrences").desc(), F.col("term").asc()
    ).limit(max_tokens)
    w = Window.orderBy(F.col("n_occurrences").desc(), F.col("term").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def document_terms(docs: DataFrame, text_col: str, stop_words: list[str], id_col: str = "rec_id") -> DataFrame:
    """One row per document: its id and ``terms``, the array of its tokens without stop words."""
    return docs.select(id_col, token_array(F.col(text_col), stop_words).alias("terms"))


def weighted_vocabulary(
    documents: DataFrame, n_docs: int, min_times: int = MIN_TIMES, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """The terms of ``vocabulary`` with their inverse document frequency ln(1 + N / df).

    ``documents`` comes from ``document_terms``.  Every document gives each
    token once as an occurrence and each distinct token once as a document,
    so tasks add both up before the shuffle and no (document, term) rows move.
    """
    each, distinct = (
        F.struct(terms.alias("terms"), F.lit(n).alias("n"), F.lit(df).alias("df"))
        for terms, n, df in ((F.col("terms"), 1, 0), (F.array_distinct("terms"), 0, 1))
    )
    counted = (
        documents.select(F.explode(F.array(each, distinct)).alias("of"))
        .select(F.explode("of.terms").alias("term"), "of.n", "of.df")
        .groupBy("term")
        .agg(F.sum("n").alias("n_occurrences"), F.sum("df").alias("df"))
    )
    top = counted.where(F.col("n_occurrences") >= min_times).orderBy(F.col("n_occurrences").desc(), F.col("term").asc())
    return top.limit(max_tokens).select("term", F.log(F.lit(1.0) + F.lit(float(n_docs)) / F.col("df")).alias("idf"))


def vocabulary_counter(terms: list[str], terms_col: str, out_col: str) -> CountVectorizerModel:
    """The model of ``CountVectorizerModel.from_vocabulary``; terms hold no line break.

    That function hands over the terms with a call to the JVM for each, which
    takes seconds for thousands of terms.  Here they go over as one text.
    """
    jvm = SparkSession.active().sparkContext._jvm
    vocabulary = jvm.java.util.regex.Pattern.compile("\n").split("\n".join(terms), -1)
    counter = CountVectorizerModel(jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary))
    return counter.setInputCol(terms_col).setOutputCol(out_col)


def weighting_stages(terms: list[str], idf: list[float], terms_col: str, out_col: str) -> list[Transformer]:
    """Counts of the vocabulary's terms as a sparse vector, as shares of their sum, times their idf."""
    return [
        vocabulary_counter(terms, terms_col, "_counts"),
        Normalizer(inputCol="_counts", outputCol="_tf", p=1.0),
        ElementwiseProduct(inputCol="_tf", outputCol=out_col, scalingVec=Vectors.dense(idf)),
    ]


def tfidf_rows(documents: DataFrame, vocab: DataFrame, id_col: str = "rec_id") -> DataFrame:
    """TF-IDF weight of every vocabulary term present in a document.

    tf is the term's count over the document's total count of vocabulary
    terms.  ``documents`` comes from ``document_terms``, ``vocab`` from
    ``weighted_vocabulary``; only the latter (at most ``MAX_TOKENS`` rows)
    reaches the driver.  A document is weighted in place as one sparse
    vector, so nothing is shuffled.
    """
    rows = vocab.collect()
    if not rows:
        return documents.select(id_col, F.lit("").alias("term"), F.lit(0.0).alias("tfidf")).where(F.lit(False))
    weighted = documents
    for stage in weighting_stages([r.term for r in rows], [r.idf for r in rows], "terms", "_tfidf"):
        weighted = stage.transform(weighted)
    vector = weighted.select(id_col, F.unwrap_udt("_tfidf").alias("v"))
    entries = vector.select(id_col, F.explode(F.arrays_zip("v.indices", "v.values")).alias("e"))
    names = F.lit([r.term for r in rows])
    return entries.select(id_col, F.element_at(names, F.col("e.indices") + 1).alias("term"), F.col("e.values").alias("tfidf"))


def standardise_stats(tfidf: DataFrame, vocab: DataFrame, n_docs: int) -> DataFrame:
    """Per-term mean and sample standard deviation over all documents, absent = 0."""
    sums = tfidf.groupBy("term").agg(F.sum("tfidf").alias("s"), F.sum(F.col("tfidf") * F.col("tfidf")).alias("ss"))
    n = float(n_docs)
    mean = F.coalesce(F.col("s"), F.lit(0.0)) / F.lit(n)
    ss = F.coalesce(F.col("ss"), F.lit(0.0))
    var = (ss - F.lit(n) * mean * mean) / F.lit(max(n - 1.0, 1.0))
    return vocab.select("term").join(sums, on="term", how="left").select(
        "term", mean.alias("mean"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd")
    )


# ---------------------------------------------------------------- ML stages


def token_stages(text_col: str, stop_words: list[str]) -> list[Transformer]:
    """Tokenizer and stop-word remover equivalent to ``token_array``."""
    return [
        RegexTokenizer(
            inputCol=text_col, outputCol="_tokens", pattern=TOKEN_SPLIT, gaps=True, toLowercase=True, minTokenLength=1
        ),
        StopWordsRemover(inputCol="_tokens", outputCol="_terms", stopWords=stop_words, caseSensitive=True),
    ]


def fit_feature_stages(
    train: DataFrame,
    text_col: str = "combined_text",
    stop_words: list[str] | None = None,
    min_times: int = MIN_TIMES,
    max_tokens: int = MAX_TOKENS,
    features_col: str = "features",
    id_col: str = "rec_id",
) -> tuple[list[Transformer], list[str]]:
    """Fit vocabulary, IDF and scaling on ``train``; return the stages and vocabulary.

    Only the vocabulary with its document frequencies (at most
    ``max_tokens`` rows) reaches the driver.
    """
    stop_words = english_stop_words() if stop_words is None else stop_words
    tok = token_stages(text_col, stop_words)
    tokens = token_rows(train, text_col, stop_words, id_col)
    # occurrences and documents per term in one aggregation (a token row is
    # one (document, term) pair), then the same bounded top-k as ``vocabulary``
    stats = tokens.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("n_occurrences"), F.count(F.lit(1)).cast("bigint").alias("df")
    )
    rows = (
        stats.where(F.col("n_occurrences") >= min_times)
        .orderBy(F.col("n_occurrences").desc(), F.col("term").asc())
        .limit(max_tokens)
        .collect()
    )
    terms = [r.term for r in rows]
    n_docs = train.count()
    idf = [math.log(1.0 + n_docs / r.df) for r in rows]
    if not terms:
        terms, idf = ["\u0000"], [0.0]
    weighting = weighting_stages(terms, idf, "_terms", "_tfidf")
    prepared = train
    for stage in [*tok, *weighting]:
        prepared = stage.transform(prepared)
    scaler = StandardScaler(inputCol="_tfidf", outputCol=features_col, withMean=False, withStd=True).fit(prepared)
    return [*tok, *weighting, scaler], terms
