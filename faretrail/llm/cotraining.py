"""Quality classifier trained on two views of each document.

One classifier sees the words of the text, the other only what surrounds them:
language, source, length and layout. Over several rounds each view labels the
documents it is most sure of, and the other view learns from those labels too.
A last, small model is fitted on labelled documents that neither view has seen;
it calibrates both views and joins them into one score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_dir

LAYOUT = ("log_chars", "line_chars", "word_chars", "upper", "digits", "symbols", "closed")


@dataclass(frozen=True)
class CoTraining:
    """max_labelled bounds the labelled documents used for fitting (chosen by id hash); unlabelled ones all take part.

    The content view knows the words whose counts in good and poor documents
    are too uneven for chance, by a likelihood ratio statistic of min_evidence
    or more.
    """

    max_labelled: int = 12_000
    rounds: int = 2
    confident: float = 0.97
    min_evidence: float = 20.0
    keep_from: float = 0.5


def _share(text: Column, outside: str) -> Column:
    """Share of the characters that stay after removing those matching outside."""
    return F.length(F.regexp_replace(text, outside, "")) / F.greatest(F.length(text), F.lit(1))


def _given(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text, lang and source of the documents. Missing columns and nulls count as unknown."""
    named = [F.coalesce(F.col(c).cast("string"), F.lit("unknown")) if c in docs.columns else F.lit("unknown") for c in ("lang", "source")]
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), named[0].alias("lang"), named[1].alias("source"))


def features(given: DataFrame) -> DataFrame:
    """id, tokens (the words) and page, the vector of the page view."""
    chars = F.length("text")
    base = given.select(
        "id",
        "lang",
        "source",
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("tokens"),
        F.log1p(chars).alias("log_chars"),
        F.log1p(chars / F.size(F.split("text", "\n"))).alias("line_chars"),
        _share(F.col("text"), r"[^\p{Lu}]+").alias("upper"),
        _share(F.col("text"), r"[^0-9]+").alias("digits"),
        _share(F.col("text"), r"[\p{L}\p{N}\s.,]+").alias("symbols"),
        F.col("text").rlike(r"[.!?]\s*$").cast("double").alias("closed"),
    )
    base = base.withColumn("word_chars", F.log1p(F.expm1("log_chars") / F.size("tokens")))
    placed = FeatureHasher(inputCols=["lang", "source"], outputCol="place", numFeatures=1024).transform(base)
    return VectorAssembler(inputCols=["place", *LAYOUT], outputCol="page").transform(placed).select("id", "tokens", "page")


def telling_words(labelled: DataFrame, settings: CoTraining) -> CountVectorizerModel:
    """The words that tell good from poor documents, as a model that marks which of them a text holds."""
    totals = {r["good"]: r["count"] for r in labelled.groupBy("good").count().collect()}
    share = totals[1] / (totals[0] + totals[1])
    good, poor, seen = F.sum("good"), F.sum(1 - F.col("good")), F.count(F.lit(1))
    surprise = lambda n, expected: F.when(n > 0, n * F.log(n / (seen * expected))).otherwise(0.0)
    evidence = 2 * (surprise(good, share) + surprise(poor, 1 - share))
    found = (
        labelled.select("good", F.explode(F.array_distinct("tokens")).alias("word"))
        .groupBy("word")
        .agg(evidence.alias("evidence"))
        .filter("word != ''")
        .filter(F.col("evidence") >= settings.min_evidence)
        .select("word")
    )
    words = sorted(r["word"] for r in found.collect()) or ["-"]
    return CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol="words").setBinary(True)


def _fit(rows: DataFrame, view: str, penalty: float) -> LogisticRegressionModel:
    model = LogisticRegression(featuresCol=view, labelCol="good", regParam=penalty, maxIter=25, tol=1e-4, probabilityCol=f"p_{view}", rawPredictionCol=f"r_{view}", predictionCol=f"y_{view}")
    return model.fit(rows.select(view, F.col("good").cast("double")))


def _scored(rows: DataFrame, words: LogisticRegressionModel, page: LogisticRegressionModel) -> DataFrame:
    out = page.transform(words.transform(rows))
    margin = lambda view: F.greatest(F.lit(-30.0), F.least(F.lit(30.0), vector_to_array(f"r_{view}")[1]))
    return out.withColumn("m_words", margin("words")).withColumn("m_page", margin("page"))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: CoTraining = CoTraining(),
    each_view: bool = True,
) -> DataFrame:
    """Score every document: id_col, content_score, page_score, score (0 to 1) and keep.

    The scores of each view alone need a calibration of their own; without
    each_view they are left out.

    labels holds id_col, quality and toxic (0 or 1); good documents have
    quality 1 and toxic 0. Label rows with nulls are left out; an id labelled
    twice is good only if all its labels are. docs may hold columns lang and
    source. Null texts count as empty and are scored like any other. If the
    labels hold fewer than two classes, or too few rows to set some aside,
    every score is the share of good labels (1 without labels).
    """
    checkpoint_dir(docs.sparkSession)
    known = (
        labels.select(F.col(id_col).alias("id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
        .dropna()
        .groupBy("id")
        .agg(F.min("good").alias("good"))
    )
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    known = known.filter(place < settings.max_labelled / max(1, known.count()))
    held = (F.pmod(F.xxhash64("id", F.lit("held")), F.lit(4)) == 0).alias("held")
    known = known.select("id", "good", held).checkpoint()
    given = _given(docs, id_col, text_col)
    picked = features(given.join(F.broadcast(known.select("id")), "id")).dropDuplicates(["id"]).join(F.broadcast(known), "id").checkpoint()
    counts = {(r["held"], r["good"]): r["count"] for r in picked.groupBy("held", "good").count().collect()}
    if len(counts) < 4:
        total = sum(counts.values())
        share = F.lit(sum(n for (_, good), n in counts.items() if good) / total if total else 1.0)
        alone = [share.alias("content_score"), share.alias("page_score")] if each_view else []
        return docs.select(id_col, *alone, share.alias("score"), (share >= settings.keep_from).alias("keep"))

    vocabulary = telling_words(picked.filter("NOT held"), settings)
    labelled, held = (vocabulary.transform(rows).drop("tokens").coalesce(4).checkpoint() for rows in (picked.filter("NOT held"), picked.filter("held")))
    marked = features(given).join(F.broadcast(known.select("id", F.lit(True).alias("known"))), "id", "left")
    every = vocabulary.transform(marked).drop("tokens").checkpoint()
    pool = every.filter("known IS NULL").drop("known")
    words, page = _fit(labelled, "words", 0.0003), _fit(labelled, "page", 0.0005)
    for _ in range(settings.rounds):
        guessed = _scored(pool, words, page)
        teach = lambda view: guessed.withColumn("p", vector_to_array(f"p_{view}")[1]).filter(
            F.greatest("p", 1 - F.col("p")) >= settings.confident
        ).select("words", "page", (F.col("p") > 0.5).cast("int").alias("good"))
        own = labelled.select("words", "page", "good")
        words, page = _fit(own.union(teach("page")), "words", 0.0003), _fit(own.union(teach("words")), "page", 0.0005)

    margins = VectorAssembler(inputCols=["m_words", "m_page"], outputCol="both")
    calibrated = _scored(held, words, page)
    joint = _fit(margins.transform(calibrated), "both", 0.0001)
    out = joint.transform(margins.transform(_scored(every, words, page)))
    score = lambda view: vector_to_array(f"p_{view}")[1]
    alone = []
    for view, name in (("words", "content_score"), ("page", "page_score")) if each_view else ():
        one = VectorAssembler(inputCols=[f"m_{view}"], outputCol=f"one_{view}")
        out = _fit(one.transform(calibrated), f"one_{view}", 0.0001).transform(one.transform(out))
        alone.append(score(f"one_{view}").alias(name))
    return out.select(F.col("id").alias(id_col), *alone, score("both").alias("score"), (score("both") >= settings.keep_from).alias("keep"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that the classifier accepts. Of rows that share an id, all go if one is rejected."""
    rejected = quality_scores(docs, labels, id_col, text_col, each_view=False).filter("NOT keep").select(id_col).distinct()
    return docs.join(rejected, id_col, "left_anti")
