"""A text classifier for goals, trained on community-labelled paragraphs with Spark ML.

Features are TF-IDF over hashed words (the same word pattern as rule matching, English stop
words removed); the model is a multinomial logistic regression. Training keeps the texts
whose labellers accepted the proposed goal (more accepts than rejects) and weights each by
its agreement, so contested labels, where most wrong labels sit, count little or not at all.

Every stage is a row-local JVM transform, so scoring a corpus of any size is one pass with
no shuffle; the fitted model (hashed coefficients) is shipped to the executors once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goaltag.functions import text as T
from goaltag.functions.vocab import ENGLISH_STOP_WORDS
from goaltag.session import run_dir
from goaltag.sources.corpus import LABELLED_SCHEMA, read_table, scan_corpus, table_path

HELD_OUT_MODULUS = 5  # texts with text_id % 5 == 0 are held out for evaluation
MIN_EVAL_AGREEMENT = 0.6


def goal_pipeline(num_features: int = 1 << 16, reg: float = 0.01,
                  max_iter: int = 100) -> Pipeline:
    """Words -> stop words removed -> hashed term counts -> TF-IDF -> logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=T.WORD_PATTERN, gaps=False,
                       toLowercase=True),
        StopWordsRemover(inputCol="words", outputCol="terms",
                         stopWords=list(ENGLISH_STOP_WORDS)),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           family="multinomial", regParam=reg, elasticNetParam=0.0,
                           maxIter=max_iter),
    ])


def training_rows(texts: DataFrame) -> DataFrame:
    """Accepted labels only, weighted by agreement: ``text, label, weight``."""
    return (texts.filter(F.col("labels_positive") > F.col("labels_negative"))
            .select(F.coalesce("text", F.lit("")).alias("text"),
                    F.col("goal").cast("double").alias("label"),
                    F.col("agreement").cast("double").alias("weight")))


def held_out(text_id: Column) -> Column:
    return text_id % HELD_OUT_MODULUS == 0


def train(texts: DataFrame, path: str | None = None) -> PipelineModel:
    """Fit the pipeline on labelled texts; save it to ``path`` when given."""
    model = goal_pipeline().fit(training_rows(texts))
    if path:
        model.save(path)
    return model


def predict(model: PipelineModel, docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` plus ``predicted_goal`` and its ``probability``."""
    scored = model.transform(docs.withColumn("text", text))
    goal = F.col("prediction").cast("int")
    prob = F.element_at(vector_to_array("probability"), goal + 1)
    return (scored.withColumn("predicted_goal", goal).withColumn("probability", prob)
            .drop("text", "words", "terms", "tf", "features", "rawPrediction", "prediction"))


def per_goal_metrics(predictions: DataFrame) -> DataFrame:
    """Per goal 1..17: support, precision, recall and F1 of ``goal`` vs ``predicted_goal``."""
    spark = predictions.sparkSession
    goals = spark.range(1, 18).select(F.col("id").cast("int").alias("goal"))
    support = predictions.groupBy("goal").agg(F.count("*").alias("support"))
    predicted = predictions.groupBy(F.col("predicted_goal").alias("goal")) \
        .agg(F.count("*").alias("predicted"))
    correct = (predictions.filter(F.col("goal") == F.col("predicted_goal"))
               .groupBy("goal").agg(F.count("*").alias("correct")))
    joined = (goals.join(F.broadcast(support), "goal", "left")
              .join(F.broadcast(predicted), "goal", "left")
              .join(F.broadcast(correct), "goal", "left")
              .fillna(0, ["support", "predicted", "correct"]))
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted"))
    r = F.when(F.col("support") > 0, F.col("correct") / F.col("support"))
    out = joined.select("goal", F.col("support").cast("bigint"), p.alias("precision"),
                        r.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


# ---- jobs over a data folder: (spark, data_dir) -> DataFrame -------------------------------


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_texts", LABELLED_SCHEMA)


def held_out_predictions(spark: SparkSession, data_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """Train on the texts not held out and predict the held-out ones."""
    texts = _texts(spark, data_dir)
    model = train(texts.filter(~held_out(F.col("text_id"))),
                  model_path or run_dir(spark, "goal-model"))
    test = texts.filter(held_out(F.col("text_id")))
    return predict(model, test, F.coalesce("text", F.lit("")))


def train_goal_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out texts with their goal, the predicted goal and its probability.

    ``model_path`` names the new folder that keeps the model, for ``classify_patents`` to use.
    """
    return held_out_predictions(spark, data_dir, model_path).select(
        "text_id", "goal", "predicted_goal", "probability")


def evaluate_classifier_by_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-goal precision, recall and F1 on held-out texts with agreement of 0.6 or more."""
    preds = held_out_predictions(spark, data_dir) \
        .filter(F.col("agreement") >= MIN_EVAL_AGREEMENT).cache()
    return per_goal_metrics(preds)


def classify_patents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predicted goal per patent row, from the model at ``model_path`` or one trained on all labelled texts.

    The input is the match text with markup removed; rows whose text is empty are left out.
    """
    model = PipelineModel.load(model_path) if model_path else train(_texts(spark, data_dir))
    patents = scan_corpus(spark, table_path(data_dir, "patents"))
    text = T.strip_html(T.match_text(F.col("title"), F.col("abstract")))
    docs = patents.select("publication_number", "filing_year", text.alias("doc")) \
        .filter(F.length("doc") > 0)
    return predict(model, docs, F.col("doc")).select(
        "publication_number", "filing_year", "predicted_goal", "probability")
