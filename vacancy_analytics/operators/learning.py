"""Learning from stored postings with Spark ML pipelines.

* ``salary_estimator``: a linear model of the yearly salary midpoint from
  category, broad region, contract type and working time (one-hot) and title
  terms (hashed), trained on employer-given, plausible yearly salaries and
  applied to every posting, so missing salaries get an estimate.
* ``title_category_classifier``: multinomial naive Bayes over TF-IDF of title
  and description terms, trained on postings' own categories, scoring held
  out and unlabelled postings.

Both train with distributed aggregations (L-BFGS tree aggregation, one
counting pass for naive Bayes); hashed features keep the model size fixed
however large the vocabulary grows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.functions import clean

TERM_SPLIT = r"[^\p{L}\p{Nd}]+"
# Level standing for a missing categorical feature value.
MISSING = "(missing)"
SALARY_FEATURES = ["category_key", "area_level_2", "contract_type", "contract_time"]


def held_out(job_id: F.Column, share_in_five: int = 1) -> F.Column:
    """Deterministic evaluation split: about ``share_in_five``/5 of ids are held out."""
    return F.pmod(F.xxhash64(job_id), F.lit(5)) < share_in_five


def salary_training_rows(stg: DataFrame, low: float = 1000.0, high: float = 500000.0) -> DataFrame:
    """Postings usable as salary examples: employer-given, both bounds, plausible yearly midpoint."""
    mid = (F.col("salary_min") + F.col("salary_max")) / F.lit(2.0)
    return stg.withColumn("salary_mid", mid).where(
        (F.col("is_salary_predicted") == F.lit(False))
        & (F.col("salary_max") >= F.col("salary_min"))
        & mid.between(low, high)
    )


def _salary_frame(stg: DataFrame) -> DataFrame:
    return stg.select(
        "job_id",
        F.col("category_tag").alias("category_key"),
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in ["area_level_2", "contract_type", "contract_time"]],
        F.coalesce(F.col("job_title"), F.lit("")).alias("title"),
        "salary_min",
        "salary_max",
        "is_salary_predicted",
    ).withColumn("category_key", F.coalesce(F.col("category_key"), F.lit(MISSING)))


def salary_pipeline(reg_param: float = 0.05) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in SALARY_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in SALARY_FEATURES], outputCols=[f"{c}_oh" for c in SALARY_FEATURES],
        handleInvalid="keep",
    )
    tokens = RegexTokenizer(inputCol="title", outputCol="terms", pattern=TERM_SPLIT, toLowercase=True)
    tf = HashingTF(inputCol="terms", outputCol="title_tf", numFeatures=1 << 12)
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in SALARY_FEATURES] + ["title_tf"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="salary_mid", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, tokens, tf, assemble, model])


def salary_estimator(stg: DataFrame, evaluation: bool = False) -> DataFrame:
    """Every posting with its observed midpoint and a model estimate.

    With ``evaluation`` the model is trained without the held-out ids, so
    their estimates measure accuracy on unseen postings.
    """
    frame = _salary_frame(stg)
    train = salary_training_rows(frame)
    if evaluation:
        train = train.where(~held_out(F.col("job_id")))
    model = salary_pipeline().fit(train)
    mid = (F.col("salary_min") + F.col("salary_max")) / F.lit(2.0)
    scored = model.transform(frame.withColumn("salary_mid", mid))
    return scored.select(
        "job_id",
        F.when(F.col("category_key") != MISSING, F.col("category_key")).alias("category_key"),
        "salary_mid",
        F.col("prediction").alias("estimated_mid"),
        F.coalesce(F.col("salary_mid"), F.col("prediction")).alias("salary_mid_filled"),
        F.col("salary_mid").isNull().alias("is_estimated"),
        held_out(F.col("job_id")).alias("is_held_out"),
    )


def classifier_pipeline(smoothing: float = 0.5) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="terms", pattern=TERM_SPLIT, toLowercase=True)
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 16)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    label = StringIndexer(inputCol="category_tag", outputCol="label", handleInvalid="skip")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tokens, tf, idf, label, nb])


def title_category_classifier(raw: DataFrame, evaluation: bool = False) -> DataFrame:
    """Predicted category of every stored posting from its title and description.

    Trains on all labelled postings.  With ``evaluation`` a fifth of them is held out, to
    measure accuracy on unseen postings.  Every posting is scored, with ``split``
    telling training, held-out and unlabelled rows apart.
    """
    text = F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("description"), F.lit("")))
    frame = raw.select("job_id", clean("category_tag").alias("category_tag"), text.alias("text"))
    split = (
        F.when(F.col("category_tag").isNull(), F.lit("unlabelled"))
        .when(held_out(F.col("job_id")) & F.lit(evaluation), F.lit("held_out"))
        .otherwise(F.lit("train"))
    )
    frame = frame.withColumn("split", split)
    model = classifier_pipeline().fit(frame.where(F.col("split") == "train"))
    tokens, tf, idf, label, nb = model.stages
    features = idf.transform(tf.transform(tokens.transform(frame)))
    to_tag = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=label.labels)
    scored = to_tag.transform(nb.transform(features))
    return scored.select(
        "job_id",
        "category_tag",
        "predicted_category",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "split",
    )
