"""Logistic regression classifiers that predict a site's platform and which pages need rendering."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.learning.traits import (
    Predictions,
    held_out,
    build_site_features,
    with_model_features,
)
from webstrata.operators.catalog import Catalog
from webstrata.operators.pages import with_site
from webstrata.operators.rendering import join_latest_renders, triage_reason
from webstrata.sources.workspace import materialize, scratch_path

log = logging.getLogger(__name__)

# Number of feature hashing buckets. The model has one weight per bucket and label.
N_FEATURES = 1 << 14
MAX_ITERATIONS = 20
NO_PLATFORM = "none"


def with_probabilities(
    df: DataFrame, regularization: float, n_features: int = N_FEATURES
) -> DataFrame:
    """Fit a classifier and add ``chances``, a map from label to predicted probability (null without training data).

    ``df`` must be materialized and have ``traits``, ``held_out`` and ``label`` columns. Training uses only
    labelled rows that are not held out.
    """
    prepared = df.withColumn("name", F.col("label").cast("string"))
    train_df = prepared.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    labels = sorted(row.name for row in train_df.select("name").distinct().collect())
    if len(labels) < 2:
        constant_probabilities = (
            F.create_map(F.lit(labels[0]), F.lit(1.0))
            if labels
            else F.lit(None).cast("map<string, double>")
        )
        return df.withColumn("chances", constant_probabilities)

    vectorizer = HashingTF(
        inputCol="traits", outputCol="features", binary=True, numFeatures=n_features
    )
    classifier = LogisticRegression(
        labelCol="index",
        regParam=regularization,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    indexed = StringIndexerModel.from_labels(labels, "name", "index").transform(
        train_df
    )
    model = Pipeline(stages=[vectorizer, classifier]).fit(indexed)
    scored = _drop_training_summary(model, df.sparkSession).transform(prepared)
    probabilities = F.map_from_arrays(F.lit(labels), vector_to_array("probability"))
    return scored.select(*df.columns, probabilities.alias("chances"))


def _drop_training_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save and reload the model to drop its training summary while keeping its weights.

    The model is serialized with the tasks that apply it. A binary classifier's summary references the SparkSession,
    which is no longer serializable once an ``Observation`` has been used in it.
    """
    path = scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def predict_platforms(
    pages: DataFrame,
    catalog: Catalog,
    known_stacks: DataFrame,
    categories: DataFrame,
    category: str = "cms",
    n_features: int = N_FEATURES,
) -> Predictions:
    """Predict each site's most likely technology in a category, even if no rule matches. Evaluated by accuracy."""
    platforms = (
        with_site(known_stacks)
        .join(categories.filter(F.col("category") == category), "technology")
        .groupBy("site")
        .agg(F.min("technology").alias("platform"))
    )
    label = F.when(
        F.col("known").isNotNull(), F.coalesce("platform", F.lit(NO_PLATFORM))
    ).alias("label")
    sites = build_site_features(pages, catalog, known_stacks).join(
        platforms, "site", "left"
    )
    scored = with_probabilities(
        materialize(sites.select("site", "held_out", label, "traits")),
        0.001,
        n_features,
    )

    candidates = F.arrays_zip(
        F.map_values("chances").alias("probability"),
        F.map_keys("chances").alias("predicted"),
    )
    classified = scored.withColumn("best", F.array_max(candidates))
    predictions = materialize(
        classified.select(
            "site", "held_out", "label", "best.predicted", "best.probability"
        )
    )
    accuracy = (
        predictions.filter("held_out")
        .agg(F.avg((F.col("label") == F.col("predicted")).cast("int")))
        .first()[0]
    )
    log.info("Held-out accuracy: %s", accuracy)
    return Predictions(predictions, accuracy)


def predict_render_need(
    pages: DataFrame, renders: DataFrame, catalog: Catalog, n_features: int = N_FEATURES
) -> Predictions:
    """Predict the probability that rendering each page would reveal another technology. Evaluated by ROC AUC.

    Renders supply only the labels; features come from the static page.
    """
    triage_feature = F.concat_ws(":", F.lit("triage"), triage_reason())
    page_features = with_model_features(
        pages.withColumn("thinness", triage_feature), catalog
    )
    joined = join_latest_renders(
        page_features,
        renders,
        catalog,
        F.array_append("traits", F.col("thinness")).alias("traits"),
    )
    label = (F.array_size(F.array_except("rendered", "static")) > 0).alias("label")
    scored = with_probabilities(
        materialize(joined.select("response_id", held_out(), label, "traits")),
        0.01,
        n_features,
    )

    default_score = F.when(F.col("chances").isNull(), 0.5).otherwise(0.0)
    score = F.coalesce(F.try_element_at("chances", F.lit("true")), default_score).alias(
        "score"
    )
    predictions = materialize(scored.select("response_id", "held_out", "label", score))
    test_df = (
        predictions.filter("held_out")
        .dropna()
        .withColumn("label", F.col("label").cast("double"))
    )
    auc = None
    if test_df.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)
    log.info("Held-out area under the ROC curve: %s", auc)
    return Predictions(predictions, auc)
