"""Fraud model training and scoring, and user spending segments."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.operators import dedupe, models
from cardstream.operators.enrich import enrich
from cardstream.session import materialize, new_run_dir, path_exists, shared_root
from cardstream.plans import inputs
from cardstream.sources.tables import table_path

c = F.col
SEGMENTS = 5


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the fraud model trained on ``data_dir`` is kept."""
    # The features and the files are part of the key: a model saved for other
    # inputs is never loaded.
    tables = [table_path(data_dir, t) for t in ("txn_messages", "rate_xml_fetches", "rate_html_pages")]
    key = "|".join([inputs.fingerprint(spark, tables), *models.NUMERIC, *models.CATEGORICAL])
    tag = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/models/fraud/{tag}"


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched first deliveries (replays removed), labelled, with features."""
    kept = dedupe.dedupe_decoded(inputs.messages(spark, data_dir))
    rows = models.labelled(enrich(kept, inputs.rate_timeline(spark, data_dir)))
    return models.features(materialize(spark, rows.select(*models.INPUTS, "label")))


def train_fraud_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Train on rows dated before the split date and save the model.
    Returns the model and the scored train and test rows."""
    feats = materialize(spark, _training_rows(spark, data_dir))
    train, test = models.split(feats)
    model = models.train(train)
    model.write().overwrite().save(model_path(spark, data_dir))
    scored = (models.score(model, train).withColumn("split", F.lit("train"))
              .unionByName(models.score(model, test).withColumn("split", F.lit("test"))))
    return model, scored


def fraud_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud model with a time-based split and report held-out
    quality: rows, positives and area under the ROC curve per split."""
    _, scored = train_fraud_model(spark, data_dir)
    scored = materialize(spark, scored.select("split", "label", "fraud_score"))
    out = []
    for split in ("train", "test"):
        part = scored.where(c("split") == split)
        counts = part.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
        auc = models.auc(part) if counts["p"] and counts["p"] < counts["n"] else None
        out.append((split, int(counts["n"]), int(counts["p"] or 0), auc))
    return spark.createDataFrame(out, "split string, n_rows bigint, n_positive bigint, auc double")


def fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every enriched transaction with the saved fraud model (trained
    first when none is saved yet) and write the scores to a table."""
    path = model_path(spark, data_dir)
    model = PipelineModel.load(path) if path_exists(spark, path) else train_fraud_model(spark, data_dir)[0]
    rows = inputs.enriched(spark, data_dir).where(c("transaction_datetime").isNotNull())
    feats = models.features(materialize(spark, rows.select(*models.INPUTS)))
    scores = models.score(model, feats).select("partition", "offset", "fraud_score")
    out = new_run_dir(spark, "fraud_scores")
    scores.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def user_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five spending profiles of users, by k-means on standardised volume,
    spend and online share, iterated until no assignment changes."""
    e = inputs.enriched(spark, data_dir).where(c("User").isNotNull())
    per = e.groupBy("User").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("f1"),
        F.log1p(F.greatest(F.coalesce(F.sum("Amount_USD"), F.lit(0.0)), F.lit(0.0))).alias("f2"),
        F.avg(F.coalesce(c("merchant_city") == "ONLINE", F.lit(False)).cast("double"))
        .alias("f3"))
    z = materialize(spark, models.standardise(per, ["f1", "f2", "f3"], ["z1", "z2", "z3"]))
    vec = VectorAssembler(inputCols=["z1", "z2", "z3"], outputCol="v").transform(z)
    km = KMeans(k=SEGMENTS, featuresCol="v", seed=11, maxIter=100, tol=0.0).fit(vec)
    centres = [list(map(float, x)) for x in km.clusterCenters()]
    seg = models.lloyd_fixed_point(z, ["z1", "z2", "z3"], centres)
    return seg.select("User", c("segment").cast("int").alias("segment"), "z1", "z2", "z3")
