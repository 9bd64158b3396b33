"""Fraud model features, training and scoring; user spending segments.

Features use only the row's own fields and the same user's earlier
transactions (by transaction time), never the label.  The user history is
a window over each user's rows in time order.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.operators import ordered

c = F.col
SPLIT_DATE = "2024-04-01"
CATEGORICAL = ["use_chip", "MCC", "merchant_state"]
NUMERIC = ["log_amount", "is_refund", "no_amount", "is_night", "is_online", "is_foreign",
           "no_zip", "log_vs_mean", "is_first", "log_gap_hours"]

#: Columns of enriched transactions that the features are made of.
INPUTS = ["partition", "offset", "User", "transaction_datetime", "transaction_hour", "Amount_USD",
          "merchant_city", "Zip", *CATEGORICAL]

#: A user's history is carried over blocks of thirty days.  Most users have few
#: rows a day, so shorter blocks would need a total for nearly every row.
HISTORY_BLOCK_US = 30 * 24 * ordered.HOUR_US

US_STATE_CODE = r"^[A-Z]{2}$"


def features(rows: DataFrame) -> DataFrame:
    """Model inputs for labelled or unlabelled enriched rows, with their
    partition, offset and time, and their label if they have one."""
    amount = c("Amount_USD")
    kept = ["partition", "offset", "transaction_datetime", *(["label"] if "label" in rows.columns else [])]
    # What a row's own fields say comes first, so that fewer columns are shuffled for the history.
    own = {
        "is_night": c("transaction_hour") < 6,
        "is_online": c("merchant_city") == "ONLINE",
        "no_zip": F.coalesce(c("Zip"), F.lit("")) == "",
    }
    rows = rows.select(*kept, "User", "Amount_USD", *CATEGORICAL, *[v.alias(k) for k, v in own.items()])
    key, order = ["User"], ["transaction_datetime", "partition", "offset"]
    h = rows.withColumn(ordered.BLOCK, ordered.time_block("transaction_datetime", HISTORY_BLOCK_US)).withColumn(
        "_t", F.unix_micros("transaction_datetime"))
    # History is the user's rows at strictly earlier times only.
    h = ordered.running_many(h, key, order, [(F.lit(1), "_n_before", "count"),
                                             (amount, "_sum_before", "sum"),
                                             (amount, "_amt_before", "count"),
                                             (c("_t"), "_prev_t", "max")],
                             strictly_before="_t")
    # Rows without a user are of many people, so they have no history.
    h = h.withColumns({x: F.when(c("User").isNotNull(), c(x)) for x in ("_n_before", "_sum_before", "_amt_before", "_prev_t")})
    df = h.withColumns({
        "amount": F.coalesce(amount, F.lit(0.0)),
        "log_amount": F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))),
        "is_refund": (F.coalesce(amount, F.lit(0.0)) < 0).cast("double"),
        "no_amount": amount.isNull().cast("double"),
        **{x: c(x).cast("double") for x in own},
        "is_foreign": (~c("merchant_state").rlike(US_STATE_CODE)
                       & (c("merchant_state") != "")).cast("double"),
        "prior_txn": F.coalesce(c("_n_before"), F.lit(0)).cast("double"),
        "prior_mean": F.coalesce(F.try_divide(c("_sum_before"), c("_amt_before")), F.lit(0.0)),
        "hours_since_prev": F.coalesce((c("_t") - c("_prev_t")) / 3.6e9, F.lit(-1.0)),
    })
    vs_mean = F.when(c("prior_mean") != 0, c("amount") / F.abs(c("prior_mean"))).otherwise(1.0)
    df = df.withColumns({
        "log_vs_mean": F.log1p(F.greatest(vs_mean, F.lit(0.0))),
        "is_first": (c("prior_txn") == 0).cast("double"),
        "log_gap_hours": F.log1p(F.greatest(c("hours_since_prev"), F.lit(0.0))),
    })
    df = df.withColumns({x: F.when(c(x).isNull(), "(none)").when(c(x) == "", "(blank)")
                         .otherwise(c(x)) for x in CATEGORICAL})
    return df.fillna(0.0, subset=NUMERIC).select(*kept, *NUMERIC, *CATEGORICAL)


def labelled(rows: DataFrame) -> DataFrame:
    r = rows.where(c("transaction_datetime").isNotNull() & c("is_fraud").isin("Yes", "No"))
    return r.withColumn("label", (c("is_fraud") == "Yes").cast("double"))


def fraud_pipeline(kind: str = "logistic") -> Pipeline:
    """Category indexes, one-hot codes and a regularised classifier."""
    idx = [StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep")
           for col in CATEGORICAL]
    if kind == "gbt":
        vec = VectorAssembler(inputCols=NUMERIC + [f"{col}_idx" for col in CATEGORICAL],
                              outputCol="features")
        model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=3,
                              stepSize=0.1, maxBins=64, subsamplingRate=0.8, seed=7)
        return Pipeline(stages=idx + [vec, model])
    hot = OneHotEncoder(inputCols=[f"{col}_idx" for col in CATEGORICAL],
                        outputCols=[f"{col}_hot" for col in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC + [f"{col}_hot" for col in CATEGORICAL],
                          outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                               elasticNetParam=0.0, maxIter=200, standardization=True)
    return Pipeline(stages=idx + [hot, vec, model])


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    before = c("transaction_datetime") < F.lit(SPLIT_DATE).cast("timestamp")
    return rows.where(before), rows.where(~before)


def train(train_rows: DataFrame, kind: str = "logistic") -> PipelineModel:
    return fraud_pipeline(kind).fit(train_rows)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    """Adds ``fraud_score``: the model's probability of fraud."""
    p = model.transform(feats)
    return p.withColumn("fraud_score", vector_to_array(F.col("probability"))[1])


def auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score",
                                       metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored)


def standardise(df: DataFrame, cols: list[str], out: list[str]) -> DataFrame:
    """Centre and scale to population standard deviation 1 (a constant
    column becomes 0)."""
    stats = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(cols)],
                   *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(cols)]).first()
    cols_out = []
    for i, (x, o) in enumerate(zip(cols, out)):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if s is None or s == 0 or math.isnan(s):
            cols_out.append(F.lit(0.0).alias(o))
        else:
            cols_out.append(((c(x) - F.lit(m)) / F.lit(s)).alias(o))
    return df.select("*", *cols_out)


def distance(cols: list[str], centre: list[float]) -> F.Column:
    """Squared Euclidean distance to a centre."""
    return sum((c(x) - F.lit(v)) * (c(x) - F.lit(v)) for x, v in zip(cols, centre))


def nearest(cols: list[str], centres: list[list[float]]) -> F.Column:
    """Index of the nearest centre (squared Euclidean distance); ties go to
    the lower index."""
    best = None
    best_d = None
    for i, centre in enumerate(centres):
        d = distance(cols, centre)
        if best is None:
            best, best_d = F.lit(i), d
        else:
            best = F.when(d < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(d, best_d)
    return best


def lloyd_fixed_point(points: DataFrame, cols: list[str], centres: list[list[float]]) -> DataFrame:
    """Reassign points to their nearest centre and move centres to the mean
    of their members until no assignment changes.  A centre that lost all its
    points moves to the point farthest from its own, so every segment has some
    while there are that many different points.

    Each round is one distributed pass; only the k centres (k small rows)
    come back to the driver.  Points are checkpointed every few rounds to
    keep the lineage short.
    """
    k = len(centres)
    cur = points.withColumn("segment", nearest(cols, centres)).checkpoint(eager=True)
    while True:
        means = cur.groupBy("segment").agg(*[F.avg(x).alias(x) for x in cols]).collect()
        found = {r["segment"]: [r[x] for x in cols] for r in means}
        centres = [found.get(i, centres[i]) for i in range(k)]
        if empty := [i for i in range(k) if i not in found]:
            held = [centres[i] for i in found]
            apart = F.least(*[distance(cols, x) for x in held], F.lit(math.inf))
            far = cur.select(*cols, apart.alias("_apart")).distinct().where("_apart > 0").orderBy(c("_apart").desc(), *cols)
            for i, point in zip(empty, far.limit(len(empty)).collect()):
                centres[i] = [point[x] for x in cols]
        nxt = cur.withColumn("_new", nearest(cols, centres))
        nxt = nxt.checkpoint(eager=True)
        changed = nxt.where(c("_new") != c("segment")).limit(1).count()
        cur = nxt.drop("segment").withColumnRenamed("_new", "segment")
        if changed == 0:
            return cur
