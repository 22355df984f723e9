"""Logistic regression, factorization machines and a small MLP as MLlib models, one per label.

Ids are hashed into a fixed number of features, so that neither the driver nor a model grows with the vocabulary. MLlib fits the
regression. Its network would store every feature of every row, so that and the machine are fitted on the features that rows have.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import RDD
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassificationModel, LogisticRegression, MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickframe.operators import descent

# Features of each kind of model. Every training step costs time in proportion; large vocabularies may ask for more.
WIDTHS = {"lr": 2**14, "fm": 2**12, "mlp": 2**10}


def clean_numeric(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """NaN and null numeric inputs become 0.0 for training and scoring."""
    for c in numeric:
        df = df.withColumn(c, F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    return df


def train(train_df: DataFrame, kind: str, label: str, categorical: Sequence[str], numeric: Sequence[str],
          reg: float = 0.0, max_iter: int = 30, seed: int = 7, width: int | None = None) -> PipelineModel:
    """Fit one model of ``kind`` on ``label`` from training rows only."""
    return train_each(train_df, kind, label, categorical, numeric, [reg], max_iter, seed, width)[0]


def train_each(train_df: DataFrame, kind: str, label: str, categorical: Sequence[str], numeric: Sequence[str],
               regs: Sequence[float], max_iter: int = 30, seed: int = 7, width: int | None = None) -> list[PipelineModel]:
    """:func:`train` for each regularization; networks and factorization machines share one packed copy of the rows."""
    if kind not in WIDTHS:
        raise ValueError(f"unknown model kind {kind!r}")
    width = width or WIDTHS[kind]
    data = clean_numeric(train_df, numeric).select(*categorical, *numeric, F.col(label).cast("double").alias("_label"))
    hasher = FeatureHasher(inputCols=[*categorical, *numeric], categoricalCols=list(categorical), numFeatures=width, outputCol="hashed")
    # Factorization machines need the form of vectors that the assembler makes.
    assembler = VectorAssembler(inputCols=["hashed"], outputCol="features")
    if kind == "lr":
        fits = [LogisticRegression(featuresCol="features", labelCol="_label", regParam=reg, maxIter=max_iter) for reg in regs]
        return [Pipeline(stages=[hasher, assembler, est]).fit(data) for est in fits]
    hashed = assembler.transform(hasher.transform(data)).select("hashed", "features", "_label")
    # The assembler may make vectors dense; those of the hasher are sparse.
    blocks = descent.pack_rows(hashed, "hashed", "_label")
    try:
        fit = _fit_factors if kind == "fm" else _fit_network
        return [PipelineModel([hasher, assembler, fit(hashed, blocks, width, reg, max_iter, seed)]) for reg in regs]
    finally:
        blocks.unpersist()


def _fit_factors(hashed: DataFrame, blocks: RDD, width: int, reg: float, max_iter: int, seed: int, factors: int = 4) -> FMClassificationModel:
    loss = descent.factor_loss(width, factors)
    table = np.random.default_rng(seed).normal(0, 0.01, (width, factors + 1))
    table[:, factors] = 0
    w = descent.adam(lambda w: descent.mean_loss(blocks, loss, w), np.append(table, 0.0), max_iter, 0.05, reg)
    table = w[:-1].reshape(width, factors + 1)
    sc = hashed.sparkSession.sparkContext
    parts = Vectors.dense(table[:, factors]), DenseMatrix(width, factors, table[:, :factors].ravel(order="F"))
    model = sc._jvm.org.apache.spark.ml.classification.FMClassificationModel(f"fm_{seed}", float(w[-1]), *(_py2java(sc, p) for p in parts))
    return FMClassificationModel(model).setFeaturesCol("features")


def _fit_network(hashed: DataFrame, blocks: RDD, width: int, reg: float, max_iter: int, seed: int,
                 hidden: int = 16) -> MultilayerPerceptronClassificationModel:
    loss = descent.network_loss(width, hidden)
    draw = np.random.default_rng(seed).uniform
    # Weights start within the square root of 6 / (inputs + outputs) of a layer.
    start = [draw(-1, 1, (n + 1) * m) * (6 / (n + m)) ** 0.5 for n, m in ((width, hidden), (hidden, 2))]
    w = descent.lbfgs(lambda w: descent.mean_loss(blocks, loss, w), np.concatenate(start), max_iter)
    # Without further steps the classifier only takes over the weights.
    holder = MultilayerPerceptronClassifier(featuresCol="features", labelCol="_label", layers=[width, hidden, 2], maxIter=0,
                                            initialWeights=Vectors.dense(w))
    return holder.fit(hashed.limit(1))


def predict_proba(model: PipelineModel, df: DataFrame, numeric: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Probability of class 1 for each row, with the ``keep`` columns."""
    out = model.transform(clean_numeric(df, numeric))
    return out.select(*keep, vector_to_array("probability")[1].alias("pred"))


def linear_weights(model: PipelineModel, ids: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """The weights of a logistic regression as a table (feature, id, weight).

    ``ids`` has the (feature, id) pairs to publish. A weight is what the model adds for a row that holds nothing else.
    The intercept is the row 'bias'; it and the numeric features have id 0.
    """
    bias = float(model.stages[-1].intercept)
    spark = ids.sparkSession
    single = ids.select("feature", "id", *(F.when(F.col("feature") == c, F.col("id")).alias(c) for c in categorical),
                        *(F.lit(None).cast("double").alias(c) for c in numeric))
    for c in numeric:
        one = {name: F.lit(1.0 if name == c else None).cast("double" if name in numeric else "long") for name in [*categorical, *numeric]}
        single = single.unionByName(spark.range(1).select(F.lit(c).alias("feature"), "id", *(v.alias(k) for k, v in one.items())))
    weights = model.transform(single).select("feature", "id", (vector_to_array("rawPrediction")[1] - bias).alias("weight"))
    return weights.unionByName(spark.range(1).select(F.lit("bias").alias("feature"), "id", F.lit(bias).alias("weight")))


def score_linear(df: DataFrame, weights: DataFrame, key: str, categorical: Sequence[str], numeric: str) -> DataFrame:
    """Score rows from a published weights table alone: adds bias, id_term, price_term, logit and pred.

    An id without a weight and a missing number add 0. Rows that share ``key`` are copies and are looked up once. Terms
    are added in a fixed order, so that equal rows have equal predictions.
    """
    constants = weights.where(F.col("feature").isin("bias", numeric)).agg(
        F.max(F.when(F.col("feature") == "bias", F.col("weight"))).alias("bias"),
        F.max(F.when(F.col("feature") == numeric, F.col("weight"))).alias("_slope"))
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("id")) for c in categorical)))
    long = df.dropDuplicates([key]).select(key, pairs.alias("_p")).select(key, "_p.*")
    found = long.join(weights, ["feature", "id"]).groupBy(key).agg(F.array_sort(F.collect_list(F.struct("feature", "weight"))).alias("_w"))
    terms = found.select(key, F.aggregate("_w", F.lit(0.0), lambda total, x: total + x["weight"]).alias("id_term"))
    number = F.coalesce(F.nanvl(numeric, F.lit(0.0)), F.lit(0.0))
    out = (df.join(terms, key, "left").crossJoin(F.broadcast(constants)).withColumn("id_term", F.coalesce("id_term", F.lit(0.0)))
           .withColumn("price_term", F.col("_slope") * number).withColumn("logit", F.col("bias") + F.col("id_term") + F.col("price_term")))
    return out.withColumn("pred", 1 / (1 + F.exp(-F.col("logit")))).drop("_slope")
