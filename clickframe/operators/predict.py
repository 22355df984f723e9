"""Batch scoring with a model trained elsewhere.

The model is built once per Python worker by ``make_model`` and applied to
Arrow batches through ``predict_batch_udf``; this is the route for every
neural architecture, whose weights live outside Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_predict(df: DataFrame, make_model: Callable, inputs: Sequence[str], tasks: Sequence[str],
                  batch_size: int = 4096) -> DataFrame:
    """Add one ``<task>_pred`` column per task.

    ``make_model()`` returns a function mapping one 2-D float array (rows by
    ``inputs``) to a 2-D array of shape (rows, len(tasks)).
    """
    ret = T.StructType([T.StructField(f"{t}_pred", T.DoubleType()) for t in tasks])

    def loader():
        model = make_model()

        def predict(x):
            import numpy as np
            y = np.asarray(model(x), dtype="float64").reshape(len(x), len(tasks))
            return {f"{t}_pred": y[:, i] for i, t in enumerate(tasks)}
        return predict

    udf = predict_batch_udf(loader, return_type=ret, batch_size=batch_size, input_tensor_shapes=[[len(inputs)]])
    vec = F.array(*[F.col(c).cast("float") for c in inputs])
    out = df.withColumn("_pred", udf(vec))
    return out.select(*df.columns, *[F.col(f"_pred.{t}_pred") for t in tasks])
