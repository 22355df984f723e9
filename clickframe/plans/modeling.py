"""Model fitting jobs on the encoded ad dataset: per-label training and a
grid search over dataset and model settings with stable trial ids."""

from __future__ import annotations

import hashlib
import itertools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickframe.operators import metrics as M
from clickframe.operators.training import linear_weights, predict_proba, score_linear, train, train_each
from clickframe.plans.ads import build_ads
from clickframe.session import fresh_dir, stable_dir

FEATURES = ["userid", "adgroup_id", "campaign_id", "cate_id", "brand", "pid", "gender", "age_level", "shopping_level"]
NUMERIC = ["price"]
LABELS = ["click", "conversion"]


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """LR, FM and MLP per label, fitted on train rows; one prediction per valid row, kind and label.

    Each model is saved, and a table records which rows (dataset, split, count) trained it.
    """
    _, parts = build_ads(spark, folder)
    tr, va = parts["train"], parts["valid"]
    n_train = tr.count()
    out_dir = fresh_dir(spark, "models")
    preds, record = [], []
    for kind in ("lr", "fm", "mlp"):
        for label in LABELS:
            model = train(tr, kind, label, FEATURES, NUMERIC, reg=0.01)
            path = f"{out_dir}/{kind}_{label}"
            model.write().overwrite().save(path)
            record.append((kind, label, path, "ads_v1", "train", n_train))
            preds.append(predict_proba(model, va, NUMERIC, ["sample_id"])
                         .select("sample_id", F.lit(kind).alias("kind"), F.lit(label).alias("label_name"), "pred"))
    spark.createDataFrame(record, "kind string, label_name string, model_path string, dataset_id string, "
                                  "split string, n_rows bigint").write.parquet(f"{out_dir}/training_rows")
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out


def train_publish_linear(spark: SparkSession, folder: str, reg: float = 0.01) -> DataFrame:
    """Fit a linear click model on train rows, publish its weights as a table and score the test split from that table."""
    _, parts = build_ads(spark, folder)
    model = train(parts["train"], "lr", "click", FEATURES, NUMERIC, reg=reg)
    ids = parts["train"].select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("id")) for c in FEATURES))).alias("p")).select("p.*").distinct()
    out = fresh_dir(spark, "linear_weights")
    linear_weights(model, ids, FEATURES, NUMERIC).write.parquet(out)
    scored = score_linear(parts["test"], spark.read.parquet(out), "sample_id", FEATURES, "price")
    return scored.select("sample_id", "bias", "id_term", "price_term", "logit", "pred")


GRID = {"model": ["lr", "fm"], "regularization": [0.0, 0.001], "min_freq": [1, 2]}
ALLOWED_KEYS = {"model", "regularization", "min_freq"}


def trial_id(settings: dict) -> str:
    """Hex digest of the canonical JSON (sorted keys, no spaces) of the settings."""
    return hashlib.sha256(canonical(settings).encode()).hexdigest()


def canonical(settings: dict) -> str:
    return json.dumps(settings, sort_keys=True, separators=(",", ":"))


def expand(space: dict) -> list[dict]:
    unknown = set(space) - ALLOWED_KEYS
    if unknown:
        raise ValueError(f"unknown setting keys: {sorted(unknown)}")
    keys = sorted(space)
    return [dict(zip(keys, combo)) for combo in itertools.product(*[space[k] for k in keys])]


def grid_search(spark: SparkSession, folder: str, space: dict | None = None, label: str = "click") -> DataFrame:
    """Fit and evaluate every combination; datasets are encoded once per min_freq; results are appended."""
    trials = expand(space or GRID)
    regs = sorted({float(s["regularization"]) for s in trials})
    builds, fits = {}, {}
    rows = []
    for s in trials:
        mf = int(s["min_freq"])
        if mf not in builds:
            builds[mf] = build_ads(spark, folder, f"ads_mf{mf}", mf)[1]
        parts = builds[mf]
        if (mf, s["model"]) not in fits:
            fits[mf, s["model"]] = dict(zip(regs, train_each(parts["train"], s["model"], label, FEATURES, NUMERIC, regs)))
        model = fits[mf, s["model"]][float(s["regularization"])]
        res = {}
        for split in ("valid", "test"):
            p = predict_proba(model, parts[split], NUMERIC, [label]).cache()
            row = M.one_row(M.logloss(p, [], label, "pred").select("logloss"), M.auc(p, [], label, "pred")).collect()[0]
            p.unpersist()
            res[split] = (row["auc"], row["logloss"])
        rows.append((trial_id(s), canonical(s), res["valid"][0], res["valid"][1], res["test"][0], res["test"][1]))
    out = spark.createDataFrame(rows, "trial_id string, settings string, valid_auc double, valid_logloss double, "
                                      "test_auc double, test_logloss double")
    out.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(stable_dir(spark, "trial_results"))
    return out
