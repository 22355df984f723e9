"""Fit and apply feature encoders: vocabularies, shared vocabularies, identity
ids and scalers. State is saved as Parquet tables and JSON text, never pickles."""

from __future__ import annotations

import json
from collections import OrderedDict
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickframe.functions.arrays import fit_post, fit_pre, or_empty
from clickframe.functions.clean import fill_value, split_tokens
from clickframe.operators.encode import SequenceColumn, encode_categorical, encode_sequences, hash_bucket
from clickframe.operators.scale import apply_affine, bucketize, exact_quantiles, fit_minmax, fit_standard
from clickframe.operators.vocab import (Vocabulary, VOCAB_SCHEMA, extend_vocab, fit_vocab, identity_vocab, longest_values,
                                        merge_shared_groups, token_counts)
from clickframe.plans.spec import (CATEGORICAL, DENSE_SEQ, EMBEDDING, META, NUMERIC, SEQUENCE, DatasetSpec,
                                   Feature)


def fill_missing(df: DataFrame, columns=None) -> DataFrame:
    """Null becomes '' for strings, 0 for integers and 0.0 for floats; NaN stays.

    ``coalesce`` is used rather than ``fillna``, which would also replace NaN.
    """
    cols = []
    for f in df.schema.fields:
        v = fill_value(f.dataType) if (columns is None or f.name in columns) else None
        if v is None:
            cols.append(F.col(f.name))
        else:
            cols.append(F.coalesce(F.col(f.name), F.lit(v).cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def _clean(df: DataFrame, feats: list[Feature], labels: list[str]) -> DataFrame:
    """The same for training and later rows: fill by type, lower case, and '' for a feature's ``fill_na`` text."""
    texts = [f for f in feats if f.type in (CATEGORICAL, SEQUENCE) and (f.lower or f.fill_na is not None)]
    out = fill_missing(df, [f.name for f in feats if f.type != META and f not in texts] + labels)
    for f in texts:
        out = out.withColumn(f.name, _token(f)(F.col(f.name)) if f.type == CATEGORICAL
                             else F.transform(_items(out, f), _token(f)))
    return out


def _token(f: Feature) -> Callable[[Column], Column]:
    """How a value of the feature becomes a token; '' stands for a missing one."""
    def token(x: Column) -> Column:
        x = F.coalesce(x.cast("string"), F.lit(""))
        x = F.when(x == F.lit(str(f.fill_na)), "").otherwise(x) if f.fill_na is not None else x
        return F.lower(x) if f.lower else x
    return token


def _items(df: DataFrame, f: Feature) -> Column:
    """A sequence value as an array."""
    return F.col(f.name) if isinstance(df.schema[f.name].dataType, T.ArrayType) else split_tokens(F.col(f.name), f.splitter)


def _own_id(oov: int, missing: int) -> Callable[[Column], Column]:
    """An integer as its own id; ids that training doesn't reach give OOV."""
    return lambda x: F.least(F.coalesce(x.cast("long"), F.lit(missing)), F.lit(oov)).cast("long")


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    """Each key that isn't null as text, and how often it occurs."""
    return df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("token")).agg(F.count(F.lit(1)).alias("freq"))


@dataclass
class EncoderModel:
    """A fitted encoder: the spec, vocabularies and scaler state."""

    spec: DatasetSpec
    vocab: Vocabulary
    scalers: dict
    owners: dict

    def vocab_name(self, f: Feature) -> str:
        return self.owners.get(f.name, f.name)

    def grow(self, df: DataFrame) -> EncoderModel:
        """This encoder with ids for the growing meta keys that ``df`` adds, by their count there; no other id changes."""
        vocab = self.vocab
        for f in self.spec.active():
            if f.grow:
                vocab, _ = extend_vocab(vocab, f.name, _key_counts(df, f.name), [F.col("freq").desc(), F.col("token").asc()], keep_empty=True)
        return replace(self, vocab=vocab)

    def transform(self, df: DataFrame, keep=()) -> DataFrame:
        """Encode every active feature by its type; vectors pass through.

        ``keep`` names extra columns carried through unchanged (for example a split label).
        """
        spec = self.spec
        feats = spec.active()
        out = _clean(df, feats, list(spec.labels))
        cats = [f for f in feats if f.type == CATEGORICAL and f.remap and not f.bucket]
        seqs = [f for f in feats if f.type == SEQUENCE and f.remap]
        for f in feats:
            if f.bucket == "hash":
                out = out.withColumn(f.name, hash_bucket(f.name, f.buckets).cast("long"))
            elif f.bucket == "quantile":
                out = out.withColumn(f.name, bucketize(f.name, self.scalers[f.name]).cast("long"))
            elif f.type == CATEGORICAL and not f.remap:
                out = out.withColumn(f.name, _own_id(oov := self.vocab.oov[self.vocab_name(f)], oov)(F.col(f.name)))
            elif f.type == SEQUENCE and not f.remap:
                oov, fit = self.vocab.oov[self.vocab_name(f)], fit_pre if f.padding == "pre" else fit_post
                ids = or_empty(F.transform(_items(out, f), _own_id(oov, 0)), "bigint")
                out = out.withColumn(f.name, fit(ids, f.max_len, F.lit(0).cast("long")))
        out = encode_sequences(out, self.vocab, spec.key, [
            SequenceColumn(f.name, self.vocab_name(f), f.max_len, f.padding, f.splitter) for f in seqs],
            scalars={f.name: self.vocab_name(f) for f in cats})
        out = encode_categorical(out, self.vocab, {f.name: f.name for f in feats if f.grow})
        for f in feats:
            if f.type == NUMERIC and f.normalizer:
                shift, div = self.scalers[f.name]
                out = out.withColumn(f.name, apply_affine(f.name, shift, div))
        wanted = [spec.key] + list(keep) + list(spec.passthrough) + [f.name for f in feats] + list(spec.labels)
        seen, cols = set(), []
        for c in wanted:
            if c not in seen:
                seen.add(c)
                cols.append(c)
        return out.select(*cols)

    def feature_map(self) -> dict:
        """Per-feature size, OOV id, width and offset, with field and feature totals."""
        feats, offset, total, n_fields = OrderedDict(), 0, 0, 0
        for f in self.spec.active():
            info = {"type": f.type, "source": f.source}
            shared = f.name in self.owners and self.owners[f.name] != f.name
            if f.bucket:
                info.update(vocab_size=f.buckets, oov_idx=None, width=1)
            elif f.type in (CATEGORICAL, SEQUENCE):
                oov = self.vocab.oov[self.vocab_name(f)]
                info.update(vocab_size=oov + 1, oov_idx=oov, padding_idx=0,
                            width=(f.max_len if f.type == SEQUENCE else 1))
            elif f.type == NUMERIC:
                info.update(vocab_size=1, oov_idx=None, width=1)
            elif f.type == EMBEDDING:
                info.update(vocab_size=1, oov_idx=None, width=None)
            elif f.grow:
                info.update(vocab_size=self.vocab.oov[f.name] + 1, oov_idx=self.vocab.oov[f.name], width=1)
            else:
                info.update(vocab_size=0, oov_idx=None, width=None)
            info["shared_with"] = self.owners[f.name] if shared else None
            if f.type not in (META, DENSE_SEQ):
                n_fields += 1
            info["offset"] = offset
            if not shared and f.type not in (META, DENSE_SEQ):
                offset += info["vocab_size"]
                total += info["vocab_size"]
            if f.type == NUMERIC and f.normalizer:
                info["scaler"] = {"kind": f.normalizer, "shift": self.scalers[f.name][0], "div": self.scalers[f.name][1]}
            feats[f.name] = info
        return {"dataset_id": self.spec.dataset_id, "num_fields": n_fields, "total_features": total,
                "labels": list(self.spec.labels), "features": feats}

    def catalog(self, spark: SparkSession) -> DataFrame:
        fm = self.feature_map()
        rows = [(name, i["type"], int(i["vocab_size"]), i["oov_idx"], i["width"], i["shared_with"], int(i["offset"]),
                 fm["num_fields"], int(fm["total_features"])) for name, i in fm["features"].items()]
        schema = ("feature string, feature_type string, vocab_size bigint, oov_id bigint, width int, "
                  "shared_with string, offset bigint, num_fields int, total_features bigint")
        return spark.createDataFrame(rows, schema)

    def save(self, path: str) -> None:
        """Write vocabularies, the feature map and scalers, then the manifest last."""
        spark = self.vocab.table.sparkSession
        self.vocab.table.write.mode("overwrite").parquet(f"{path}/vocab")
        state = {"spec": _spec_to_json(self.spec), "oov": self.vocab.oov, "scalers": self.scalers,
                 "owners": self.owners, "feature_map": self.feature_map()}
        _write_text(spark, f"{path}/feature_map", json.dumps(state, sort_keys=True))
        _write_text(spark, f"{path}/manifest", json.dumps({"dataset_id": self.spec.dataset_id, "complete": True}))

    @staticmethod
    def load(spark: SparkSession, path: str, dataset_id: str) -> "EncoderModel":
        """Load a saved encoder; a manifest for another dataset id is an error."""
        man = read_manifest(spark, path)
        if man is None:
            raise FileNotFoundError(f"no encoder manifest under {path}")
        if man.get("dataset_id") != dataset_id:
            raise ValueError(f"encoder under {path} is for dataset {man.get('dataset_id')!r}, not {dataset_id!r}")
        state = json.loads(_read_text(spark, f"{path}/feature_map"))
        spec = _spec_from_json(state["spec"])
        table = spark.read.schema(VOCAB_SCHEMA).parquet(f"{path}/vocab")
        scalers = {k: tuple(v) for k, v in state["scalers"].items()}
        return EncoderModel(spec, Vocabulary(table, {k: int(v) for k, v in state["oov"].items()}), scalers,
                            state["owners"])


class Encoder:
    """Fits an :class:`EncoderModel` on training rows only."""

    def __init__(self, spec: DatasetSpec):
        self.spec = spec

    def fit(self, train: DataFrame) -> EncoderModel:
        spec = self.spec
        feats = spec.active()
        filled = _clean(train, feats, [])
        cats = [f for f in feats if f.type == CATEGORICAL and f.remap and not f.bucket]
        seqs = [f for f in feats if f.type == SEQUENCE and f.remap]
        open_ended = {f.name: f.splitter for f in feats if f.type == SEQUENCE and f.max_len == 0}
        if open_ended:
            longest = dict(longest_values(filled, (), open_ended).collect())
            spec = replace(spec, features=tuple(
                replace(f, max_len=longest.get(f.name, 1)) if f.name in open_ended else f for f in spec.features))
        vocab = Vocabulary(train.sparkSession.createDataFrame([], VOCAB_SCHEMA), {})
        if cats or seqs:
            counts = token_counts(filled, [f.name for f in cats], {f.name: f.splitter for f in seqs})
            vocab = fit_vocab(counts, {f.name: f.min_freq for f in cats + seqs})
            vocab = Vocabulary(vocab.table.cache(), vocab.oov)
        owners = {}
        groups = OrderedDict()
        for f in feats:
            if f.share_embedding:
                groups.setdefault(f.share_embedding, []).append(f.name)
        if groups:
            vocab = merge_shared_groups(vocab, groups)
        for owner, others in groups.items():
            owners[owner] = owner
            for o in others:
                owners[o] = owner
        for f in feats:
            if f.type in (CATEGORICAL, SEQUENCE) and not f.remap and not f.bucket:
                ids = filled.select(F.explode(_items(filled, f)).alias(f.name)) if f.type == SEQUENCE else filled
                iv = identity_vocab(ids, f.name)
                vocab = Vocabulary(vocab.table.unionByName(iv.table), {**vocab.oov, **iv.oov})
        for f in feats:
            if f.grow:
                keys = fit_vocab(_key_counts(train, f.name).select(F.lit(f.name).alias("field"), "token", F.col("freq").alias("n")), na_value="\0")
                vocab = Vocabulary(vocab.table.unionByName(keys.table), {**vocab.oov, f.name: keys.oov.get(f.name, 1)})
        scalers = {f.name: tuple(x for x in exact_quantiles(filled, f.name, [i / f.buckets for i in range(1, f.buckets)])
                                 if x is not None) for f in feats if f.bucket == "quantile"}
        std_cols = [f.name for f in feats if f.type == NUMERIC and f.normalizer == "standard"]
        mm_cols = [f.name for f in feats if f.type == NUMERIC and f.normalizer == "minmax"]
        if std_cols:
            scalers.update(fit_standard(filled, std_cols))
        if mm_cols:
            scalers.update(fit_minmax(filled, mm_cols))
        return EncoderModel(spec, vocab, scalers, owners)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r[0] for r in spark.read.text(path).collect())


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """The manifest under ``path``, or None when there is none."""
    try:
        return json.loads(_read_text(spark, f"{path}/manifest"))
    except AnalysisException:
        return None


def _spec_to_json(spec: DatasetSpec) -> dict:
    return {"dataset_id": spec.dataset_id, "key": spec.key, "labels": list(spec.labels),
            "passthrough": list(spec.passthrough), "features": [asdict(f) for f in spec.features]}


def _spec_from_json(d: dict) -> DatasetSpec:
    return DatasetSpec(d["dataset_id"], d["key"], tuple(Feature(**f) for f in d["features"]), tuple(d["labels"]),
                       tuple(d.get("passthrough", ())))
