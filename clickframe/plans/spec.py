"""Declared feature specs. A spec names each feature's type and treatment; fitting
completes it with vocabulary sizes, OOV ids and scaler state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

CATEGORICAL, SEQUENCE, NUMERIC, META, EMBEDDING, DENSE_SEQ = (
    "categorical", "sequence", "numeric", "meta", "embedding", "dense_seq")
FEATURE_TYPES = (CATEGORICAL, SEQUENCE, NUMERIC, META, EMBEDDING, DENSE_SEQ)


@dataclass(frozen=True)
class Feature:
    """One feature and its treatment.

    ``fill_na`` is the text that stands for a missing value; like '' it gets no id of its own. A sequence with
    ``max_len`` 0 is as long as the longest in training. Without ``remap`` values are ids already. ``bucket`` turns a
    categorical feature into ``buckets`` ranges of equally many training values ('quantile') or hash values ('hash'). A
    meta key with ``grow`` gets ids that later splits extend, so that every key has one.
    """

    name: str
    type: str
    source: str = ""
    active: bool = True
    min_freq: int = 1
    max_len: int = 50
    padding: str = "pre"
    splitter: str = "^"
    share_embedding: str | None = None
    normalizer: str | None = None
    remap: bool = True
    lower: bool = False
    fill_na: object = None
    bucket: str | None = None
    buckets: int = 10
    grow: bool = False

    def __post_init__(self):
        if self.bucket not in (None, "hash", "quantile") or (self.bucket and self.type != CATEGORICAL):
            raise ValueError(f"{self.name}: bucket is 'hash' or 'quantile', for categorical features")
        if self.grow and self.type != META:
            raise ValueError(f"{self.name}: only meta keys grow")
        if self.type not in FEATURE_TYPES:
            raise ValueError(f"{self.name}: unknown feature type {self.type!r}")


@dataclass(frozen=True)
class DatasetSpec:
    dataset_id: str
    key: str
    features: tuple[Feature, ...]
    labels: tuple[str, ...] = ()
    passthrough: tuple[str, ...] = field(default=())

    def active(self) -> list[Feature]:
        return [f for f in self.features if f.active]

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise KeyError(name)


def select_features(spec: DatasetSpec, names: Sequence[str] | None = None, source: str | None = None,
                    type: str | None = None) -> list[Feature]:
    """Active features narrowed by name, source or type, in spec order."""
    out = []
    for f in spec.active():
        if names is not None and f.name not in names:
            continue
        if source is not None and f.source != source:
            continue
        if type is not None and f.type != type:
            continue
        out.append(f)
    return out
