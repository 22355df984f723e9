"""Each encoder option, fitted on training rows and applied to rows that training has not seen."""

import pytest

from clickframe.operators.encode import SequenceColumn, encode_sequences
from clickframe.operators.vocab import fit_vocab, token_counts
from clickframe.plans.encoder import Encoder
from clickframe.plans.spec import CATEGORICAL, SEQUENCE, DatasetSpec, Feature


def encoded(spark, feature, train, later):
    """The encoded values of ``later``, and the feature's entry in the feature map."""
    kind = feature_type(train)
    rows = [spark.createDataFrame(list(enumerate(part)), f"k long, f {kind}") for part in (train, later)]
    model = Encoder(DatasetSpec("options", "k", (feature,))).fit(rows[0])
    return [r["f"] for r in model.transform(rows[1]).orderBy("k").collect()], model.feature_map()["features"]["f"]


def feature_type(values):
    first = next(v for v in values if v is not None)
    return {list: "array<bigint>", str: "string", float: "double", int: "bigint"}[type(first)]


def test_lower_case_sequence(spark):
    got, info = encoded(spark, Feature("f", SEQUENCE, lower=True, max_len=3), ["A^b^a", "B^a"], ["a^B", "A^C", None])
    assert info["oov_idx"] == 3
    assert got == [[0, 1, 2], [0, 1, 3], [0, 0, 0]]


def test_fill_text_of_a_category_has_no_id(spark):
    got, info = encoded(spark, Feature("f", CATEGORICAL, fill_na="none"), ["a", "none", None, "none"], ["a", "none", None, "x"])
    assert info["oov_idx"] == 2
    assert got == [1, 2, 2, 2]


def test_fill_text_in_a_sequence_is_padding(spark):
    got, _ = encoded(spark, Feature("f", SEQUENCE, fill_na="none", max_len=3), ["a^none^b", "a"], ["none^b^x", None])
    assert got == [[0, 2, 3], [0, 0, 0]]


def test_sequence_as_long_as_the_longest_in_training(spark):
    got, info = encoded(spark, Feature("f", SEQUENCE, max_len=0), ["a^b", "a^a^b^a"], ["a^b^a^b^b", "b"])
    assert info["width"] == 4
    assert got == [[2, 1, 2, 2], [0, 0, 0, 2]]


def test_sequence_of_ready_ids(spark):
    got, info = encoded(spark, Feature("f", SEQUENCE, remap=False, max_len=3, padding="post"), [[3, 1], [5]], [[5, 9, None, 2], None])
    assert info["oov_idx"] == 6
    assert got == [[5, 6, 0], [0, 0, 0]]


def test_quantile_buckets(spark):
    train = [float(i) for i in range(101)]
    got, info = encoded(spark, Feature("f", CATEGORICAL, bucket="quantile", buckets=4), train, [-5.0, 25.0, 74.9, 1e9, float("nan")])
    assert info["vocab_size"] == 4
    assert got == [0, 1, 2, 3, None]


def test_hash_buckets(spark):
    got, info = encoded(spark, Feature("f", CATEGORICAL, bucket="hash", buckets=7), ["a"], ["a", "b", "a", None])
    assert info["vocab_size"] == 7
    assert got[0] == got[2] and all(0 <= x < 7 for x in got)


def test_buckets_are_for_categories():
    with pytest.raises(ValueError):
        Feature("f", SEQUENCE, bucket="hash")


def test_rare_tokens_of_a_large_vocabulary_are_found_beside_frequent_ones(spark):
    rows = spark.createDataFrame([(i, "^".join(["often", f"t{i}", "", f"t{i % 7}"]), f"c{i % 2}") for i in range(40)],
                                 "k long, s string, c string")
    vocab = fit_vocab(token_counts(rows, ["c"], {"s": "^"}))
    later = rows.union(spark.createDataFrame([(40, "often^new", "new"), (41, None, None)], rows.schema))

    def encoded(frequent_rows):
        out = encode_sequences(later, vocab, "k", [SequenceColumn("s", "s", 5)], {"c": "c"}, frequent_rows)
        return {r["k"]: (r["s"], r["c"]) for r in out.collect()}
    ids = {r["token"]: r["id"] for r in vocab.of("s").collect()}
    all_frequent, split = encoded(1000), encoded(6)
    assert split == all_frequent and len(split) == 42
    assert split[9] == ([0, ids["often"], ids["t9"], 0, ids["t2"]], 2)
    assert split[40] == ([0, 0, 0, ids["often"], vocab.oov["s"]], 3) and split[41] == ([0] * 5, 3)
