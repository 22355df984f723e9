"""Packing under several limits; texts are made up for these tests."""

import collections
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickframe.llm.instruction_packing import Limits, pack_examples
from clickframe.llm.tokens import BYTE_TOKENIZER, tokenizer_file


def _rows():
    draw = random.Random(4)
    words = ["word", "Other", "x1", "naïve", "don't", "\n", "  "]
    rows = [(i, " ".join(draw.choices(words, k=draw.choice([1, 2, 5, 60, 400]))), draw.choice([None, "Tell me more.", "Why? " * 30]))
            for i in range(400)]
    rows += [(900, None, None), (901, "", ""), (902, "long text " * 9000, "ask"), (903, "short", "long prompt " * 4000), (None, "no id", "")]
    return [*rows, rows[3], rows[3]]


@pytest.mark.parametrize("prompt,limits", [(None, Limits()), ("text_before", Limits(512, 12, 300)), ("text_before", Limits(64, 1, 64))])
def test_pieces_rebuild_every_example_within_the_limits(spark, prompt, limits):
    frame = spark.createDataFrame(_rows(), "doc_id long, text string, text_before string").selectExpr("*", "'x' as start", "1 as offset")
    found = pack_examples(frame.repartition(3), prompt, limits).collect()
    tokenizer, want = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER)), collections.Counter()
    examples = {}
    for doc_id, text, before in _rows():
        first = tokenizer.encode(before or "", add_special_tokens=False).ids if prompt else []
        ids = [*first, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc_id] += len(ids)
        examples[doc_id] = (np.array(ids, "<u4"), len(first))
    sequences = collections.defaultdict(list)
    for r in found:
        ids, first = examples[r.doc_id]
        assert r.doc_tokens == len(ids) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        assert r.loss_tokens == max(0, r.start + r.length - max(r.start, first))
        want[r.doc_id] -= r.length
        sequences[r.sequence_id].append((r.offset, r.length, r.loss_tokens))
    assert not any(want.values())
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length, _ in sorted(parts))])
        assert [at for at, _, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= limits.tokens
        assert len(parts) <= limits.segments and sum(loss for _, _, loss in parts) <= limits.loss
    if not prompt:  # every sequence is full or needs no padding
        assert all((n := sum(length for _, length, _ in parts)) & (n - 1) == 0 for parts in sequences.values())
        once = collections.Counter((r.doc_id, r.start) for r in found if r.doc_id not in (3, None))
        assert set(once.values()) == {1}


def test_no_examples_give_no_sequences(spark):
    assert pack_examples(spark.createDataFrame([], "doc_id long, text string")).count() == 0
