"""Lexical search against plain scoring of all pairs, on texts made up for these tests."""

import collections
import math
import random
import re

import pytest

from clickframe.llm import lexical_search
from clickframe.llm.lexical_search import search_documents


def _plain(docs, items, best):
    terms = [(i, collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))))
             for i, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    holding = collections.Counter(w for _, t in terms for w in t)
    out = []
    for item, text in items:
        scored = []
        for i, own in terms:
            norm = 75 + 25 * own.total() * n_docs // max(n_terms, 1)
            score = 0
            for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                score += weight * (1000000000 * own[w] // (1000 * own[w] + 12 * norm))
            if score > 0:
                scored.append((-score, i))
        out += [(item, k + 1, i, -score) for k, (score, i) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.mark.parametrize("block", [500, 1 << 20])
def test_search_equals_plain_scoring(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "_BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "BATCH_CHARS", 1500)
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeéÉ1", k=draw.randrange(1, 5))) for _ in range(300)]
    common = words[:12]
    text = lambda n: draw.choice([" ", "_", ", "]).join(draw.choices(common, k=n) + draw.choices(words, k=n)).title()
    docs = [(i, text(draw.choice([1, 4, 20, 60]))) for i in range(300)]
    docs += [(500, None), (501, ""), (502, "-- ! __"), (503, text(20_000)), (504, docs[3][1]), (505, docs[3][1])]
    items = [(i, text(draw.choice([1, 10, 30]))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "zzzzzz"), (93, docs[3][1]), (94, "a a a a " + words[40])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search_documents(table, asked, 20).collect()
    assert sorted(map(tuple, found)) == _plain(docs, items, 20) and len(found) > 300
    assert search_documents(table.limit(0), asked).count() == search_documents(table, asked.limit(0)).count() == 0
