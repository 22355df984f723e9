"""Text operators against brute-force versions, on small rows made up for these tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickframe.llm import (exact_copies, languages, mixture, near_copies, packing, page_text, quality, toxicity,
                            url_rules, vectors)
from clickframe.llm.tokens import WORD_TOKENIZER, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string"


def _texts(n=60, seed=1):
    """Random word strings with near copies, exact copies, empty, null and very long texts, and one repeated row."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for i in range(n):
        own = draw.choices(words, k=draw.choice([1, 3, 40, 90]))
        rows.append(" ".join(own))
        if len(own) > 80:
            rows.append(" ".join([*own[:-2], "changed"]))
    rows += [rows[0], rows[0], "", None, " \t\n", "...", " ".join(draw.choices(words, k=9000))]
    rows = [(i, text, None, draw.choice(["a", "b", None]), 0, "x") for i, text in enumerate(rows)]
    return [*rows, rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_equal_all_pairs(docs, nothing):
    sets = []
    for row in docs.collect():
        words = re.findall(r"\w+", (row.text or "").lower())
        sets.append((row.doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    links = collections.Counter()
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and len(x & y) >= 0.8 * len(x | y):
                links[a] += 1
                links[b] += 1
    found = near_copies.join_near_copies(docs).collect()
    repeated = docs.groupBy("doc_id").count().where("count > 1").first()[0]
    assert {r.doc_id: r.links for r in found if r.doc_id != repeated} == {a: links[a] for a, _ in sets if a != repeated}
    assert len(found) == len(sets) and sum(links.values()) > 20
    assert near_copies.join_near_copies(nothing).count() == 0


def test_large_groups_are_compared_across_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 6_000)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(30)]
    found = near_copies.join_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.links) for r in found} == {(0, 29)}


def test_near_copies_with_missing_and_repeated_ids(spark):
    a, b = ([f"{x}{i}" for i in range(60)] for x in "ab")
    texts = [(None, a), (None, [*a, "end"]), (1, [*a, "stop"]), (2, b), (3, [*b, "end"]), (3, [*a, "last"]), (None, ["c", *b]),
             (None, ["d"] * 9), (None, ["only"])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts], "doc_id long, text string")
    found = sorted(((r.class_id or 0, r.links) for r in near_copies.join_near_copies(docs).collect()))
    assert found == [(0, 0), (0, 0), *[(1, 3)] * 4, *[(2, 2)] * 3]
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(" ".join(texts[i][1]) for i in (2, 3, 7, 8))


def test_exact_copies_keep_the_largest_id(docs, nothing):
    groups = collections.defaultdict(list)
    rows = docs.collect()
    for row in rows:
        groups[row.text or ""].append(row.doc_id)
    want = sorted((i, max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    for archived in (F.col("doc_id") < 30, F.lit(False), F.lit(True)):
        found = exact_copies.find_copies(docs, archived).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
        assert sum(r.kept for r in found) == len(groups)
    assert exact_copies.find_copies(nothing, F.lit(True)).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(0).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    assert sorted(exact_copies.slots(keys, exact_copies.perfect_hash(keys))) == list(range(5000))


def test_mix_meets_its_targets(docs, nothing):
    docs = docs.where("doc_id < 60 or text is null")
    rows = mixture.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == sorted(
        (r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect())
    taken, sums = collections.Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[r.target] += r.taken
        reached = sums.setdefault(r.target, {r.target // r.source_size * r.source_size})
        reached |= {n + r.size for n in reached}
    for target, n in taken.items():
        assert abs(n - target) <= min(abs(best - target) for best in sums[target]) + 3
    assert sorted(rows) == sorted(mixture.mix_sources(docs).collect())
    assert mixture.mix_sources(nothing).count() == 0
    assert mixture.share_targets([10, 1, 100], [1, 2, 3]) == [27.0, 3.0, 81.0]


def test_packed_pieces_rebuild_every_document(docs, nothing):
    tokenizer, want = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)), []
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(row.doc_id, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes()))
                 for k in range(0, len(ids), 4096)]
    found, places = packing.pack_documents(docs).collect(), collections.defaultdict(list)
    assert sorted(tuple(r)[:5] for r in found) == sorted(want)
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert packing.pack_documents(nothing).count() == 0


def test_packing_comes_near_the_least_number_of_sequences():
    lengths = np.minimum(np.random.default_rng(0).lognormal(6, 1.3, 50_000).astype(int) + 1, 4096)
    _, _, n, first, _ = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    assert (first + n).max() <= 1.002 * lengths.sum() / 4096 + 1


def test_languages_of_held_out_texts(spark, small, nothing):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    held = F.col("doc_id") % 4 == 0
    found = languages.predict_languages(docs, languages.fit_languages(docs.where(~held))).alias("p")
    right = found.join(docs.where(held & F.col("lang").isNotNull()), "doc_id").select(F.expr("avg(int(lang = lang_pred))"))
    assert right.first()[0] >= 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?")], "doc_id long, text string")
    model = languages.fit_languages(docs)
    assert {(r.lang_pred, r.score) for r in languages.predict_languages(odd, model).collect()} == {("und", 0.0)}
    assert languages.fit_languages(nothing) is None
    assert {r.lang_pred for r in languages.predict_languages(odd, None).collect()} == {"und"}


@pytest.mark.parametrize("fit,score,label,column", [
    (quality.fit_quality, quality.score_quality, "quality", "quality"),
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic", "toxicity")])
def test_classifiers_rank_held_out_documents(spark, medium, nothing, fit, score, label, column):
    docs, labels = (spark.read.parquet(os.path.join(medium, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    model = fit(docs, labels.where(~held))
    rows = score(docs, model).withColumnRenamed(column, "score").join(labels.where(held), "doc_id").collect()
    good, bad = ([r.score for r in rows if r[label] == k] for k in (1, 0))
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) >= 0.85
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id long, text string")
    assert all(0 <= r[1] <= 1 for r in score(odd, model).collect()) and score(odd, model).count() == 3
    assert fit(nothing, labels) is None and score(odd, None).count() == 3 and score(nothing, model).count() == 0


def test_page_text_leaves_everything_around_the_article_out():
    page = """<html><head><title>no</title></head><body><nav><a href=x>menu</a></nav><div class="ad">buy</div>
        <article><h1>The&nbsp;title</h1><p>Some <b>bold</b>\n text &amp; more<br>of it<p>Short.<script>var a="<p>"</script>
        <div class="comments"><p>I was first</p></div></article><footer>legal</footer></body></html>"""
    assert page_text.main_text(page) == "The title\n\nSome bold text & more of it\n\nShort."
    plain = "<div>Home</div><p>" + "It is one of the things that we have to do. " * 8 + "</p><p>Short one.</p>"
    assert page_text.main_text(plain).endswith("\n\nShort one.") and page_text.main_text("") == ""


@pytest.mark.parametrize("page", [
    '<div class="site has-sidebar"><article>{}</article><div class="sidebar"><p>Other</p></div></div>',
    '<div id="content" class="no-sidebar"><main>{}</main></div>',
    '<article class="post category-social">{}</article><div id="comments"><article>I was first</article></div>',
    '<article><div class="text-widget">{}</div><div class="share">Tweet</div></article>',
    '<article><section id="related-work">{}</section></article>',
    '<div class="sidebar-left">{}</div>'])
def test_names_never_take_the_article_away(page):
    story = "It is one of the things that we have to do. " * 8
    text = page_text.main_text(page.format(f'<h2 id="related-work">Related work</h2><p class="notice">{story}</p>'))
    assert text == f"Related work\n\n{story.strip()}"


def test_page_text_finds_the_story_outside_of_articles():
    story = "It is one of the things that we have to do. " * 8
    page = f"<article><h3>Card</h3><p>A teaser.</p></article><div>{story}</div><article>More news</article>"
    assert page_text.main_text(page) == story.strip()
    page = f"<div>Home</div><article><p>{story}</p><p>xyz</p></article><div>By us</div><div>{story}</div><footer>{story}</footer>"
    assert page_text.main_text(page).split("\n\n") == [story.strip(), "xyz", "By us", story.strip()]
    assert page_text.main_text("<div>Home</div><article>xyz</article><div>It is what we have to do for you and for them in "
                               "this part of the page.</div>") == "xyz"


def test_page_text_keeps_linked_blocks_of_the_article():
    story = "It is one of the things that we have to do. " * 8
    page = f"""<article><h2><a href=x>Linked title</a></h2><p>{story}</p><ul><li><a href=y>Source one</a><li><a href=z>Source
        two</a></ul></article><article><a href=q>Other news</a></article><div><a href=r>Imprint</a></div>"""
    assert page_text.main_text(page).split("\n\n") == ["Linked title", story.strip(), "Source one", "Source two"]
    coded = "".join(f"&#{ord(c):05};" for c in "ten letter")
    assert page_text.main_text(f"<p>{story}<a href=x>{coded * 6}</a></p>") == story + "ten letter" * 6


def test_url_list_and_mined_rules(spark):
    rows = [(i, f"http://h{i}.example.com/en/{i}") for i in range(40)] + [(100 + i, f"http://h.example.com/de/{i}") for i in range(40)]
    rows += [(200, "https://WWW.Example.com/en/x?q#f"), (201, "http://a.org/en/1"), (202, "http://a.org/de/1"), (203, None),
             (204, "nonsense"), (205, "http://notexample.com"), (206, "http://example.com")]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert found[0] == ("h0.example.com", "/en/0", "example.com/en/", "block")
    assert found[200] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[201][2:] == (None, "block") and found[202][2:] == (None, "allow")
    assert found[203] == found[204] == ("", "", None, "allow") and found[206] == ("example.com", "", None, "allow")


def test_mined_rules_count_urls_that_no_list_rule_fits(spark):
    rows = [(i, f"http://h{i}.example.com/en/{i}") for i in range(40)] + [(100 + i, f"http://a{i}.org/en/{i}") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = url_rules.judge_urls(pages, {"example.com/en/": "block"}).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(40))
    assert {r.verdict for r in url_rules.judge_urls(pages, {"com/": "allow"}).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), {"example.com/en/": "block"}).count() == 0


def test_vector_search_finds_most_true_neighbours(spark):
    draw = np.random.default_rng(3)
    table = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(1500, 16)))]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, table[0][1]), (2080, [1.0])]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found = vectors.search(frame, frame.where("vec_id % 20 = 0"), 20).collect()
    ids, matrix = np.array([*range(1500), 2060]), np.array([v for _, v in table] + [table[0][1]])
    hits = 0
    for query in sorted({r.query_id for r in found}):
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -np.inf
        hits += len(set(ids[np.argsort(-scores)[:20]]) & {r.vec_id for r in found if r.query_id == query})
    assert len(found) == 76 * 20 and hits >= 0.9 * len(found)
    assert vectors.search(frame.where("vec_id > 2079"), frame, 20).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).withColumn("kept_id", F.lit("clash"))
    docs = docs.union(docs.limit(1))
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns and kept.count() > 0.8 * docs.count()
        if name == "exact_dedup":
            assert kept.count() == docs.select("text").distinct().count()
        docs = kept
    assert corpus_pipeline.STAGES[4][1](spark, docs, small).count() >= docs.count()


def test_urls_with_many_common_fields_are_judged_in_seconds(spark):
    fields = "&".join(f"f{i}=1" for i in range(40))
    rows = [(i, f"http://h{i}.example.com/en/{i}?{fields}") for i in range(300)] + [(400 + i, f"http://a{i}.org/de/{i}") for i in range(300)]
    rows += [(900, f"http://b.net/x?{fields}"), (901, "http://b.net/x?f1=1")]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'x' as rule", "1 as tokens")
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, {"example.com/en/": "block"}).collect()}
    assert all((verdict == "block") == (i < 300 or i >= 900) for i, verdict in found.items())


def test_mixing_and_near_copies_with_missing_and_repeated_ids(spark):
    rows = [(i if i % 2 else None, f"text{i} " * 50, "b" if i % 3 else "a", "x") for i in range(60)]
    docs = spark.createDataFrame([*rows, *rows[:6]], "doc_id long, text string, source string, size string")
    planned = mixture.mix_sources(docs).agg(F.sum("taken")).first()[0]
    kept = corpus_pipeline.mix_sources(spark, docs, "")
    assert kept.columns == docs.columns and kept.agg(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == planned
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 60
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_whole_pipeline_packs_what_is_left(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.count() > 100 and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
