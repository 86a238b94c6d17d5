"""Operators on single texts: against plain versions of their rules, and on odd rows.

Addresses, numbers, keys and texts in this file are made up for the tests.
"""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eltkit.llm import byte_model, languages, personal_data, quality_rules, secrets, web_text
from eltkit.session import read_table

PROSE = "The quick brown fox jumps over the lazy dog near the river bank. "


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None), (2, ""), (3, PROSE * 2), (3, PROSE * 2), (None, "a b"), (4, "x" * 300_000), (5, " \n\t "), (6, "é中 " * 50_000)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"words": F.lit(1), "spans": F.lit("a"), "kept": F.lit(0)})


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    return len({i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)})


def test_quality_measures_equal_a_plain_count(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    got = {r.doc_id: r for r in quality_rules.document_quality_query(spark, sf0001).collect()}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        lines = [x for x in row.text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        found = got[row.doc_id]
        assert (found.n_words, found.word_chars, found.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert found.n_repeat_words == repeated_words(row.text)


def test_quality_rules_on_odd_rows_and_bad_lines(spark, odd_docs):
    assert quality_rules.assess(odd_docs).count() == odd_docs.count()
    assert quality_rules.clean(odd_docs.limit(0)).count() == 0
    lines = [" ".join(f"Word{i}x{j} saw thing{i}{j} go on{i}{j}." for j in range(5)) for i in range(5)]
    lines[2:2] = ["", " ", ""]
    docs = spark.createDataFrame([(1, "\n".join([*lines, "Home | News | Sport | Login", "All rights reserved."])),
                                  (2, "\n".join(["a | b | c | d | e | f"] * 3 + lines[:1]) + " x" * 40)], "doc_id long, text string")
    assert [(r.doc_id, r.text) for r in quality_rules.clean(docs).collect()] == [(1, "\n".join(lines))]


def test_personal_data_spans_and_masks(spark, odd_docs):
    text = "é a@b.com or 1.2.3.400, 1.2.3.4 card 4111 1111 1111 1111 not 4111 1111 1111 1112; IBAN DE89 3704 0044 0532 0130 00"
    docs = spark.createDataFrame([(1, text), (2, "clean")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans]
             for r in personal_data.find(docs).select("doc.doc_id", "spans").collect()}
    assert found == {1: [("email", "a@b.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
                         ("account", "DE89 3704 0044 0532 0130 00")], 2: []}
    masked = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert masked == {1: "é <EMAIL> or 1.2.3.400, <IP> card <CARD> not 4111 1111 1111 1112; IBAN <ACCOUNT>", 2: "clean"}
    same = personal_data.mask(odd_docs)
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs).isEmpty()


def test_secrets_by_pattern_and_by_character_models(spark, odd_docs):
    model = secrets.train(spark.createDataFrame([(PROSE * 50 + " user_account_number_12 get_value_of_item_3",)], "text string"))
    text = 'é Password: "abcdefghijkl" AKIAABCDEFGHIJ2345 deadbeefdeadbeef qX7zK9vB2mW4pR8tY6uJ3hG5 the_name_of_the_user_account_12 token=short'
    found = [(kind, text[start:end]) for kind, start, end, _ in secrets.spans(text, model)]
    assert found == [("assign", 'Password: "abcdefghijkl'), ("access", "AKIAABCDEFGHIJ2345"), ("hex", "deadbeefdeadbeef"),
                     ("random", "qX7zK9vB2mW4pR8tY6uJ3hG5")]
    assert all(not r.spans for r in secrets.find(odd_docs, model).collect())
    assert secrets.find(odd_docs, secrets.train(odd_docs.limit(0))).count() == odd_docs.count()


def test_character_models_on_held_out_keys_and_words(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = secrets.train(docs.where("doc_id % 2 = 0"))
    for length in (16, 20, 32):
        keys = secrets.random_strings(1200, 99, length, length)
        caught = [bool(secrets.spans(f"key {x} end", model)) for x in keys]
        # Each alphabet by itself, small letters alone included.
        assert min(np.mean(caught[i::len(secrets.ALPHABETS)]) for i in range(len(secrets.ALPHABETS))) > 0.95
    ordinary = ["the_name_of_the_user_account", "THE_NAME_OF_THE_USER_ACCOUNT", "internationalization", "-" * 80, "=-" * 30, "x" * 5000]
    assert not any(secrets.spans(x, model) for x in ordinary)
    words = {y for x in docs.where("doc_id % 2 = 1").collect() for y in re.findall("[A-Za-z]{16,}", secrets.ASSIGN.sub(" ", x.text or ""))}
    assert len(words) > 20 and sum(bool(secrets.spans(x, model)) for x in words) <= len(words) // 50


def test_languages_of_held_out_documents_and_mixtures(spark, sf001, odd_docs):
    docs = read_table(spark, sf001, "documents")
    found = languages.document_language_query(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = languages.train(docs)
    one = {x: docs.where(F.col("lang") == x).orderBy(F.desc(F.length("text"))).first().text[:3000] for x in ("en", "de")}
    shares = model.proportions(one["en"] + " " + one["de"])
    assert set(shares) == {"en", "de"} and min(shares.values()) > 0.3
    odd = {r.doc_id: (r.lang_pred, r.score) for r in languages.detect(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[5] == ("und", 0.0)
    nothing = languages.train(docs.limit(0))
    assert {r.lang_pred for r in languages.detect(odd_docs, nothing).collect()} == {"und"}


def test_a_rare_language_is_learnt_from_all_its_texts(spark):
    rare = spark.createDataFrame([(f"hyvää päivää ystävä numero{'abcdefgh'[i] * 3}", "fi") for i in range(8)], "text string, lang string")
    common = spark.range(4000).select(F.concat(F.lit("good day friend "), F.hex("id")).alias("text"), F.lit("en").alias("lang"))
    model = languages.train(common.unionByName(rare), 100)
    assert [*model.languages] == ["en", "fi"]
    assert np.array_equal(model.chances[1], languages.train(rare).chances[0])


def chance_by_hand(text, context, symbol):
    """Probability of ``symbol`` after ``context`` with escapes and exclusions, counted anew for each context."""
    data, weight, excluded = b"\xff" * 4 + text + b"\xff", 1.0, set()
    for order in range(4, -1, -1):
        seen = Counter(data[i] for i in range(4, len(data)) if data[i - order:i] == context[4 - order:])
        left = {x: n for x, n in seen.items() if x not in excluded}
        if symbol in left:
            return weight * left[symbol] / (sum(left.values()) + len(left))
        if left:
            weight *= len(left) / (sum(left.values()) + len(left))
        excluded |= set(seen)
    return weight / (256 - len(excluded))


@pytest.mark.parametrize("context", [b"the ", b"ver ", b"zzze", b"\xff\xff\xff\xff", b"\x00\x00\x00\x00"])
def test_byte_model_equals_a_count_by_hand_and_sums_to_one(context):
    text = PROSE.encode() * 2
    model = byte_model.Contexts(byte_model.ORDER, *byte_model.count_runs([text]))
    runs = np.array([int.from_bytes(context + bytes([x])) for x in range(256)])
    chances = 10 ** model.log_chances(runs)
    assert np.allclose(chances, [chance_by_hand(text, context, x) for x in range(256)])
    assert np.isclose(chances.sum(), 1)


def test_byte_scores_of_documents_equal_one_trie_in_memory(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    rows = {r.doc_id: r for r in byte_model.score_documents(docs).collect()}
    texts = {r.doc_id: r.text.encode() for r in docs.collect()}
    model = byte_model.Contexts(byte_model.ORDER, *byte_model.count_runs(x for i, x in texts.items() if not rows[i].held_out))
    assert len(rows) == len(texts)
    for i, text in texts.items():
        assert np.isclose(rows[i].score, sum(model.log_chances(x).sum() for x in byte_model.text_runs(text, chunk=1000)))


def test_byte_scores_of_odd_rows(spark, odd_docs):
    rows = byte_model.score_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r.n_tokens == 1 for r in rows if r.doc_id in (1, 2, 5))
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)
    assert byte_model.score_documents(odd_docs.limit(0)).count() == 0


def test_word_scores_equal_a_plain_count(spark, sf0001):
    docs = {r.doc_id: [*r.text.encode().lower().split(), b""] for r in read_table(spark, sf0001, "documents").collect()}
    rows = {r.doc_id: r for r in byte_model.text_probability_query(spark, sf0001).collect()}
    counts = Counter(x for i, words in docs.items() if not rows[i].held_out for x in words)
    total = sum(counts.values())
    for i, words in docs.items():
        expected = sum(np.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in words)
        assert np.isclose(rows[i].base_score, expected) and rows[i].n_known == sum(counts[x] > 0 for x in words)
        assert rows[i].train_tokens == total and rows[i].n_tokens == len(words)


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site</header>
      <nav><a href=1>Home</a></nav><div class="cookie-notice">We use cookies on this site, as you can read in the policy here.</div>
      <article><h1>A  title</h1><p>Fish &amp; <b>chips</b><p>Short.</p><form>Name <input></form></article>
      <section id="comments"><p>I think that this is the best article that I have read in a long time, thank you.</p></section>
      <footer>&copy; me</footer></body></html>"""
    assert web_text.main_text(page) == "A title\n\nFish & chips\n\nShort."
    plain = "<p>" + PROSE * 2 + "<p>Yes.<div><a href=1>More</a> <a href=2>news</a></div><p>No.<aside>No</aside>"
    assert web_text.main_text(plain) == (PROSE * 2).strip() + "\n\nYes."
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (2, "u", "<" * 5000 + '<a "')], "page_id long, url string, html string")
    assert [r.text for r in web_text.extract(pages).where("page_id = 1").collect()] == ["", ""]
    assert web_text.extract(pages).count() == 3 and web_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    (f'<div class="has-sidebar"><p>{PROSE * 2}</div>', PROSE * 2),
    (f'<div class="layout no-sidebar"><section id="related-work"><p>{PROSE * 2}</section></div>', PROSE * 2),
    (f'<div id="sidebar"><main><p>{PROSE * 2}</main></div>', PROSE * 2),
    (f'<article><p class="share">Share this<p>{PROSE * 2}</article>', PROSE * 2),
    (f'<ul><li class="ad">Buy now<li>{PROSE * 2}</ul><table><tr><td class="ad">Buy<td>{PROSE * 2}</table>', PROSE * 2 + "\n\n" + PROSE * 2),
    (f"<title-bar>The bar</title-bar><p>{PROSE * 2}", "The bar\n\n" + PROSE * 2),
    (f"<article><p>{PROSE}As <math><mi>x</mi><mo>=</mo><mn>2</mn></math> shows.</article>", f"{PROSE}As x=2 shows."),
    (f'<article><p>{PROSE * 2}</p><p><a href="/r">{PROSE}</a></p><ul><li><a href="/s">Other news</a></ul></article>', PROSE * 2 + "\n\n" + PROSE),
    (f'<div class="site-footer">{PROSE * 2}</div><div class="comment-list">{PROSE * 2}</div><p>{PROSE * 2}', PROSE * 2),
])
def test_articles_survive_ordinary_markup(page, text):
    assert web_text.main_text(page) == "\n\n".join(x.strip() for x in text.split("\n\n"))


def test_unclosed_elements_take_time_in_proportion():
    start = time.monotonic()
    for tag in ("<p>a</div>", "<div>a</section>", "<li>a<div></ul>", "<td><p><div>a</td2>"):
        web_text.main_text(tag * 40_000)
    assert time.monotonic() - start < 30


def test_spans_digest(spark):
    docs = spark.createDataFrame([("write to a@b.com",)], "text string")
    joined = personal_data.find(docs).select(F.sha2(personal_data.joined(F.col("spans")), 256)).first()[0]
    assert joined == hashlib.sha256(b"email:9:16").hexdigest()
