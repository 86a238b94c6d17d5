"""Phrases against a plain count of all of them. The texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from eltkit.llm import collocations as co

SCHEMA = "lang string, text string, rank int, phrase string, size string"


def expected(rows, least, top, covered=80, longest=4):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text or ""):
            words = re.findall(r"[^ \t]+", re.sub("[A-Z]", lambda x: x[0].lower(), piece))
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    often = {x: a for x, a in counts.items() if a >= least and len(x) > 2}
    longer = Counter()
    for (lang, *words), a in often.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                longer[lang, *words[i:i + n]] = max(longer[lang, *words[i:i + n]], a)
    found = {}
    for (lang, *words), a in often.items():
        if 100 * longer[lang, *words] >= covered * a:
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, x in found.items() for i, (s, a, p, l, r) in enumerate(sorted(x)[:top])}


def result(spark, rows, **limits):
    frame = spark.createDataFrame([(*r, 0, None, None) for r in rows], SCHEMA).repartition(5)
    found = [tuple(r) for r in co.collocations(frame, **limits).collect()]
    assert len(found) == len(set(found))
    return set(found)


def made_up(seed, count):
    draw = random.Random(seed)
    words = ["New", "york", "city", "é", "ÀB", "the", "of", "a\xa0b", "hall", "x", "日本", "\x00"] + [f"w{i}" for i in range(40)]
    weights = [8, 8, 5, 4, 3, 20, 20, 2, 3, 3, 2, 1] + [1] * 40
    joins = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", " ! "]
    text = lambda n: "".join(w + draw.choice(joins) for w in draw.choices(words, weights, k=n))
    return [(draw.choice(["en", "en", "en", "fr", None, "und", ""]), text(draw.choice([0, 1, 3, 30, 60]))) for _ in range(count)]


@pytest.mark.parametrize("bits", [4, 24])
def test_counts_and_ranks_equal_a_plain_count(spark, monkeypatch, bits):
    monkeypatch.setattr(co, "SLOT_BITS", bits)
    monkeypatch.setattr(co, "BLOCK_BYTES", 2000)
    rows = made_up(bits, 300) + [("en", None), ("de", ""), ("de", "!"), (None, None)] + [("fr", "One of a KIND, one of a kind")] * 70
    found = result(spark, rows, least=6, top=40)
    assert len(found) > 50 and found == expected(rows, 6, 40)


@pytest.mark.parametrize("bits", [8, 10, 12])
def test_phrases_that_share_slots_are_all_found(spark, monkeypatch, bits):
    monkeypatch.setattr(co, "SLOT_BITS", bits)
    draw = random.Random(bits)
    # Made-up lines, each met a few times, some with one word over and over.
    lines = [" ".join([f"w{draw.randrange(900)}"] * 5 if i % 3 == 0 else [f"w{draw.randrange(900)}" for _ in range(6)]) for i in range(300)]
    rows = [("en", line) for line in lines for _ in range(draw.choice([1, 2, 3, 4]))]
    draw.shuffle(rows)
    assert result(spark, rows, least=3, top=10_000) == expected(rows, 3, 10_000)


def test_phrases_that_only_the_last_shards_hold(spark):
    rows = [("en", "alpha beta gamma delta epsilon")] * 9 + [("en", "beta beta beta beta")] * 2 + [("en", " ".join(["long"] * 50_000))]
    for least in (1, 2, 9, 10):
        assert result(spark, rows, least=least, top=99) == expected(rows, least, 99)


def test_rare_phrases_are_not_carried_from_scan_to_scan(spark, monkeypatch):
    carried, remove = [], co.remove_folder

    def count_and_remove(session, folder):
        if not folder.endswith("/0"):
            carried.append(session.read.parquet(folder).count())
        remove(session, folder)

    monkeypatch.setattr(co, "remove_folder", count_and_remove)
    rows = [("en", f"new york city w{i} w{i}b") for i in range(60)] + [("en", f"x{i} y{i}") for i in range(2000)]
    assert result(spark, rows, least=30, top=99) == expected(rows, 30, 99)
    assert carried and max(carried) < 20


def test_an_empty_table_has_no_phrases(spark):
    assert result(spark, []) == set()
    assert result(spark, [("en", "a b"), (None, None)]) == set()
