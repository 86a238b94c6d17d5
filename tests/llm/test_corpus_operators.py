"""Operators that compare, pack or store documents, against brute force and exact round trips.

Texts in this file are made up for the tests.
"""

import io
import os
import random
import zipfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from eltkit.llm import benchmark_leaks, packing, simhash, web_archive
from eltkit.operators.components import connected_components
from eltkit.session import job_dir, read_table

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def groups_by_brute_force(prints, most=simhash.MAX_BITS):
    left, groups = set(prints), []
    while left:
        group, reached = set(), [left.pop()]
        while reached:
            x = reached.pop()
            group.add(x)
            near = {y for y in left if ((x ^ y) & (1 << 64) - 1).bit_count() <= most}
            left -= near
            reached += near
        groups.append(frozenset(group))
    return set(groups)


@pytest.mark.parametrize("bucket_part", [8192, 30])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, bucket_part):
    draw = random.Random(1)
    centres = [draw.getrandbits(64) for _ in range(40)]
    # One crowded neighbourhood and many small ones.
    near = [(centres[0] if i % 2 else draw.choice(centres)) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for i in range(600)]
    prints = [int(x) for x in np.unique(np.array(near, np.uint64).view(np.int64))]
    frame = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(frame, bucket_part)).collect()}
    found = {}
    for x in prints:
        found.setdefault(roots.get(x, x), set()).add(x)
    assert {frozenset(x) for x in found.values()} == groups_by_brute_force(prints)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text, "a"), (2, text, "b"), (2, text, "b"), (3, "other words here", None), (None, "no id", None), (9, None, None), (8, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 8]
    assert simhash.one_of_each(docs.limit(0)).count() == 0
    shared = spark.createDataFrame([(1, "a b c d"), (1, "x y z w"), (None, "a b c d"), (None, "k l m n")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in simhash.one_of_each(shared).collect()} == {(1, "a b c d"), (1, "x y z w"), (None, "k l m n")}


def test_leaks_word_for_word_and_with_changed_words(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    items = [" ".join(draw.sample(words, n)) + "." for n in (8, 20, 45, 60)]
    changed = [x if i % 8 else "else" for i, x in enumerate(items[2].split())]
    filler = lambda: " ".join(draw.sample(words, 150))
    texts = {1: items[0], 2: f"{filler()} {items[1].upper()} {filler()}", 3: f"{filler()} {' '.join(changed)} {filler()}",
             4: filler(), 5: f"{filler()}\n{items[3]}", 6: None, 7: " ".join(items[3].split()[:15]) + " " + filler()}
    docs = spark.createDataFrame([*texts.items(), (8, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find(docs, benchmark).collect()) == [(1, 0), (2, 1), (3, 2), (5, 3)]
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()) == [4, 6, 7, 8]
    shared = spark.createDataFrame([(1, items[0]), (1, "clean"), (None, items[1]), (None, "also clean")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in benchmark_leaks.without_leaks(shared, benchmark).collect()} == {(1, "clean"), (None, "also clean")}
    assert benchmark_leaks.find(docs, benchmark.limit(0)).count() == 0
    assert benchmark_leaks.find(docs.limit(0), benchmark).count() == 0


def test_leaks_with_two_words_in_five_replaced_in_a_corpus_of_common_words(spark):
    draw = random.Random(5)
    common = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    item = draw.sample(common, 40)
    changed = [x if i % 5 not in (1, 3) else f"new{i}" for i, x in enumerate(item)]
    docs = spark.createDataFrame([*enumerate([" ".join(changed), *(" ".join(draw.sample(common, 40)) for _ in range(400))])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.common) for r in benchmark_leaks.find(docs, benchmark).collect()] == [(0, 1, 0.6)]


def test_only_items_with_an_answer_need_it_nearby(spark):
    passage = "Seven grey herons stood beside the frozen mill pond while nobody in the village watched them."
    docs = spark.createDataFrame([(1, passage + " They flew."), (2, passage + " Something else followed.")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage + " They flew.", None), (2, passage, "They flew")], "item_id long, text string, answer string")
    pairs = lambda items: sorted((r.doc_id, r.item_id) for r in benchmark_leaks.find(docs, items).collect())
    assert pairs(benchmark) == [(1, 1), (1, 2), (2, 1)]
    assert pairs(benchmark.drop("answer")) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_leaks_of_short_items_and_of_scripts_without_spaces(spark):
    items = {1: "Who wrote Zanzibar?", 2: "河边的老木匠每天早上给邻居修理三把椅子。", 3: "ช่างไม้ชราซ่อมเก้าอี้ทุกเช้า", 4: "..."}
    texts = {1: "He asked: who wrote “Zanzibar”, and when?", 2: "Who really wrote Zanzibar", 3: "听说，河边的老木匠每天晚上给邻居修理三把椅子，真好",
             4: "เขาบอกว่าช่างไม้ชราซ่อมเก้าอี้ทุกเช้าแล้ว", 5: "河边没有人，椅子也没有。"}
    frame = lambda rows, key: spark.createDataFrame([*rows.items()], f"{key} long, text string")
    found = benchmark_leaks.find(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2), (4, 3)]


def test_common_words_equal_the_table_method():
    draw = random.Random(3)
    for _ in range(200):
        a, b = (draw.choices("abcd", k=draw.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert benchmark_leaks.common_words(a, b) == table[-1][-1]


def test_token_ids_equal_those_of_the_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as file:
        model = file.read()
    ids, plain, draw = packing.WordIds(model, most=50), Tokenizer.from_str(model), random.Random(4)
    plain.encode_special_tokens = True
    for _ in range(3000):
        text = "".join(draw.choices("ab'sdtÉß×ĳΣσ中é́\xa0\t<|endoftxt|>02½.,!    \n", k=draw.randint(0, 20)))
        assert ids.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_pieces_fill_sequences_without_gaps_or_overlaps(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 9000)], "doc_id long, text string")
    rows = packing.pack_documents(docs.unionByName(odd), TOKENIZER).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / packing.SEQUENCE_TOKENS + 1
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in rows if r.doc_id < 0) == [
        (-3, 0, 0, 4096), (-3, 1, 4096, 4096), (-3, 2, 8192, 809), (-2, 0, 0, 1), (-1, 0, 0, 1)]


def test_sequences_are_built_from_the_packed_rows_alone(spark):
    texts = {1: "a first text", 2: "word " * 5000, 3: None, 4: "the last one, with signs!"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    sequences, places = {}, {}
    for r in sorted(packing.pack_documents(docs, TOKENIZER).collect(), key=lambda r: (r.sequence_id, r.offset)):
        sequences[r.sequence_id] = sequences.get(r.sequence_id, b"") + r.ids
        places.setdefault(r.doc_id, []).append((r.start, r.sequence_id, 4 * r.offset, 4 * (r.offset + r.length)))
    plain = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in texts.items():
        ids = b"".join(sequences[sequence][start:end] for _, sequence, start, end in sorted(places[doc_id]))
        expected = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert np.frombuffer(ids, "<u4").tolist() == expected


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenBins(10, 2)
    # Of the free spaces 4 and 5, the third piece closes 4; the last then goes to 3 only if it fits.
    assert [bins.place(n) for n in (6, 5, 7, 5, 3)] == [(0, 0), (1, 0), (2, 0), (1, 5), (2, 7)]


def test_archives_give_back_their_pages(spark):
    page = "<p>" + "same é " * 30
    rows = [(2, "http://a/{2}", page), (1, "http://a/1\r\nX: y\u2028z", page), (3, None, None), (4, 'http://a/{"4": 5}', "short"), (5, "http://a/é?q=5 6", "short"),
            (None, "http://a/0", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    packages = web_archive.write_packages(web_archive.page_records(pages), job_dir(spark, "test_archive"))
    found = {r.name: (r.record_type, None if r.payload is None else bytes(r.payload).decode(), r.payload_bytes, r.refers_to)
             for r in web_archive.read_records(packages, range_bytes=100).collect()}
    size = len(page.encode())
    assert found == {
        "urn:page:1": ("response", page, size, None), "urn:page:2": ("revisit", None, size, "urn:page:1"), "urn:page:3": ("response", "", 0, None),
        "urn:page:4": ("response", "short", 5, None), "urn:page:5": ("response", "short", 5, None), "urn:page:": ("response", page, size, None)}
    assert {r.name[9:]: r.url for r in web_archive.read_records(packages).collect()} == {
        "": "http://a/0", "1": "http://a/1%0D%0AX:%20y%E2%80%A8z", "2": "http://a/%7B2%7D", "3": "", "4": 'http://a/%7B"4":%205%7D', "5": "http://a/é?q=5%206"}
    empty = web_archive.write_packages(web_archive.page_records(pages.limit(0)), job_dir(spark, "test_archive"))
    assert web_archive.read_records(empty).count() == 0


def test_directory_of_a_zip_file_in_both_forms(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 10):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("a/stored", b"x" * 50)
            package.writestr("b/packed", b"y" * 500, zipfile.ZIP_DEFLATED)
            package.comment = b"a comment"
        found = web_archive.members(file, len(file.getvalue()))
        assert [(x.name, x.method, web_archive.content(file, x)) for x in found] == [("a/stored", 0, b"x" * 50), ("b/packed", 8, b"y" * 500)]
