"""Licenses, tokens, benchmark passages, shards, web pages and classifiers, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from listing_analytics.llm import decontamination, labels, licenses, quality, sharding, site_style, tokens
from listing_analytics.llm.license_rules import rules
from listing_analytics.llm.memory import give_back
from listing_analytics.llm.phrase_index import PhraseIndex

TEXT = "doc_id long, text string"


def test_license_places_labels_and_suppression(spark):
    texts = [
        (1, "Licensed under the Apache License, Version 2.0."),
        (2, "MIT  license, mit LICENSE"),
        (3, "SPDX-License-Identifier: GPL-3.0-only"),
        (4, "the summit licenses; mitlicense"),
        (5, None),
        (6, ""),
        (7, "GNU General Public License version 3"),
        (None, "mit license"),
        (2, "MIT  license, mit LICENSE"),
    ]
    got = licenses.license_report(spark.createDataFrame(texts, TEXT)).collect()
    by_id = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got}
    assert len(rules()) > 300 and len(got) == len(texts)
    assert by_id == {
        1: (8, 1, 3, 3, "apache", "apache,apache-2.0"),
        2: (4, 2, 0, 2, "mit", "mit"),
        3: (7, 0, None, None, "", "gpl-3.0"),
        4: (4, 0, None, None, "", ""),
        5: (0, 0, None, None, "", ""),
        6: (0, 0, None, None, "", ""),
        7: (6, 1, 1, 1, "gpl", "gpl,gpl-3.0"),
        None: (2, 1, 0, 0, "mit", "mit"),
    }


def test_license_texts_that_name_no_license(spark, monkeypatch):
    texts = [
        (1, 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the "Software"), to deal'),
        (2, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"),
        (3, "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
        (4, "you may not use this file except in compliance with the License."),
        (5, "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published"),
        (6, "The source of the font, hereby shown; redistribution of wealth"),
        (7, "This is free and unencumbered software released into the public domain."),
    ]
    rows = spark.createDataFrame(texts, TEXT)
    got = {r.doc_id: r.labels for r in licenses.license_report(rows).collect()}
    assert got == {1: "mit", 2: "bsd", 3: "bsd-3-clause", 4: "apache-2.0", 5: "gpl", 6: "", 7: "unlicense"}
    found = sorted(map(tuple, licenses.license_detections(rows).collect()))
    # Without the gate and the keywords, the same places are found.
    monkeypatch.setattr(licenses, "gate", lambda: "")
    monkeypatch.setattr(licenses, "rules", lambda: [rule._replace(keyword="") for rule in rules()])
    assert sorted(map(tuple, licenses.license_detections(rows).collect())) == found


def test_tokens_equal_the_library_on_odd_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " ", "  a  b ", "a\n\tb", "▁x ▁", "\x00\U0001f98a<s>", "ﬁ é", "x" * 5000, "ab " * 3000, None]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], TEXT + ", n_tokens string")
    for row in tokens.encode_and_decode(spark, rows, path).collect():
        ids = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens, row.decoded_text) == (ids, len(ids), model.decode(ids))


def test_phrase_index_finds_every_occurrence():
    random.seed(2)
    for _ in range(60):
        documents = [np.array(random.choices((1, 2, 3), k=random.randrange(30)), np.uint64) for _ in range(random.randrange(1, 6))]
        phrases, lengths = np.array(random.choices((1, 2, 3, 4), k=40), np.uint64).reshape(10, 4), np.array(random.choices((1, 2, 3, 4), k=10))
        index = PhraseIndex(documents)
        found = sorted(zip(*(part.tolist() for part in index.find(phrases, lengths)), strict=True))
        expected = [
            (p, int(index.starts[d]) + k)
            for p in range(10)
            for d, document in enumerate(documents)
            for k in range(len(document) - lengths[p] + 1)
            if (document[k : k + lengths[p]] == phrases[p, 4 - lengths[p] :]).all()
        ]
        assert found == sorted(expected)


@pytest.mark.parametrize("block", [5, 1_000_000])
def test_benchmark_passages_are_found_and_cut(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    item = " ".join(f"q{i}" for i in range(14))
    benchmark = spark.createDataFrame([(10, item), (9, "Short Answer"), (8, None), (None, "no name")], "item_id long, text string")
    texts = [(1, f"before, {item.upper()}! after"), (2, "a short-answer here"), (3, item[:20]), (4, None), (5, ""), (6, "no name")]
    rows = spark.createDataFrame(texts, TEXT)
    hits = decontamination.benchmark_hits(spark, rows, benchmark)
    got = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r.items) for r in hits.collect()}
    assert got == {1: (16, [(1, 15)], ["10"]), 2: (4, [(1, 3)], ["9"]), 3: (7, [], []), 4: (0, [], []), 5: (0, [], []), 6: (2, [(0, 2)], [])}
    cut = dict(decontamination.without_spans(rows, hits).collect())
    assert cut == {1: "before, ! after", 2: "a  here", 3: item[:20], 4: None, 5: "", 6: ""}


@pytest.mark.parametrize("block", [5, 1_000_000])
def test_benchmark_passages_in_rows_that_repeat_an_id(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    benchmark = spark.createDataFrame([(1, "secret answer"), (2, "a longer question to ask")], "item_id long, text string")
    texts = [(1, "x secret answer"), (1, "x secret answer"), (1, "x secret answer"), (1, "clean"), (1, "secret answer y secret answer"), (None, "z secret answer"), (None, None)]
    rows = spark.createDataFrame(texts, TEXT)
    hits = decontamination.benchmark_hits(spark, rows, benchmark)
    assert sorted(len(r.spans) for r in hits.collect()) == [0, 0, 1, 1, 1, 1, 2]
    cut = decontamination.without_spans(rows, hits).collect()
    assert sorted(cut, key=str) == sorted([(1, "x "), (1, "x "), (1, "x "), (1, "clean"), (1, " y "), (None, "z "), (None, None)], key=str)


def test_shards_are_even_and_an_edited_map_moves_few_slots(spark, tmp_path):
    sizes = {slot: 50 + slot % 97 for slot in range(0, sharding.SLOTS, 3)}
    first = sharding.new_map(sizes, 4)
    edited = sharding.edited_map(first, sizes, 5)
    loads = [sum(sizes.get(s, 0) for s, shard in edited.items() if shard == k) for k in range(5)]
    moved = sum(sizes.get(s, 0) for s in first if first[s] != edited[s])
    assert max(loads) - min(loads) <= 0.01 * sum(loads) / 5 and moved <= 1.05 * sum(loads) / 5
    path = str(tmp_path / "map")
    assert [sharding.store_map(spark, path, m, sizes) for m in (first, edited)] == [1, 2]
    records = spark.createDataFrame([(i % 90 or None, "x") for i in range(200)], "id long, shard_name string")
    rows = sharding.sharded(records, sharding.stored_map(spark, path), "id").collect()
    for shard in {r.shard for r in rows}:
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert len(rows) == 200


def test_main_text_without_what_pages_share(spark):
    page = "<html><head><title>T</title></head><body><nav>Menu</nav><div class=promo>Buy {ad}</div><main><h1>Story {i}</h1><p>Text &amp; more\n of {i}<p>End {i}.</main><form>Mail</form><div class='comments'>Nice {i}</div><script>x='</p>'</script></body>"
    rows = [(i, "http://a.example/x", page.format(i=i, ad=i % 2)) for i in range(20)] + [(20, None, None), (21, "", ""), (22, "b", "a < b <i>c")]
    got = {r.page_id: r.main_text for r in site_style.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nText & more of {i}\nEnd {i}." for i in range(20)} | {20: "", 21: "", 22: "a < b c"}


def _stories(host: str, stories: list[int]) -> list[tuple[str, str]]:
    """Pages of one host, with adverts that take turns."""
    page = "<body><div class=promo>Buy {ad}</div><article><h1>Story {i}</h1><p>Text of {i}, of some length</p><p>End {i}.</p></article></body>"
    return [(f"http://{host}/{k}", page.format(i=i, ad=k % 3)) for k, i in enumerate(stories)]


@pytest.mark.parametrize("stories", [[1, 1], [1, 1, 2], [1] * 30 + list(range(2, 22))])
def test_copies_of_an_article_keep_its_text(spark, stories):
    rows = _stories("copies.example", stories)
    got = {r.url: r.main_text for r in site_style.main_texts(spark.createDataFrame(rows, "url string, html string")).collect()}
    for (url, _), i in zip(rows, stories, strict=True):
        assert got[url].endswith(f"Story {i}\nText of {i}, of some length\nEnd {i}.")
        assert len(stories) < 10 or "Buy" not in got[url]


def test_each_page_gets_only_its_own_paths_to_cut(spark):
    rows = [(f"h{h}", 100 * h + i, f"<body><div class=ad{h}>Buy</div><div class=ad{h}><p>now</p></div><h1>Story {h} {i}</h1></body>") for h in range(5) for i in range(6)]
    observed = site_style.observed_nodes(spark.createDataFrame(rows, "host string, page long, html string"))
    got = {r.page: (r.host, sorted(r.cut)) for r in site_style._cut_paths(observed, site_style.style_tree(observed)).collect()}
    assert got == {page: (host, [f"/body/div.ad{host[1]}", f"/body/div.ad{host[1]}/p"]) for host, page, _ in rows}


def _labelled(count: int) -> list[tuple[int, str, int]]:
    """Texts of random words; one in four has a few insults made up for the test, or signs instead of stops."""
    random.seed(count)
    rows = []
    for i in range(count):
        text = [f"w{int(random.paretovariate(0.7)) % 300}" for _ in range(random.randrange(30, 200))]
        label = int(i % 4 == 0)
        for _ in range(len(text) // 12 * label):
            text[random.randrange(len(text))] = random.choice(("blockhead", "nitwit"))
        rows.append((i, " ".join(text), label))
    return rows


@pytest.mark.parametrize("most_sent", [10_000_000, 2])
def test_training_rows_and_their_sample(spark, monkeypatch, most_sent):
    monkeypatch.setattr(labels, "MOST_SENT", most_sent)
    documents = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"), F.lit(0).alias("label"))
    marked = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).where("doc_id < 20000")
    rows = labels.training_rows(documents, marked, "toxic", 4, 2)
    held_out = {i for i in range(20_000) if zlib.crc32(str(i).encode()) % 4 == 2}
    assert {(r.doc_id, r.label) for r in rows.collect()} == {(i, i % 2) for i in range(20_000) if i not in held_out}
    assert 400 < labels.bounded_sample(rows, 500).count() < 600  # copies of one text are no reason to take more


def test_quality_on_held_out_texts(spark):
    rows = [(i, t.replace(" ", "$$ ") if bad else t, 1 - bad) for i, t, bad in _labelled(400)]
    model = quality.fit_quality(spark.createDataFrame(rows[:300] + [(None, "x", None)], TEXT + ", label int"))
    tested = spark.createDataFrame([(i, t) for i, t, _ in rows[300:]] + [(-1, None), (-2, "")], TEXT)
    scores = {r.doc_id: r.quality for r in quality.with_quality(spark, tested, model).collect()}
    assert sum((scores[i] >= 0.3) == bool(label) for i, _, label in rows[300:]) >= 97
    assert scores[-1] == scores[-2]


@pytest.mark.parametrize("data", ["sf0.001", "odd", "empty"])
def test_pipeline_stages_keep_the_columns(spark, data, tmp_path):
    root = os.environ["TEST_DATA_DIR"]
    folder = f"{root}/{data}"
    if data == "empty":
        folder = str(tmp_path)
        for name in ("documents", "labels", "benchmark"):
            spark.read.parquet(f"{root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / f"stage{number}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{number}"))
        state = SimpleNamespace(columns=docs.columns, rows=docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert state.columns == before.columns
        assert state.rows <= before.count() and (state.rows > 0) == (data != "empty")


def test_workers_give_back_freed_memory():
    def held() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * 4096

    before = held()
    # Blocks too small to be mapped by themselves; the last one keeps the others' memory from being handed back.
    blocks = [np.ones(12_000) for _ in range(2_000)]
    last = blocks.pop()
    del blocks
    give_back()
    assert held() - before < 50_000_000 and len(last)
