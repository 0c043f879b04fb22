"""Near-duplicate groups, components, line chunks and fingerprints on small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listing_analytics.llm import fingerprints, near_duplicates, words
from listing_analytics.llm.graph import components
from listing_analytics.llm.line_chunks import without_repeated_chunks
from listing_analytics.workspace import run_folder

SCHEMA = "doc_id long, text string, bands string"  # `bands` clashes with a name used inside


def _shingles(text: str | None) -> frozenset:
    found = (text or "").encode().lower().split()
    return frozenset(tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))) if found else frozenset()


def _groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Shingle count and smallest reachable id of each document, by comparing all pairs."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [random.choice(vocabulary) for _ in range(120)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \t\n", 4: "One two", 5: "one  TWO", 6: "one two three", 7: "é É"}
    chain = list(base)
    for i in range(10, 40):  # each text differs a little from the one before, so the ends are far apart
        chain[random.randrange(120)] = random.choice(vocabulary)
        texts[i] = " ".join(chain)
    texts |= {i: " ".join(random.choices(vocabulary, k=60)) for i in range(50, 60)}
    texts |= {60: texts[10], 61: texts[55], 62: " ".join(base * 40)}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "one two", "x")], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(spark, rows).collect()}
    assert got == _groups(texts)
    assert near_duplicates.near_duplicates(spark, rows.limit(0)).count() == 0


def test_sketch_is_full_and_close_to_the_similarity():
    random_items = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    for size in (1, 2, 50, 2000):
        one, other = random_items[:size], random_items[size // 4 : size + size // 4]
        a, b = near_duplicates.sketch(one), near_duplicates.sketch(other)
        shared = len(np.intersect1d(one, other)) / len(np.union1d(one, other))
        assert a.max() < np.iinfo(np.uint64).max
        assert abs((a == b).mean() - shared) < 0.12


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 107), (103, 107)], "a long, b long")
    found = dict(components(links, run_folder(spark, "test"), "path").collect())
    assert found == {i: 0 for i in range(31)} | {100: 100, 103: 100, 107: 100}


def test_line_chunks_keep_the_first_of_repeated_passages(spark):
    passage = "\n".join(f"shared line number {i} with some words in it" for i in range(12))
    texts = [(1, f"first\n{passage}\nend of one"), (2, f"other start\nand more\n{passage}\nend of two"), (3, "only one line"), (4, "only one line"), (5, None), (6, ""), (7, passage), (7, passage)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("removed_lines", F.lit("clash"))
    got = without_repeated_chunks(spark, rows).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(texts)
    assert by_id[1].text == texts[0][1] and by_id[1].removed_lines == 0
    assert 6 <= by_id[2].removed_lines <= 13
    assert by_id[2].text.startswith("other start\n") and set(by_id[2].text.split("\n")) < set(texts[1][1].split("\n"))
    assert [by_id[i].text for i in (3, 4, 5, 6)] == ["only one line", "only one line", None, ""]
    assert len({r.text for r in got if r.doc_id == 7}) == 1
    assert without_repeated_chunks(spark, rows.limit(0)).count() == 0


@pytest.mark.parametrize("n_lines", [1, 2, 3, 5, 8, 12])
def test_passages_of_fifty_words_go_between_differing_lines(spark, n_lines):
    random.seed(n_lines)

    def lines(count: int, n_words: int) -> list[str]:
        return [" ".join(f"w{random.randrange(10**6)}" for _ in range(n_words)) for _ in range(count)]

    texts, left = [], {}
    for i in range(0, 60, 2):
        shared, above, below = lines(n_lines, -(-52 // n_lines)), lines(3, 9), lines(2, 60)
        texts += [(i, "\n".join(lines(2, 12) + shared + lines(3, 7))), (i + 1, "\n".join(above + shared + below))]
        left |= {i: texts[-2][1], i + 1: "\n".join(above + below)}
    got = {r.doc_id: r.text for r in without_repeated_chunks(spark, spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == left


def test_passages_that_overlap_their_first_occurrence_stay(spark):
    line = "a line of forty-five characters, said again.."
    texts = [(1, "\n".join([line] * 3)), (2, "\n".join([line] * 4)), (3, f"{line}\nother")]
    got = without_repeated_chunks(spark, spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in got} == {1: (texts[0][1], 0), 2: ("", 4), 3: (texts[2][1], 0)}


def test_fingerprints_of_several_columns_equal_those_of_each(spark):
    rows = spark.createDataFrame([(1, "a b c d", "b c d e"), (2, "b c d e", None), (3, None, ""), (4, "", "x" * 50_000 + " y")], "id int, a string, b string")
    both = rows.select(fingerprints.fingerprints("a", "b").alias("of"), fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    assert [r.of.asDict() for r in both.collect()] == [{"a": r.a, "b": r.b} for r in both.collect()]
    assert rows.where("id < 0").select(fingerprints.fingerprints("a", "b")).collect() == []


def test_fingerprints_of_parts_make_that_of_the_whole(spark):
    random.seed(5)
    whole = [f"w{random.randrange(5000)}" for _ in range(2000)]
    parts = [" ".join(whole[i : i + 502]) for i in range(0, 2000, 500)]  # two words shared, as sequences have three
    rows = spark.createDataFrame([(1, p) for p in parts] + [(2, None), (2, "")], "id long, text string")
    merged = {r.id: r.mark for r in fingerprints.merged(rows.select("id", fingerprints.fingerprint("text").alias("mark")), "id", "mark").collect()}
    text = " ".join(whole)
    one = spark.createDataFrame([(text, " ".join(whole[:1000]))], "a string, b string")
    one = one.select(fingerprints.fingerprint("a").alias("a"), fingerprints.fingerprint("b").alias("b"))
    row = one.select("a", fingerprints.distinct_shingles(F.col("a")).alias("n"), fingerprints.likeness("b", "a").alias("l")).first()
    assert merged == {1: row.a, 2: []}
    assert row.n == pytest.approx(1998, rel=0.3)
    assert row.l.resemblance == pytest.approx(0.5, abs=0.15) and row.l.containment == pytest.approx(1.0, abs=0.01)


def test_words_of_a_text_longer_than_a_piece(monkeypatch):
    text = "Aa bÉ c-d  \x7f 9 " * 50
    expected = [w for part in words.words(text, words.ALPHANUMERIC) for w in part]
    monkeypatch.setattr(words, "PIECE_BYTES", 7)
    assert [w for part in words.words(text, words.ALPHANUMERIC) for w in part] == expected
    assert expected[:5] == [b"aa", "bÉ".encode(), b"c", b"d", b"9"]
