"""Periodic runs against a search of every period at every place."""

import random

import pytest

from orderlens.llm.periodic_runs import collapse_runs


def every_run(words):
    """(start, period, length) of all runs, by comparing words one period apart."""
    found, spans = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            length = i + period - start
            # A span that has a shorter period was found with it before.
            if length >= max(6, 4 * period) and (start, length) not in spans:
                spans.add((start, length))
                found.append((start, period, length))
            start = i + 1
    return sorted(found)


def collapsed(words):
    dropped = {i for start, period, length in every_run(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def looping_text(rng, size):
    """Made-up words in which some phrases repeat many times."""
    words = []
    while len(words) < size:
        phrase = [rng.choice("abcdefg") for _ in range(rng.choice([1, 2, 3, 5, 17, 40]))]
        words += (phrase * rng.choice([1, 1, 5, 9]))[: rng.randrange(1, 300)]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    odd = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "\x0bno no\x0cno\rno no  no ", "é É é É é É é É"]
    return odd + [looping_text(rng, rng.choice([10, 60, 400, 800])) for _ in range(40)]


@pytest.mark.parametrize("tile_words", [64, 1 << 16])
def test_runs_equal_brute_force_whole_and_in_tiles(spark, texts, tile_words):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {
        row.doc_id: ([tuple(run) for run in row.runs], row.text) for row in collapse_runs(docs, tile_words).collect()
    }
    for doc_id, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        assert got[doc_id] == (every_run(words), collapsed(words)), doc_id


def test_one_long_document_of_one_word(spark):
    docs = spark.createDataFrame([(1, "ha " * 300_000)], "doc_id long, text string")
    row = collapse_runs(docs, 4096).first()
    assert ([tuple(run) for run in row.runs], row.text) == ([(0, 1, 300_000)], "ha")


def test_repeated_rows_missing_ids_and_clashing_columns(spark):
    rows = [(1, "a b " * 6, 0, "x"), (1, "a b " * 6, 0, "x"), (1, "c " * 6, 1, "y"), (None, "d " * 7, 2, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int, words string")
    got = sorted((row.doc_id or 0, row.text, len(row.runs)) for row in collapse_runs(docs).collect())
    assert got == [(0, "d", 1), (1, "a b", 1), (1, "a b", 1), (1, "c", 1)]


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
