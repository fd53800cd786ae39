"""Host verdicts and licence notices on made-up documents."""

import random
import time

from orderlens.llm import host_rules, licenses

SCHEMA = "doc_id long, text string, source string"


def prose(seed: int, count: int = 80) -> str:
    """Invented words that differ from one seed to the next."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(4, 9))) for _ in range(count))


def test_every_rule_counts_against_a_host(spark):
    # Invented hosts: one repeats its menu lines, one is full of symbols, one is fine.
    menu = "home\nshop\nhome\nshop\nhome\nshop\n"
    rows = [(i, menu + prose(i), "menus") for i in range(60)]
    rows += [(100 + i, prose(i).replace(" ", " ### "), "symbols") for i in range(60)]
    rows += [(200 + i, prose(i), "fine") for i in range(60)] + [(300, menu + prose(300), "fine"), (301, None, "fine")]
    found = {row.doc_id: row for row in host_rules.host_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not any(found[i].base_failed for i in range(60))
    assert {doc_id for doc_id, row in found.items() if row.kept} == {*range(200, 260), 300}


def test_rows_without_an_id_can_stay(spark):
    rows = [(None, prose(1), "a"), (1, prose(2), "a"), (2, "short", "a")]
    kept = host_rules.drop_low_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.doc_id for row in kept} == {None, 1}


def test_notices_are_a_parameter(spark):
    notice = " ".join(prose(5, 20).split())
    rows = [(1, f"{prose(6)}\n{notice.upper()}. {prose(7)}", None), (2, prose(8), None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA), templates=[(notice, "own")]).collect()
    assert {row.doc_id: row.labels for row in found} == {1: "own", 2: ""}


def test_each_notice_is_found_under_its_own_label(spark):
    rows = [(i, f"{prose(i)} {text} {prose(i + 100)}", None) for i, (text, _) in enumerate(licenses.TEMPLATES)]
    for row in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect():
        assert licenses.TEMPLATES[row.doc_id][1] in row.labels.split(",")


def test_very_long_text_of_phrases_is_scanned_in_linear_time(spark):
    repeats = 150_000
    docs = spark.createDataFrame([(1, "mit license " * repeats, None)], SCHEMA)
    start = time.monotonic()
    (row,) = licenses.scan_licenses(docs).collect()
    assert (row.n_base, row.first_word, row.last_word) == (repeats, 0, 2 * repeats - 2)
    assert time.monotonic() - start < 60
