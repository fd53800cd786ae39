"""Each operator on small made-up texts, against answers worked out the slow way."""

import hashlib
import os
import random
import re
import textwrap
import time
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from orderlens.llm import (
    context_tree,
    exact_dedup,
    host_rules,
    licenses,
    near_dedup,
    packing,
    queries,
    repeats,
    sentencepieces,
    sharding,
    target_sampling,
)
from orderlens.session import materialize

SCHEMA = "doc_id long, text string, source string, shard string, text_sha256 string"


def words(seed: int, count: int) -> str:
    """Invented words that differ from one seed to the next."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 9))) for _ in range(count))


# Made up for the tests: copies, near copies, shared passages, odd characters, empty and missing values.
LONG = words(1, 400)
PASSAGE = words(2, 60)
TEXTS = [
    None,
    "",
    " \t\n ",
    "one two",
    "One TWO",
    "ÄÖ  ünd ▁ \x00 😀 naïve   spaces ",
    LONG,
    LONG.upper(),
    LONG.replace(LONG.split()[200], "changed"),
    words(3, 80) + "\n" + PASSAGE,
    words(4, 90) + "\n" + PASSAGE + "\n" + words(5, 30),
    "the same line again and again\n" * 12,
    "x" * 5000,
    "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i == 3 else f"host{i % 2}", "s", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates_keep_the_largest_id(docs):
    found = by_id(exact_dedup.exact_duplicates(docs))
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[lowered(text)].append(i)
    for i, text in enumerate(TEXTS):
        same = groups[lowered(text)]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))


def test_varied_copies_of_one_text_are_linked_as_their_pairs_say(spark, monkeypatch):
    # Made up: copies with so many changes that some are similar to a few others only.
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 20_000)
    monkeypatch.setattr(near_dedup, "PAIRED_DOCUMENTS", 40)
    draw, base = random.Random(11), words(12, 150).split()
    texts = []
    for i in range(70):
        copy = list(base)
        for at in draw.sample(range(150), draw.randint(2, 9)):
            copy[at] = f"w{i}x{at}"
        texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    component = list(range(70))
    for _ in component:
        for a in range(70):
            for b in range(70):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(set(component)) > 2
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(component))


def test_near_duplicates_are_the_components_of_similar_sets(docs):
    found = by_id(near_dedup.near_duplicates(docs))
    sets = []
    for text in TEXTS:
        tokens = lowered(text).split()
        sets.append({tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} if tokens else set())
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    assert [found[i]["component_id"] for i in range(len(TEXTS))] == component
    assert [found[i]["n_shingles"] for i in range(len(TEXTS))] == [len(x) for x in sets]


def test_packing_places_every_token_once(docs):
    ranks = queries.vocabulary("byte_bpe_50k.tiktoken")
    encoding = packing.byte_level_encoding(ranks)
    sequences, pieces = defaultdict(list), defaultdict(int)
    for row in packing.pack_documents(docs, ranks, 256).collect():
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]] += row["length"]
    assert pieces == {i: len(encoding.encode_ordinary(text or "")) + 1 for i, text in enumerate(TEXTS)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_packing_plan_is_close_to_the_fewest_sequences():
    draw = np.random.default_rng(3)
    histogram = Counter(draw.integers(1, 257, 5000).tolist())
    plan = packing.plan_sequences(histogram, 256, rounds=200)
    placed = Counter()
    for many, items in plan:
        assert sum(length * copies for length, copies in items.items()) <= 256
        for length, copies in items.items():
            placed[length] += many * copies
    assert placed == histogram
    assert sum(many for many, _ in plan) <= 1.03 * sum(k * v for k, v in histogram.items()) / 256


def test_vocabulary_files_agree():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding: tiktoken.Encoding = packing.byte_level_encoding(queries.vocabulary("byte_bpe_50k.tiktoken"))
    for text in [*filter(None, TEXTS), "a<|endoftext|>b"]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoding.encode(text, allowed_special="all") == expected


def test_shards_are_stable_and_numbered(docs):
    few, more = (by_id(sharding.assign_shards(docs, n)) for n in (5, 6))
    slots = defaultdict(set)
    for i, row in few.items():
        assert row["grown_shard"] == more[i]["shard"] and row["grown_shard"] in (row["shard"], 5)
        slots[row["shard"]].add(row["slot"])
    assert all(x == set(range(len(x))) for x in slots.values())


def test_sentencepieces_equal_the_library(docs):
    model = queries.vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = by_id(sentencepieces.decode_ids(sentencepieces.encode_texts(docs, model), model))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert (found[i]["ids"], found[i]["text"]) == (ids, library.decode(ids))


def test_a_text_costs_no_walk_through_all_remembered_segments():
    class Unlisted(dict):
        def __iter__(self):
            raise AssertionError("every remembered segment was read")

    encoder = sentencepieces.segment_encoder(queries.vocabulary("piece_bpe_32k.model"))
    expected = encoder(" some words again").tolist()
    encoder._known, encoder._older = {}, Unlisted(encoder._known)
    assert encoder(" some words again").tolist() == expected
    # Made up: signs after a word don't make it a new one.
    encoder(" words*** words&&& some%%%")
    assert " words***" not in encoder._known and "***" in encoder._known


def test_new_segments_of_many_texts_are_merged_together(monkeypatch):
    encoder = sentencepieces.segment_encoder(queries.vocabulary("piece_bpe_32k.model"))
    # Made up: words that no other test has, next to signs from both ends of the kinds of characters.
    texts = ["", "  qwo1 qwo2\n ", "qwà¿ÿ qw–⯿Ⰰ ▁", "日本qw 1qw1", " "] + [f"{'qw' * i}xo" for i in range(40)]
    for pattern in (sentencepieces.RUNS, sentencepieces.WORDS):
        segments, first = sentencepieces.cut_texts(pa.array(["sliced off", *texts])[1:], pattern == sentencepieces.RUNS)
        found = [segments.to_pylist()[a:b] for a, b in pairwise(first)]
        assert found == [re.findall(pattern, " " + x.replace("▁", " ")) if x else [] for x in texts]
    calls, merge = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda new: calls.append(len(new)) or merge(new))
    segments, first = sentencepieces.cut_texts(pa.array(texts), encoder.pattern == sentencepieces.RUNS)
    ids, begins = encoder.encode_segments(segments)
    library = merge._library
    assert [ids[a:b].tolist() for a, b in pairwise(begins[first])] == [library.encode(x) for x in texts]
    assert len(calls) == 1 and calls[0] > 40


def test_context_tree_probabilities_add_up_and_learn(docs):
    grams, counts = np.unique(context_tree.grams_of([context_tree.coded(x or "") for x in TEXTS]), return_counts=True)
    tree = context_tree.weighted(context_tree.levels_of(grams, counts))
    contexts = np.unique(np.concatenate([grams, grams ^ np.uint64(1 << 20), grams ^ np.uint64(1 << 60)]) >> np.uint64(8))
    every = (contexts[:, None] << np.uint64(8)) | np.arange(256, dtype=np.uint64)
    model = context_tree.log_probabilities(tree, every.ravel()).reshape(-1, 256)
    assert np.allclose((10.0**model).sum(axis=1), 1, atol=1e-3)
    found = by_id(context_tree.score_texts(docs, docs))
    assert found[6]["bits_per_byte"] < 5 < 8
    assert found[0]["n_tokens"] == 1


def test_context_tree_in_parts_tells_texts_apart_by_distant_bytes(spark, monkeypatch):
    # Made up: what follows the dashes depends only on the letter six bytes before.
    draw = random.Random(8)
    texts = ["".join(draw.choice(["a-----x", "b-----y"]) for _ in range(60)) for _ in range(40)] + [words(9, 300), None]
    docs = spark.createDataFrame(list(enumerate([*texts, "a-----x" * 40, "a-----y" * 40])), "doc_id long, text string")
    training = docs.where("doc_id < 42")
    monkeypatch.setattr(context_tree, "PART_GRAMS", 128)
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(context_tree, "SAMPLED_TEXTS", 1)
    assert len(context_tree.part_bounds(docs.selectExpr("doc_id", "coalesce(text, '') AS text"))) > 5
    found = by_id(context_tree.score_texts(docs, training))
    assert 3 * found[42]["bits_per_byte"] < min(1, found[43]["bits_per_byte"])
    coded = [context_tree.coded(x or "") for x in texts]
    tree = context_tree.weighted(context_tree.levels_of(*np.unique(context_tree.grams_of(coded), return_counts=True)))
    for i, text in enumerate(coded):
        assert np.isclose(found[i]["score"], context_tree.log_probabilities(tree, context_tree.grams_of([text])).sum(), rtol=1e-4)


def test_context_tree_learns_from_marked_rows_as_from_a_table_of_them(docs):
    learned = docs.doc_id % 3 != 0
    found = by_id(context_tree.score_texts(docs.union(docs.where("doc_id = 3")), learned))
    separate = by_id(context_tree.score_texts(docs, docs.where(learned)))
    assert found.keys() == separate.keys()
    for doc_id, row in separate.items():
        assert np.allclose([*map(float, found[doc_id])], [*map(float, row)], rtol=1e-4)
    coded = [[*(x or "").encode().lower().split(), b"\n"] for x in TEXTS]
    counts = Counter(word for i in range(len(TEXTS)) if i % 3 for word in coded[i])
    unit = counts.total() + 0.1 * (len(counts) + 1)
    for i, tokens in enumerate(coded):
        row = found[i]
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(x in counts for x in tokens))
        assert row["train_tokens"] == counts.total()
        assert np.isclose(row["base_score"], sum(np.log10((counts[x] + 0.1) / unit) for x in tokens))


def test_context_tree_keeps_texts_and_grams_compressed(spark, monkeypatch):
    texts, written = [words(1000 + i, 600) for i in range(400)], []

    def measured(df, job):
        kept = materialize(df, job)
        written.extend(os.path.getsize(x.removeprefix("file:")) for x in kept.inputFiles())
        return kept

    monkeypatch.setattr(context_tree, "materialize", measured)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert context_tree.score_texts(docs, docs.where("doc_id % 10 != 0")).count() == len(texts)
    assert sum(written) < 5 * sum(map(len, texts))


def test_context_tree_packs_numbers_faster_than_byte_by_byte():
    numbers = np.arange(1 << 20, dtype=np.uint64) >> np.uint64(12)

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    byte_by_byte = min(seconds(numbers.view(np.uint8).reshape(-1, 8).T.tobytes) for _ in range(5))
    assert min(seconds(lambda: context_tree._packed(numbers)) for _ in range(5)) < byte_by_byte
    assert (context_tree._unpacked(context_tree._packed(numbers), np.uint64) == numbers).all()


@pytest.mark.parametrize("at_once", [1, 50, 1 << 17])
def test_context_tree_adds_up_the_grams_of_each_text(monkeypatch, at_once):
    monkeypatch.setattr(context_tree, "CACHED_GRAMS", at_once)
    texts = [context_tree.coded(x or "") for x in TEXTS]
    grams = np.unique(context_tree.grams_of(texts))
    values = np.random.default_rng(3).random(len(grams))
    sums = [values[np.searchsorted(grams, context_tree.grams_of([text]))].sum() for text in texts]
    assert np.allclose(context_tree.text_sums(texts, values), sums)


def test_repeats_match_a_scan_of_all_strings(docs):
    assert_repeats_match(docs, TEXTS)


def test_a_phrase_with_ever_different_surroundings_is_split_over_shards(spark, monkeypatch):
    # Made up: one phrase that names most segments, and in every third text a longer passage around it.
    phrase, sizes, compare = words(20, 9), [], repeats._repeated_strings
    texts = [f"{words(100 + i, 20)} {phrase} {words(200 + i, 20)}" for i in range(60)]
    texts[::3] = [f"{words(300 + i, 20)} {words(21, 9)} {phrase} {words(22, 9)} {words(400 + i, 20)}" for i in range(20)]
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)

    def counted(segments):
        sizes.append(segments.count())
        return compare(segments)

    monkeypatch.setattr(repeats, "_repeated_strings", counted)
    assert_repeats_match(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)
    assert sizes[0] >= 40


def test_cutting_passages_leaves_replacement_characters_of_the_text(spark):
    # Made up: the letters before the passage end in the same byte, those behind it begin with the same one.
    texts = [f"one \ufffd é{PASSAGE}à two", f"three \ufffd ĩ{PASSAGE}ç \ufffd four"]
    rows = [(i, text, "", "", "") for i, text in enumerate(texts)]
    found = by_id(repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)))
    assert [found[i]["text"] for i in range(2)] == [texts[0], "three \ufffd  \ufffd four"]


def test_cutting_passages_keeps_columns_of_any_name(spark):
    passage = words(4, 30)
    docs = spark.createDataFrame([(1, passage, 5, "x"), (2, passage + " end", 6, "y")], "doc_id long, text string, _id int, kept string")
    found = {row.doc_id: row for row in repeats.without_repeats(docs).collect()}
    assert found[1].text == passage and found[2].text == " end"
    assert (found[2]["_id"], found[2].kept) == (6, "y")


def assert_repeats_match(docs, texts):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - repeats.LENGTH + 1):
            string = data[start : start + repeats.LENGTH]
            if string in seen:
                gone[start : start + repeats.LENGTH] = True
            seen.add(string)
        kept = bytes(b for b, out in zip(data, gone, strict=True) if not out)
        assert (bytes(found[i]["kept"]), found[i]["n_removed"]) == (kept, gone.sum()), i


def test_hosts_with_few_documents_are_not_condemned(spark):
    # Invented hosts: one where everything fails, one where a single document does.
    rows = [(i, "too short", "bad", "", "") for i in range(300)] + [(300, words(1, 80), "bad", "", "")]
    rows += [(i, words(i, 80), "good", "", "") for i in range(301, 600)]
    rows += [(600, "too short", "small", "", ""), (601, words(601, 80), "small", "", ""), (602, words(602, 80), None, "", "")]
    found = by_id(host_rules.host_quality(spark.createDataFrame(rows, SCHEMA)))
    assert [found[i]["kept"] for i in (0, 300, 301, 600, 601, 602)] == [False, False, True, False, True, True]


def test_target_like_texts_are_sampled_more_often(spark):
    kinds = [words(i % 2, 400).split() for i in range(2)]
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(kinds[i % 2], k=60)), "", "", "") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None, "", "", "")], SCHEMA)
    sampled = target_sampling.sample_like_target(docs, docs.where("doc_id % 2 = 0 and doc_id < 100"), 0.5)
    chosen = [r["doc_id"] for r in sampled.where("sampled").collect()]
    assert len(chosen) == 200
    assert sum(i % 2 == 0 for i in chosen) > 140


def test_texts_unlike_the_target_are_almost_never_sampled(spark):
    # Made up: ordinary texts, some with words of a kind that the target avoids, and texts of other words.
    plain, avoided, other = (words(i, 300).split() for i in (30, 31, 32))
    draw = random.Random(6)
    kinds = [(plain, 60, 0), (plain, 60, 0), (plain, 45, 15), (other, 60, 0)]
    texts = [
        " ".join(draw.choices(kind, k=many) + draw.choices(avoided, k=few)) for kind, many, few in kinds * 150
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sampled = target_sampling.sample_like_target(docs, docs.where("doc_id % 4 < 2 and doc_id < 300"), 0.5)
    chosen = [r["doc_id"] for r in sampled.where("sampled").collect()]
    assert len(chosen) == 300
    assert sum(i % 4 >= 2 for i in chosen) <= 6


def test_licences_are_found_by_phrase_and_by_template(docs, spark):
    found = by_id(licenses.scan_licenses(docs))
    assert (found[13]["base_labels"], found[13]["n_base"], found[13]["first_word"]) == ("apache,mit", 2, 3)
    assert found[0]["n_words"] == 0 and found[6]["labels"] == ""
    notice = "Redistribution and use in source and binary forms, with or without changes, are permitted provided"
    rows = [(1, f"{words(1, 9)}\n{notice} that the following conditions are met:", "", "", "")]
    (row,) = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row["base_labels"], row["labels"]) == ("", "bsd")


def test_licence_notices_are_found_across_lines_but_not_in_scattered_words(spark):
    # Made up: notices wrapped as in source files, and one long line that only has their words far apart.
    permission, redistribution = licenses.TEMPLATES[5][0], licenses.TEMPLATES[6][0]
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(permission, 40))
    scattered = " ".join(f"{word} {words(i, 9)}" for i, word in enumerate(licenses.TEMPLATES[3][0].split()))
    changed = f"{words(1, 50)} {redistribution.replace('binary', 'other')} {words(2, 50)}".replace(" forms ", "\n\nforms\n")
    rows = [(i, text, "", "", "") for i, text in enumerate([wrapped, scattered, changed])]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)))
    assert [found[i]["labels"] for i in range(3)] == ["mit", "", "bsd"]
    distinct = len(set(redistribution.split()))
    assert [found[i]["score"] for i in range(3)] == [1, 0, (distinct - 1) / distinct]


def test_empty_tables_give_empty_results(empty):
    assert exact_dedup.exact_duplicates(empty).isEmpty()
    assert near_dedup.near_duplicates(empty).isEmpty()
    assert packing.pack_documents(empty, queries.vocabulary("byte_bpe_50k.tiktoken"), 256).isEmpty()
    assert sharding.assign_shards(empty, 4).isEmpty()
    assert context_tree.score_texts(empty, empty).isEmpty()
    assert repeats.remove_repeats(empty).isEmpty()
    assert host_rules.host_quality(empty).isEmpty()
    assert target_sampling.sample_like_target(empty, empty, 0.5).isEmpty()
    assert licenses.scan_licenses(empty).isEmpty()


def test_pipeline_keeps_the_columns_of_documents(spark, sf001):
    import corpus_pipeline

    docs = corpus_pipeline.read_table(spark, sf001, "documents")
    cleaned = repeats.without_repeats(exact_dedup.drop_exact_duplicates(host_rules.drop_low_quality(docs)))
    assert cleaned.columns == docs.columns
    digests = {hashlib.sha256(lowered(r["text"])).digest() for r in docs.select("text").collect()}
    assert 0 < cleaned.count() <= len(digests)
