"""Finding licence notices in documents.

Short phrases are looked up word by word. Longer notices are found by an exact set-similarity
join: a block of text matches a template when it contains at least a given share of the
template's distinct words. Blocks are all runs of as many words as the template has, across
line ends, so wrapped notices are found and words scattered over a long text are none. Template
words are ordered by how rarely they occur in the corpus. A block that holds enough of a
template must hold one of its rarest words (prefix filter), and around that word there must be
enough words of the template that are no rarer (length and positional filter). Only blocks
around words that pass are compared in full, so the filters lose no match.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import corpus

#: Phrases whose words must stand consecutively, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences of well-known notices, and the label of each.
TEMPLATES = [
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
        "gpl",
    ),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("you may not use this file except in compliance with the license", "apache-2"),
    ("released under the mit license", "mit"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without restriction",
        "mit",
    ),
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        "bsd",
    ),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    (
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software",
        "mit",
    ),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        "isc",
    ),
    (
        "unless required by applicable law or agreed to in writing software distributed under the license is "
        "distributed on an as is basis without warranties or conditions of any kind either express or implied",
        "apache-2",
    ),
    (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
        "bsd-3",
    ),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    (
        "this program and the accompanying materials are made available under the terms of the eclipse public "
        "license v 2 0",
        "epl-2",
    ),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    (
        "to the extent possible under law the author has waived all copyright and related or neighboring rights "
        "to this work",
        "cc0",
    ),
]
#: Share of a template's distinct words that a block must contain.
MIN_CONTAINMENT = 0.8

#: A-Z lower-cased and everything but letters, digits and line ends made a space; other characters are letters.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b == 10 or b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def template_word_counts(docs: DataFrame, templates: list[tuple[str, str]]) -> dict[str, int]:
    """How many lines of the corpus contain each word of the templates."""
    wanted = {word.encode() for text, _ in templates for word in text.split()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                for line in text.as_py().encode().translate(_NORMAL).split(b"\n"):
                    for word in wanted.intersection(line.split()):
                        found[word] += 1
        yield pa.record_batch([[x.decode() for x in found], list(found.values())], ["word", "lines"]).cast(
            pa.schema([("word", pa.string()), ("lines", pa.int64())])
        )

    counts = corpus(docs).mapInArrow(count, "word string, lines long").groupBy("word").agg(F.sum("lines"))
    return {word.decode(): 0 for word in wanted} | dict(map(tuple, counts.collect()))


class TemplateIndex:
    """Templates by their rarest words."""

    def __init__(self, templates: list[tuple[str, str]], counts: dict[str, int], containment: float):
        order = {word.encode(): place for place, (_, word) in enumerate(sorted((n, word) for word, n in counts.items()))}
        self._by_word: dict[bytes, list[tuple[int, frozenset[bytes]]]] = defaultdict(list)
        self._templates = []
        for number, (text, label) in enumerate(templates):
            words = sorted({w.encode() for w in text.split()}, key=order.__getitem__)
            needed = math.ceil(containment * len(words))
            self._templates.append((frozenset(words), len(text.split()), needed, label))
            for place, word in enumerate(words[: len(words) - needed + 1]):
                self._by_word[word].append((number, frozenset(words[place:])))

    def match(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """``(label, containment)`` of the best block of ``words`` for each template that any block matches."""
        best: dict[int, int] = {}
        for at in [i for i, word in enumerate(words) if word in self._by_word]:
            for number, no_rarer in self._by_word[words[at]]:
                template, size, needed, _ = self._templates[number]
                first = max(at - size + 1, 0)
                # Blocks that also hold a rarer word of the template are found from that one.
                if len(no_rarer.intersection(words[first : at + size])) < max(needed, best.get(number, 0) + 1):
                    continue
                common = max(len(template.intersection(words[i : i + size])) for i in range(first, at + 1))
                if common >= needed:
                    best[number] = max(common, best.get(number, 0))
        for number, common in best.items():
            template, _, _, label = self._templates[number]
            yield label, common / len(template)


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Per row of ``docs`` the licences that its text names or quotes.

    ``templates`` has notices, as lower-case words with single spaces, and the label of each.

    ``n_base``, ``first_word`` and ``last_word`` tell how many places hold a phrase and where
    the first and last begin, in words; ``base_labels`` and ``labels`` list the phrases'
    labels, and those with the templates'. ``score`` is 1 where a phrase stands, else the
    best containment of a template, else 0. Null and empty texts have no words and no
    labels; repeated rows are scanned each.
    """
    index = TemplateIndex(templates, template_word_counts(docs, templates), containment)
    words_of = b"|".join(rb" +".join(phrase.encode().split()) for phrase in PHRASES)
    # A phrase may begin inside another one, so the pattern only looks ahead.
    find = re.compile(rb"(?<![^ ])(?=(" + words_of + rb")(?![^ ]))").finditer

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                flat = text.as_py().encode().translate(_NORMAL).replace(b"\n", b" ")
                words = flat.split()
                places, base, words_before, counted = [], set(), 0, 0
                for found in find(flat):
                    words_before += len(flat[counted : found.start()].split())
                    counted = found.start()
                    places.append(words_before)
                    base.add(PHRASES[b" ".join(found[1].split()).decode()])
                labels, score = set(base), float(bool(base))
                for label, share in index.match(words):
                    labels.add(label)
                    score = max(score, share)
                ends = (places[0], places[-1]) if places else (None, None)
                rows.append(
                    (doc_id, len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), score)
                )
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types.values(), strict=True)], list(types))

    integer, string = pa.int64(), pa.string()
    types = {"doc_id": integer, "n_words": integer, "n_base": integer, "first_word": integer, "last_word": integer}
    types |= {"base_labels": string, "labels": string, "score": pa.float64()}
    return corpus(docs).mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
