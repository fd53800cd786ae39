"""Token counts against the tokenizers library, and what is read from the store."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import token_counts
from orderlens.llm.queries import vocabulary
from orderlens.sources.parquet import read_table

#: Made up for the test: special tokens, marks that combine, rare spaces and control characters.
ODD = [
    None, "", " \n\t", "Don't STOP, it's 42!", "a<|endoftext|>b", "A<|ENDOFTEXT|>B", "H̱ ẖ İstanbul,",
    "a\x1cb \x85c d e", "̈ x", "é 가", "aaaa aaaaa " * 3000, "x" * 20_000, "\x00\x01 ,., ,\n.",
]


@pytest.fixture(scope="module")
def tokenizer():
    return vocabulary("word_bpe_49k.json")


def by_library(tokenizer, texts):
    library = Tokenizer.from_str(tokenizer.decode())
    return [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_counts_equal_the_library(spark, tokenizer, sf001, tmp_path):
    rng = random.Random(3)
    letters = "aAbß'É.,<|>1² \t\ńK 中"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(300)]
    texts += [row.text for row in read_table(spark, sf001, "documents").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = token_counts.count_tokens(docs, tokenizer, str(tmp_path), token_counts.fold_ascii).collect()
    expected = zip(by_library(tokenizer, texts), (len((text or "").encode()) for text in texts), strict=True)
    assert {row.doc_id: (row.n_tokens, row.n_bytes) for row in counted} == dict(enumerate(expected))


def test_only_new_content_is_encoded(spark, tokenizer, tmp_path):
    folder = f"{tmp_path}/{token_counts.version(tokenizer)}"
    first = spark.createDataFrame([(1, "One  two"), (2, "one two"), (2, "one two"), (None, None)], "doc_id long, text string")
    counts = token_counts.count_tokens(first, tokenizer, str(tmp_path), token_counts.fold_ascii)
    assert sorted((row.doc_id or 0, row.n_tokens) for row in counts.collect()) == [(0, 0), (1, 2), (2, 2), (2, 2)]
    assert token_counts.stored_counts(spark, folder).count() == 2

    # A stored count is believed, which shows that the text is not encoded again.
    marked = token_counts.stored_counts(spark, folder).where("n_tokens = 2").withColumn("n_tokens", F.lit(99).cast("long"))
    marked.write.mode("append").parquet(folder)
    second = first.unionByName(spark.createDataFrame([(3, "three")], "doc_id long, text string"))
    counts = token_counts.count_tokens(second, tokenizer, str(tmp_path), token_counts.fold_ascii)
    assert sorted((row.doc_id or 0, row.n_tokens) for row in counts.collect()) == [
        (0, 0), (1, 99), (2, 99), (2, 99), (3, 1)
    ]


def test_clashing_columns_and_no_documents(spark, tokenizer, tmp_path):
    schema = "doc_id long, text string, content string, holder int, n_tokens string"
    docs = spark.createDataFrame([(1, "one", "x", 1, "y")], schema)
    assert token_counts.count_tokens(docs, tokenizer, str(tmp_path)).first().n_tokens == 1
    assert token_counts.count_tokens(docs.where("doc_id = 2"), tokenizer, str(tmp_path)).count() == 0


def test_a_tokenizer_that_keeps_spaces_is_refused(tmp_path):
    with pytest.raises(ValueError, match="apart"):
        token_counts._word_counter(vocabulary("byte_bpe_50k.json"))
