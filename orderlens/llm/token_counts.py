"""Count tokens, and never count the same content twice.

Counts are stored in a folder, in one subfolder per version of a tokenizer, under a digest of the
content. A run looks the digests of its texts up there, encodes one text for each digest that is
missing and appends the new counts. A stored count is a fact about its content, so runs that are
stopped half-way or write at the same time leave nothing wrong behind, only rows to spare.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import SPACES, corpus
from orderlens.session import materialize

COUNTS = "content binary, n_tokens long"
#: Words whose counts a Python process remembers; then it starts over.
MAX_REMEMBERED = 1_000_000
#: Texts whose new words are encoded together.
BATCH_DOCUMENTS = 256


def count_tokens(
    docs: DataFrame, tokenizer: bytes, store: str, normalise: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens``.

    ``tokenizer`` holds a tokenizer file of the tokenizers library that drops white space and encodes
    words apart from each other. Special tokens are not added, but recognised inside texts.
    ``store`` names the folder of stored counts, which is made if it does not exist. ``normalise`` may map texts
    that surely have the same number of tokens to one. Null counts as empty, which has no tokens.
    """
    spark = docs.sparkSession
    content = F.unhex(F.sha2(normalise(F.col("text")), 256))
    texts = corpus(docs).withColumn("content", content)
    rows = materialize(
        texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), "token_count_rows"
    )
    folder = f"{store.rstrip('/')}/{version(tokenizer)}"
    # One row stands for all with its content; together with its id, copies don't meet in one task.
    missing = (
        rows.groupBy("content")
        .agg(F.min("doc_id").alias("holder"))
        .join(stored_counts(spark, folder), "content", "left_anti")
    )
    new = texts.select("doc_id", "text", F.col("content").alias("held")).join(
        missing, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("held") == F.col("content")), "left_semi"
    )
    new.select(F.col("held").alias("content"), "text").mapInArrow(_counter(tokenizer), COUNTS).write.mode(
        "append"
    ).parquet(folder)
    return rows.join(stored_counts(spark, folder), "content").select("doc_id", "n_bytes", "n_tokens")


def version(tokenizer: bytes) -> str:
    """What names a tokenizer's counts: its file and the library that reads it."""
    return hashlib.sha256(tokenizers.__version__.encode() + b"\n" + tokenizer).hexdigest()


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored content; none if the folder does not exist yet."""
    try:
        counts = spark.read.schema(COUNTS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)
    return counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def fold_ascii(text: Column) -> Column:
    """One spelling for texts that differ in letter case and white space only.

    Made for tokenizers that lower-case and drop white space. Texts with other than ASCII characters stay as they
    are, as lower-casing may change which of them combine; so do those that may hold special tokens.
    """
    plain = (F.octet_length(text) == F.char_length(text)) & ~F.contains(text, F.lit("<|"))
    folded = F.regexp_replace(F.btrim(F.lower(text), F.lit(SPACES)), "[\\x20\\x09-\\x0D]+", " ")
    return F.when(plain, folded).otherwise(text)


@lru_cache(maxsize=1)
def _word_counter(tokenizer: bytes) -> tuple[tokenizers.Tokenizer, dict[bytes, int]]:
    """The tokenizer and the counts of known words; a Python process keeps both for later tasks."""
    # Spark runs a task per core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = tokenizers.Tokenizer.from_str(tokenizer.decode())
    library.no_truncation()
    library.no_padding()
    apart = [library.encode(text, add_special_tokens=False).ids for text in ("one", "two", " one\n two ")]
    if apart[0] + apart[1] != apart[2]:
        raise ValueError("the tokenizer does not encode words apart from each other")
    return library, {}


def _counter(tokenizer: bytes):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, known = _word_counter(tokenizer)
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(first, BATCH_DOCUMENTS)
                texts = [text.as_py().encode().split() for text in batch["text"]]
                if len(known) > MAX_REMEMBERED:
                    known.clear()
                new = list(set().union(*texts).difference(known))
                encoded = library.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
                known.update(zip(new, map(len, encoded), strict=True))
                counts = [sum(map(known.__getitem__, words)) for words in texts]
                yield pa.record_batch([batch["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    return count
