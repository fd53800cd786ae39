"""Quality rules judged per document and per host.

A document fails on its own when it is too short or mostly repeats itself. Many symbols or
repeated lines alone don't condemn a document, but speak against its host. Documents that fail
any of these rules are counted by host, and each host's failure rate is shrunk towards that of all hosts by
a beta prior fitted to them, so that a host with few documents isn't condemned by chance.
Documents of hosts whose shrunk rate is too high are rejected as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import SPACES, corpus, split_words
from orderlens.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
#: Symbols per hundred characters, and repeated lines per hundred lines, that speak against a host.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
#: A host is rejected when its shrunk failure rate exceeds this: most of its documents fail.
MAX_HOST_FAILURE_RATE = 0.5


def _words_in_repeats(windows: Column) -> Column:
    """How many words lie in 3-word windows found twice or more; ``windows`` has their hashes."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated_starts(ordered: Column) -> Column:
        # Equal windows are neighbours once sorted.
        same = lambda x, at: F.coalesce(F.get(ordered, at)["h"] == x["h"], F.lit(False))
        return F.transform(
            F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]
        )

    # The one-element array binds the sorted windows to a name, so they are sorted once.
    starts = F.sort_array(F.transform(F.array(numbered), repeated_starts)[0])
    # Each window adds its three words, less those that it shares with the one before.
    return F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def rule_measures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``host`` and the counts that the rules look at."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)),
    )
    return (
        corpus(docs, F.col("source").cast("string").alias("host"))
        .select("doc_id", "host", "text", split_words(F.col("text")).alias("words"), lines.alias("lines"))
        .select(
            "doc_id",
            "host",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            windows.alias("windows"),
        )
        .select(
            "*",
            F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0).cast("long"))
            .otherwise(_words_in_repeats(F.col("windows")))
            .alias("n_repeat_words"),
        )
        .drop("windows")
    )


def judge_hosts(measured: DataFrame) -> DataFrame:
    """Per ``host``: ``failure_rate``, shrunk by the beta prior that fits the rates of all hosts.

    The prior's mean is the overall rate, its weight comes from how widely the hosts' rates
    spread (method of moments). Documents without a host belong to none.
    """
    hosts = (
        measured.where("host is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("any_failed").alias("failed"))
    )
    rate = F.col("failed") / F.col("n")
    fit = hosts.agg(
        F.count("*").alias("hosts"),
        (F.sum("failed") / F.sum("n")).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"),
    ).first()
    mean = fit["mean"] or 0.0
    binomial = mean * (1 - mean)
    between = fit["spread"] - binomial * (fit["noise"] or 0.0)
    # Hosts that differ no more than chance explains get a prior worth many documents.
    weight = min(max(binomial / between - 1, 2.0), 1000.0) if between > 0 else 1000.0
    return hosts.select(
        "host", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("failure_rate")
    )


def host_quality(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its measures, ``base_failed``, ``any_failed``, ``failure_rate`` of its host and ``kept``.

    A null text has no words and so fails; a document without a host is judged alone;
    repeated rows count each time. An empty table gives an empty result.
    """
    words, repeated = F.col("n_words"), F.col("n_repeat_words")
    symbols = 100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")
    lines = 100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines")
    measured = materialize(
        rule_measures(docs)
        .withColumn("base_failed", (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words))
        .withColumn("any_failed", F.col("base_failed") | symbols | lines),
        "host_rules",
    )
    rejected = F.coalesce(F.col("failure_rate") > MAX_HOST_FAILURE_RATE, F.lit(False))
    return measured.join(judge_hosts(measured), "host", "left").withColumn(
        "kept", ~F.col("base_failed") & ~rejected
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``host_quality`` keeps.

    Rows without a ``doc_id`` are judged, and kept, as one document. So are rows repeated under one id: they
    stay if any of them passes.
    """
    kept = host_quality(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
