"""Quality rules for documents and for the hosts they come from.

A document fails its own rules when it is short or repeats itself.  The share
of failing documents of each host is shrunk towards the share of all hosts by
a beta prior fitted to the hosts, so a host with few documents is not judged
on them alone; documents of a host above the limit are rejected with it.

Defined cases: a null or empty text has no words and fails; documents with a
null host are judged on their own; repeated rows count as often as they occur;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roofkit.llm.texts import as_bytes, documents, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.7
SYMBOLS = b"#*$%&|<>"

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def words_in_repeated_windows(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def _measure(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    joined = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words),
            int(np.count_nonzero((joined & 0xC0) != 0x80)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            words_in_repeated_windows(words))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in METRICS]))
def text_metrics(texts: pa.Array) -> pa.Array:
    rows = [_measure(t.as_py() or b"") for t in texts]
    columns = zip(*rows) if rows else [[]] * len(METRICS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], METRICS)


def fails_own_rules(metrics: str) -> Column:
    n, repeated = F.col(f"{metrics}.n_words"), F.col(f"{metrics}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host of ``judged(host, failed)``: its shrunk failure rate and verdict.

    The prior's mean and strength come from the hosts' rates by the method of
    moments; only those three sums reach the driver.
    """
    hosts = (judged.where("host IS NOT NULL").groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n")
    total = hosts.agg(F.count("*").alias("hosts"), F.avg(rate).alias("mean"),
                      F.var_samp(rate).alias("variance")).first()
    mean = min(max(total["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = total["variance"] or 0.0
    # as many documents as the prior counts for; hosts that hardly differ give a strong prior
    strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread else 1e6 if total["hosts"] > 1 else 1.0
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", "n", "n_failed", shrunk.alias("failure_rate"),
                        (shrunk > max_rate).alias("rejected"))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source", max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Per document its metrics, whether it fails its own rules, its host's rate and the verdict."""
    source = documents(docs, id_col, text_col, host_col).withColumnRenamed(host_col, "host")
    measured = stored(source.select("doc_id", "host", text_metrics(as_bytes("text")).alias("m"))
                      .select("doc_id", "host", "m.*", fails_own_rules("m").alias("base_failed")),
                      "quality-metrics")
    hosts = host_verdicts(measured.select("host", F.col("base_failed").alias("failed")), max_rate)
    return (measured.join(hosts.select("host", "failure_rate", "rejected"), "host", "left")
            .select("doc_id", *METRICS, "base_failed",
                    (~F.col("base_failed") & ~F.coalesce("rejected", F.lit(False))).alias("kept"),
                    F.col("failure_rate").alias("host_failure_rate")))


def keep_good_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                        max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that pass their own and their host's rules.

    The texts are measured twice, once for the hosts and once for the filter,
    rather than moved or written with their metrics.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{host_col}`").alias("host"),
                       text_metrics(as_bytes(text_col)).alias("m"))
    judged = rows.select("host", fails_own_rules("m").alias("failed"))
    # read back from a file its size is known, so a short list goes to the documents, not they to it
    rejected = stored(host_verdicts(judged, max_rate).where("rejected").select("host"), "rejected-hosts")
    return rows.where(~fails_own_rules("m")).join(rejected, "host", "left_anti").select("row.*")
