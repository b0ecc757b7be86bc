"""From raw documents to a tokenised training mix.

Documents that fail the quality rules go, then lines that many documents share
and near duplicates; what is left is mixed by source and turned into token ids.
Each stage's result is written to the shared work folder and read again, so a
lost executor never costs more than the stage at hand.

    from corpus_pipeline import run
    run(spark, data_dir).write.parquet(target)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofkit.llm import bpe, line_dedup, mixing, quality, similar
from roofkit.llm.queries import tokenizer_path
from roofkit.llm.texts import stored
from roofkit.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass their own and their host's quality rules."""
    return quality.keep_good_documents(docs)


def unshared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that newer documents have too."""
    clean = line_dedup.without_shared_lines(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar.without_near_duplicates(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    return mixing.mixed_documents(docs, mixing.quality_weights(read_table(spark, data_dir, "labels")))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix as token ids, with their number."""
    return bpe.encoded(docs.drop("n_chars"), tokenizer_path()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unshared_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", weighted_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
