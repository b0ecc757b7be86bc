"""The text jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofkit.llm import (alignment, bpe, html, language, line_dedup, merkle, mixing, quality, similar,
                         suffix_arrays, word_windows)
from roofkit.llm import personal_data as personal_spans
from roofkit.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def _tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_path() -> str:
    """The word tokenizer."""
    return _tokenizer_file(WORD_TOKENIZER)


def _text_digest(df: DataFrame) -> DataFrame:
    """Replace the text that is left by its digest."""
    return df.withColumn("text", F.sha2("text", 256)).withColumnRenamed("text", "kept_sha256")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of every document and whether it and its host pass the quality rules."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that at least five documents share, dropped from all but the newest."""
    return _text_digest(line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    weights = mixing.quality_weights(read_table(spark, data_dir, "labels"))
    return mixing.mix_report(read_table(spark, data_dir, "documents"), weights)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as token ids and decoded again."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_path())


def neighbour_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and how like they are to an edit's and to the next document's."""
    return merkle.compare_with_next(read_table(spark, data_dir, "documents"))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that one document in five is held out from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return html.extract(pages, html.learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that start earlier in the collection."""
    return _text_digest(suffix_arrays.drop_repeated_strings(read_table(spark, data_dir, "documents")))


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without windows of 20 words that start earlier in the collection."""
    return _text_digest(word_windows.drop_repeated_windows(read_table(spark, data_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return (similar.near_duplicates(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_shingles", "component_id"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, scored by the whole corpus."""
    index = alignment.aligned(read_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.tiktoken"),
                              _tokenizer_file("piece_bpe_32k.model"))
    return alignment.document_scores(index, alignment.pair_counts(index))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: strict forms, and looser ones that a classifier accepts."""
    found = personal_spans.find_personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_spans.KINDS), F.sha2(written(strict), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
