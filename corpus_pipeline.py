"""Prepares a document corpus for training: five stages, each a function of
(spark, docs, tables_dir) whose result is written and read again as the next
one's documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import read_table, written
from embudo.llm.exact_dedup import without_copies
from embudo.llm.language_id import identified, learn_dictionaries
from embudo.llm.near_dedup import without_near_copies
from embudo.llm.packing import packed, tokenizer_file
from embudo.llm.toxicity import learn, toxicity


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters and those
    between two languages go."""
    return docs.where(~identified(F.col("text"), learn_dictionaries(docs))["rejected"]).select(*docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    network = learn(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(F.col("text"), network) < 0.5).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of identical texts; rows without text are one group."""
    return without_copies(docs)


def without_close_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of texts that share most of their five-word sequences."""
    return without_near_copies(docs)


def in_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, as pieces of documents with their ids."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", with_known_language),
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_close_copies),
    ("packing", in_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
