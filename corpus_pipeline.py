"""From raw documents to token ids: five stages, each written as Parquet before the next starts.

A stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with the
columns of ``docs``; the last one returns their token ids. Run all of them with
:func:`run`, or one alone on any table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm.decontamination import remove_contaminated
from repscope.llm.jaccard_join import keep_one
from repscope.llm.piece_lattice import encode_pieces
from repscope.llm.quality_rules import keep_good
from repscope.llm.queries import surrogate_key, vocabulary
from repscope.llm.surrogates import replace_entities
from repscope.session import job_dir
from repscope.sources.tables import read_table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the word, repetition and tokeniser rules; empty and null texts go."""
    return keep_good(docs, vocabulary("piece_bpe_32k.model"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the least id; documents without an id stay."""
    return keep_one(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets; ``n_chars`` follows the new text."""
    replaced = replace_entities(docs, surrogate_key())
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the scores of its best segmentations."""
    return encode_pieces(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_texts),
    ("personal data", replace_personal_data),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder, docs = job_dir(spark, "corpus_pipeline"), read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
