"""Jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` in a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame with one row per input row,
unless its text says otherwise. Vocabulary files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repscope.llm import (
    collocations, decontamination, jaccard_join, nearest_vectors, page_text, piece_lattice, quality_classifier, quality_rules, spelling_variants, surrogates, token_files, url_filter,
    web_archive,
)
from repscope.session import job_dir
from repscope.sources.tables import read_table

URL_RULES_SQL = """
SELECT * FROM VALUES
  ('com', '/', 'allow'),
  ('example.com', '/en/', 'block'),
  ('www.example.com', '/en/', 'allow'),
  ('net', '/es/', 'block'),
  ('net', '/fr/', 'block')
AS rules(host, path, verdict)
"""


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret that surrogates depend on, from ``SURROGATE_KEY``; without it they can be linked by anyone."""
    return os.environ.get("SURROGATE_KEY", "documents")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality_classifier.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and tokeniser measures of each document, and whether the rules keep it."""
    return quality_rules.quality_verdicts(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each document."""
    docs = read_table(spark, data_dir, "documents")
    manifest = token_files.write_token_files(docs, job_dir(spark, "token_files"), vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, manifest, with_ids=False)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best segmentation of each document into vocabulary pieces, and how the next best differ."""
    return piece_lattice.encode_pieces(read_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: each document's class and number of similar documents."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, one row per document and item."""
    return decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path and verdict under the rules for its address."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page, without markup and everything around the article."""
    pages = read_table(spark, data_dir, "pages")
    return page_text.extract_text(pages, ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key()).select("doc_id", "text", "n_entities")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read them back: size, digest and kind of each record."""
    archives = web_archive.write_archives(read_table(spark, data_dir, "pages"), job_dir(spark, "archives"))
    chunks = web_archive.read_chunks(archives, with_data=False)
    return chunks.where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one in the table ``embeddings``."""
    return nearest_vectors.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two to five words that keep together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the documents, with typing errors added to one in 31, and the frequent forms that they vary."""
    return spelling_variants.group_variants(spelling_variants.count_words(read_table(spark, data_dir, "documents"), noise=31))
