"""Ready-to-run corpus jobs: each takes a SparkSession and a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockbook.llm import mixing, packing, toxicity
from stockbook.llm import near_duplicates as nd
from stockbook.llm.exact_search import exact_top_k
from stockbook.llm.filter_audit import audit_filters
from stockbook.llm.frames import read_table
from stockbook.llm.language_model import score_documents
from stockbook.llm.multi_index import nearest_neighbours
from stockbook.llm.token_files import token_files_read_back
from stockbook.llm.warc import archives_read_back


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents repeated to smoothed source weights, copies numbered, in random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"), copy="copy")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 2048."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels outside the held-out fifth."""
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return nd.near_duplicate_classes(read_table(spark, root, "documents"))


def exact_search(spark: SparkSession, root: str) -> DataFrame:
    """The five best integer inner products of every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Twenty near neighbours of every twentieth vector, from the multi-index."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to binary token files, and what the files hold."""
    return token_files_read_back(read_table(spark, root, "documents"))


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, and what the archives hold."""
    return archives_read_back(read_table(spark, root, "pages"))


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """How five quality filters interact over all documents, by language and order."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log-probability of every document, learnt from the documents outside the held-out tenth."""
    return score_documents(read_table(spark, root, "documents"))
