"""From raw documents to token ids: one job that cleans a corpus for training in five stages.

Each stage takes what the one before it kept, is written as Parquet in the shared folder, and is read again by
the next, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import decontamination, language_id, line_dedup, near_duplicates, queries, sentence_pieces
from touchline.llm.storage import staged


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without letters go."""
    return language_id.keep_languages(docs, language_id.learn_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that stand in an earlier document."""
    return line_dedup.remove_repeated_lines(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark, and drop documents that are mostly made of them."""
    return decontamination.remove_contamination(docs, queries.table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left, and decode it again; ids are written first, so that no machine does both at a time."""
    pieces = sentence_pieces.Pieces.load(queries.tokenizer_file("piece_bpe_32k.model"))
    return sentence_pieces.decode(staged(sentence_pieces.encode(docs, pieces), "token-ids"), pieces)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("substring dedup", without_shared_lines),
    ("benchmark decontamination", without_benchmarks),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``: doc_id, ids and text of each document that stays."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
