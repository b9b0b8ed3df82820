"""The jobs on text corpora as they run on a folder of tables: documents, pages, benchmark, labels and embeddings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    decontamination, fingerprints, language_id, line_dedup, near_duplicates, nearest_vectors, quality, ranked_search, repeated_bytes, sentence_pieces,
    token_files, vector_codes, web_archives,
)
from touchline.llm.storage import send_code
from touchline.operators.joins import HOT_KEY_ROWS, salted_join
from touchline.sources.sinks import scratch_dir

#: Lowest score at which a document counts as good.
GOOD = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    send_code(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, from which nothing is learned."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the text that the ids spell."""
    pieces = sentence_pieces.Pieces.load(tokenizer_file("piece_bpe_32k.model"))
    return sentence_pieces.decode(sentence_pieces.encode(table(spark, folder, "documents"), pieces), pieces)


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus."""
    out = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality, learned from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(quality.training_examples(docs, labels))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language, learned from documents outside the held-out quarter."""
    docs = table(spark, folder, "documents")
    found = language_id.identify_language(docs, language_id.learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, size and checksum, read back from the token files that this job writes."""
    docs = table(spark, folder, "documents")
    files = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), token_files.token_folder(docs))
    return token_files.read_token_files(files)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def web_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record, read back from the archives that this job writes."""
    files = web_archives.write_archives(table(spark, folder, "pages"), scratch_dir(spark, "archive-files"))
    return web_archives.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without lines that stand earlier in the corpus, and the ``spans`` that were cut."""
    out = line_dedup.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), spans="spans")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return out.select("doc_id", F.size("spans").alias("n_removed_lines"), removed.alias("n_removed_bytes"), "spans", "text")


def highest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return nearest_vectors.highest_products(table(spark, folder, "embeddings"), F.col("id") % 100 == 0)


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code, its error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(table(spark, folder, "embeddings"), keep=["vec_id", "label"])
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    # Unlabelled vectors are one group.
    codes = codes.withColumn("_label", F.coalesce(F.col("label").cast("string"), F.lit("")))
    totals = codes.groupBy("_label").agg(F.sum("error").alias("label_error"), F.count("*").alias("_n"))
    hot = F.broadcast(totals.where(F.col("_n") > HOT_KEY_ROWS).select("_label", F.lit(True).alias("_hot")))
    found = salted_join(codes, totals.drop("_n"), "_label", "inner", ["vec_id"], hot=hot)
    return found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def copies_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the first document that near copies tie it to."""
    found = fingerprints.fingerprint_components(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best by shared words."""
    return ranked_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


__all__ = [
    "benchmark_contamination", "copies_by_fingerprint", "documents_for_benchmark", "highest_vector_products", "languages", "near_duplicate_classes", "quality_scores", "repeated_byte_removal",
    "sentence_piece_round_trip", "shared_line_removal", "token_file_round_trip", "vector_compression", "web_archive_round_trip",
]
