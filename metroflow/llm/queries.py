"""Each operator over its table in a data folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.llm import factor_machine, jaccard_join, language_id, lattice_lm, line_dedup, piece_codec, quality_rules, source_mix, token_alignment, token_counts, token_files, vector_dedup
from metroflow.session import run_dir, stored
from metroflow.sources.tables import read_table


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surface counts and the quality verdict of every document."""
    return quality_rules.quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    mixed = source_mix.mix(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    coded = piece_codec.encode_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), _vocabulary("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_files_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, from the token files written for them."""
    folder = run_dir(spark, "token_files")
    files = token_files.write_documents(read_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"), folder)
    files = stored(spark, files, "token_file_list")
    return token_files.read_documents(spark, token_files.add_starts(files), folder)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard_join.link(read_table(spark, sf_dir, "documents"), width=3, percent=90)


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_dedup.link_vectors(read_table(spark, sf_dir, "embeddings"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under the word and piece model."""
    return lattice_lm.score(read_table(spark, sf_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def drop_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that others have already."""
    return line_dedup.dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def tokens_by_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document and of every web page; ``doc_id`` or ``page_id`` tells which."""
    docs = read_table(spark, sf_dir, "documents")
    texts = language_id.document_evidence(docs).unionByName(language_id.page_evidence(read_table(spark, sf_dir, "pages")), allowMissingColumns=True)
    found = language_id.identify(texts, language_id.train(docs))
    return found.withColumnRenamed("accepted", "kept")


#: Least probability of being good for a text to count as good.
GOOD = 0.3


def rate_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good, learnt from four fifths of the labels; the rest can test it."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    machine = factor_machine.train(docs, read_table(spark, sf_dir, "labels").filter(~held_out), "quality")
    scored = factor_machine.score_texts(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def align_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    return token_alignment.align_documents(read_table(spark, sf_dir, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model"))
