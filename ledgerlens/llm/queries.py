"""The operators applied to whole tables of a data folder, each as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (chat, exact_dedup, html_text, importance, language_id, lm_scoring, mixing, ngram_join, packing, token_rollup, topk,
                            toxicity, vector_codes)
from ledgerlens.llm.tables import read_documents
from ledgerlens.sources.tables import fresh_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after committing all documents as one batch."""
    rollup = token_rollup.TokenRollup(spark, fresh_path(spark, "token-rollup"))
    counts = token_rollup.count_tokens(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    rollup.commit(token_rollup.inserts(counts), 0)
    return rollup.totals()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, sources weighing 3, 1, 2 in turn."""
    mixed = mixing.mix_sources(read_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    groups = exact_dedup.exact_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return chat.format_chats(read_documents(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 other vectors with the largest inner product for every twentieth id."""
    rows = topk.whole_vectors(read_documents(spark, data_dir, "embeddings"), F.col("embedding"), 64)
    return topk.search(rows, rows.filter("vec_id % 20 = 0"), 20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs, labels = read_documents(spark, data_dir), read_documents(spark, data_dir, "labels")
    scored = toxicity.score(docs, toxicity.train(docs, labels.filter(part != 2)))
    return scored.select("doc_id", (part == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = read_documents(spark, data_dir, "pages")
    return html_text.main_texts(pages, html_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document by a hidden Markov model and by word counts, a seventh being held out."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return lm_scoring.score_texts(read_documents(spark, data_dir), part == 2)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each document has, sharing at least 85 % of joint 4-word shingles, and the group they form link by link."""
    return ngram_join.similar_texts(read_documents(spark, data_dir), words=4, percent=85)


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four bytes, with the error that the compression makes."""
    return vector_codes.compress(read_documents(spark, data_dir, "embeddings"), F.col("embedding"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts by their words."""
    return importance.resample(read_documents(spark, data_dir), read_documents(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents that name theirs."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.filter(~held_out), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
