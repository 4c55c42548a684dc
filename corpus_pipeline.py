"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and gives the documents that go on, with the columns of
``documents``; the last one gives the pieces of the packed sequences. Between stages the documents are written
as Parquet, so a failed stage restarts from its predecessor's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import exact_dedup, mixing, ngram_join, packing, toxicity
from ledgerlens.llm.queries import tokenizer_file
from ledgerlens.llm.tables import Scratch, pick, read_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.3 by a model trained on the labelled ones."""
    return toxicity.acceptable(docs, toxicity.train(docs, read_documents(spark, data_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles, link by link."""
    copies = ngram_join.similar_texts(docs, words=5, percent=80).filter("doc_id != component_id")
    return pick(docs, Scratch(spark, "near-copies").keep(copies.select("doc_id"), "dropped"), keep=False)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target shares."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, laid out in sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_exact_copies), ("near copies", drop_near_copies),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    scratch, docs = Scratch(spark, "corpus"), read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), str(number))
        if number:
            scratch.drop(str(number - 1))
    return docs
