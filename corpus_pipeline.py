"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and its result is
written as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import stored, table, tokenizer_file
from tideline.llm.jaccard import jaccard_components
from tideline.llm.packing import packed_documents
from tideline.llm.paragraphs import without_repeated_passages
from tideline.llm.quality import clean_documents
from tideline.llm.toxicity import document_model, toxicity_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    toxic = toxicity_scores(keyed, document_model(spark, sf_dir), id_col="_key").filter("score >= 0.5").select("_key").distinct()
    return keyed.join(toxic, "_key", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that their host repeats everywhere."""
    return clean_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Rows without an id stay."""
    found = jaccard_components(docs)
    kept = found.filter("doc_id = component_id").select("doc_id").distinct()
    whole = docs.filter("doc_id is not null").join(kept, "doc_id").dropDuplicates(["doc_id"])
    return whole.select(docs.columns).unionByName(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    return without_repeated_passages(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' pieces in training sequences."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packed_documents(docs, file.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the ``documents`` table on."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
