"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run``
writes it as Parquet and reads it again as the next stage's ``docs``.  All
stages but the last return the columns of ``documents``.  Every stage works on
all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procura.llm import language, mixing, packing, secrets, simhash
from procura.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that belong to no language: those that are null or have no letters."""
    return language.with_known_language(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Texts without words are near duplicates of each other.  Rows without an id
    count as later than all others, and of repeated rows one stays.
    """
    return simhash.one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with secrets in its text masked."""
    return secrets.without_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the weight of their source, some of them several times.

    Documents without a source are one source; texts without words have no size.
    """
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences, with equal lengths side by side.

    A null text is one sequence that holds only the end of the document.
    """
    return packing.grouped_by_length(packing.pack_documents(docs))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences.

    Each stage's result goes to a fresh folder below the cluster's shared
    work folder.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
