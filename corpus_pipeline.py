"""A training corpus from documents: filter, de-duplicate, mix and pack.

Each stage takes the documents that the stage before has kept.  ``run`` writes every
stage as Parquet to a new folder under the shared root and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydromart.llm import dedup, mixing, packing, simhash, toxicity
from hydromart.llm.common import saved
from hydromart.llm.queries import default_tokenizer, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the models trained on the folder's labels call toxic."""
    return toxicity.drop_toxic(docs, table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out the sources to their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
