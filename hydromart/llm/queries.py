"""Each operator over the whole tables of a data folder, its output reduced to digests."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydromart.llm import (chat, dedup, hard_negatives, mixing, packing, repair, secrets, sharding, simhash, token_counts,
                           toxicity, vectors, warc)
from hydromart.session import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records and read back."""
    archive = fresh_folder(spark, "warc")
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("id"), F.col("url").alias("uri"),
                                                 F.col("html").alias("payload"))
    warc.write_archive(pages, archive, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return warc.read_archive(spark, archive)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2,048 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), default_tokenizer()))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    return simhash.near_groups(table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    sources = spark.createDataFrame([(i, n, t) for i, (_, n, t) in enumerate(mix.sources)],
                                    "source_no int, source_size long, target double")
    drawn = mix.spans.groupBy("source_no", "offset", "size").agg(F.sum("words").alias("taken"))
    return (mix.places.join(drawn, ["source_no", "offset", "size"], "left").join(sources, "source_no")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every vector whose id is divisible by 50."""
    found = vectors.quantised(table(spark, folder, "embeddings"))
    return vectors.search(found, found.where("vec_id % 50 = 0"), k=5)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` as training windows and digest what is read back from them."""
    read = chat.read_windows(chat.chat_windows(turns))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its equals stays."""
    return dedup.exact_groups(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds something that looks like a secret."""
    return secrets.find_secrets(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """The tokens of every document, and whether they exceed one training sequence."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of five positives of every vector whose id is divisible by 50."""
    rows = hard_negatives.labelled_vectors(vectors)
    return hard_negatives.mine(rows, rows.where("vec_id % 50 = 0"), positives=5, negatives=3)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every id in ``conversations``, its turns as a digest.

    An id without turns has no faults and an empty repair.
    """
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair.repair_conversations(turns).withColumn("repaired_sha256", F.sha2(written, 256)).drop("turns")
    asked = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
