"""Near-duplicates by SimHash, with candidates from Golay codes.

Two fingerprints within four bits agree on one of five blocks of bits.  The other bits
hold two 23-bit segments, and one of these differs in at most two bits.  The perfect
Golay code maps a segment, and each segment one bit away, to the index of the nearest
codeword: two segments within two bits share an index.  A block with an index of a
segment is a key; fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydromart.llm.common import first_rows, saved
from hydromart.operators.graph import connected_components

#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))


def remainder(x: np.ndarray) -> np.ndarray:
    """The 11-bit syndrome of each 23-bit word: its remainder modulo the generator."""
    for bit in range(22, 10, -1):
        x = x ^ ((x >> np.uint32(bit)) & np.uint32(1)) * np.uint32(GOLAY << (bit - 11))
    return x


def error_patterns() -> np.ndarray:
    """For each syndrome the one error of at most three bits that causes it."""
    bits = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits]).astype(np.uint32)
    out = np.zeros(1 << 11, np.uint32)
    out[remainder(errors)] = errors
    return out


def candidate_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint: any two within four bits share at least one."""
    errors = error_patterns()
    flips = np.array([0, *(1 << i for i in range(23))], np.uint32)
    flipped = remainder(flips)
    keys = []
    for k, (low, high) in enumerate(BLOCKS):
        block = (fingerprints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        rest = fingerprints & np.uint64((1 << low) - 1)
        if high < 64:
            rest = rest | (fingerprints >> np.uint64(high)) << np.uint64(low)
        for half in (0, 1):
            segment = ((rest >> np.uint64(23 * half)) & np.uint64((1 << 23) - 1)).astype(np.uint32)
            error = errors[remainder(segment)[:, None] ^ flipped]
            codeword = (segment[:, None] ^ flips ^ error) >> np.uint32(11)
            keys.append(codeword.astype(np.uint64) | (block << np.uint64(12))[:, None]
                        | np.uint64((2 * k + half) << 25))
    return [np.unique(row) for row in np.concatenate(keys, axis=1).astype(np.int64)]


def fingerprint_of(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of one text; 0 when it has no word."""
    import xxhash

    # bytes.split() cuts at exactly the white space that separates words
    data = b" ".join((text or "").encode().split()).translate(LOWER)
    if not data:
        return 0
    ends = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) == 32)
    starts = np.r_[0, ends[:-1] + 1]
    ends = ends[shingle - 1:] if len(ends) >= shingle else ends[-1:]
    digest, view = xxhash.xxh64_intdigest, memoryview(data)
    count, total = len(ends), np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        h = np.array([digest(view[a:b], 42) for a, b in
                      zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())], "<u8")
        total += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the 64 bits) of every document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def near_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id reachable over links.

    Two documents are linked when their fingerprints differ in at most ``max_bits`` (4 or
    fewer) bits.  The search runs on distinct fingerprints.  First each key's members are
    compared with the key's smallest fingerprint; most groups are whole after that.  Then
    members of one key are compared with each other only where they are in different
    groups still, and the groups that this links are merged.  A document without words has fingerprint 0 and is linked like others.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    @F.pandas_udf("array<long>")
    def keys_of(f: pd.Series) -> pd.Series:
        return pd.Series(candidate_keys(f.to_numpy(np.int64).view(np.uint64)))

    keyed = saved(distinct.select("fingerprint", F.explode(keys_of("fingerprint")).alias("key")), "golay-keys")
    centres = keyed.groupBy("key").agg(F.min("fingerprint").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = saved(keyed.join(centres, "key").where("fingerprint <> centre")
                  .where(differing_bits("fingerprint", "centre") <= max_bits)
                  .select(F.col("fingerprint").alias("u"), F.col("centre").alias("v")).distinct(), "links")
    groups = connected_components(stars)
    mixed = (keyed.join(groups.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    several = (mixed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"))
               .where("a <> b").select("key"))
    open_ = saved(mixed.join(several, "key"), "open-keys")
    left = open_.select("key", F.col("fingerprint").alias("u"), F.col("component").alias("cu"))
    right = open_.select("key", F.col("fingerprint").alias("v"), F.col("component").alias("cv"))
    more = (left.join(right, (left["key"] == right["key"]) & (F.col("cu") < F.col("cv"))
                      & (differing_bits("u", "v") <= max_bits))
            .select(F.col("cu").alias("u"), F.col("cv").alias("v")).distinct())
    merged = connected_components(saved(more, "group-links"))
    named = (distinct.join(groups.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint"))
             .join(merged.select(F.col("node").alias("component"), F.col("component").alias("whole")), "component", "left")
             .withColumn("component", F.coalesce("whole", "component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = saved(named.join(smallest, "component").select("fingerprint", "component_id"), "near-groups")
    return rows.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that of the smallest id.

    Rows are told apart even where they repeat an id or have none.
    """
    return first_rows(docs, lambda rows: near_groups(rows, shingle, max_bits)
                      .select("doc_id", F.col("component_id").alias("first_id")))
