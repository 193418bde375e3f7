"""Pack token sequences of fixed capacity by exact complements, then best fit.

The plan needs only how many pieces there are of each length, at most one number per
length up to the capacity.  Lengths that fill a sequence exactly, as one piece or with
one, two or three others, are used up in bulk; what is left is packed best fit.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydromart.llm.common import running_offsets, saved

#: Distinct words whose ids a worker keeps; beyond it the memory is emptied and refilled.
CACHED_WORDS = 1_000_000
#: Latin letters whose lower case and normal form depend on the letter alone.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")


class WordIds:
    """Ids of words, as little-endian 32-bit numbers, from a word-end BPE vocabulary.

    The ids are those of the tokenizer file.  Plain words, most of any text, are merged by
    a faster library that takes the same vocabulary as ranks, with the end of a word as a
    zero byte; all others go through the file's own tokenizer.
    """

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # byte-level vocabularies write each byte as a printable character
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks, self.ends = {}, np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if not token.startswith("<|"):
                core = token.removesuffix("</w>")
                self.ends[i] = core != token
                ranks[bytes(map(byte_of.__getitem__, core)) + b"\0" * (core != token)] = i
        self.fast = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self.known = {"": b""}

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        new = words.difference(self.known)
        # a plain word, alone or before a comma or full stop, and the rest
        alone = [w for w in new if w.isalpha() and (w.isascii() or PLAIN.fullmatch(w))]
        before = [w for w in new if w[-1] in ",." and w[:-1].isalpha() and (w.isascii() or PLAIN.fullmatch(w[:-1]))]
        rest = list(new.difference(alone, before) | {".", ","})
        for w, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[w] = np.array(e.ids, "<u4").tobytes()
        alone_lower, before_lower = [w.lower() for w in alone], [w[:-1].lower() for w in before]
        plain = list({*alone_lower, *before_lower})
        if plain:
            ids = np.array(self.fast.encode_ordinary("\0".join(plain) + "\0"), "<u4")
            cuts, data = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist(), ids.tobytes()
            found = dict(zip(plain, map(data.__getitem__, map(slice, [0, *cuts], cuts))))
            self.known.update(zip(alone, map(found.__getitem__, alone_lower)))
            self.known.update((w, found[x] + self.known[w[-1]]) for w, x in zip(before, before_lower))

    def texts(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; words end at spaces and line feeds."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        self.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                 end_id: int = 0) -> DataFrame:
    """Tokenize every text, append ``end_id`` and cut what exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``; the checksum covers the piece's
    ids as little-endian 32-bit numbers.  A null or empty text is the end id alone.  Words
    between spaces or line feeds are tokenized apart, which gives the ids of the whole
    text for tokenizers that never join characters across white space.  The file holds a
    byte-level BPE vocabulary with word ends.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer_file), int(end_id).to_bytes(4, "little")
        for b in batches:
            for at in range(0, b.num_rows, 2000):
                part = b.slice(at, 2000)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), words.texts(part.column(1).to_pylist())):
                    ids += end
                    for i, start in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[start:start + 4 * capacity]
                        rows.append((doc_id, i, start // 4, len(piece) // 4, zlib.crc32(piece)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                        names=["doc_id", "piece", "start", "length", "ids_crc32"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    # written once: dealing rows by range reads its input twice
    return saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"), "token-pieces")


def exact_fill(gap: int, left: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, or None."""
    if gap <= 0:
        return [] if gap == 0 else None
    if left[gap]:
        return [gap]
    there = left[:gap + 1] > 0
    both = there & there[::-1]
    if gap % 2 == 0 and left[gap // 2] == 1:
        both[gap // 2] = False
    if both.any():
        a = int(np.flatnonzero(both)[-1])
        return [a, gap - a]
    pairs = np.convolve(there, there)[:gap + 1] > 0  # index of the sums of two lengths
    for a in np.flatnonzero(there & pairs[::-1])[::-1]:
        left[a] -= 1
        rest = exact_pair(gap - int(a), left)
        left[a] += 1
        if rest:
            return [int(a), *rest]
    return None


def exact_pair(gap: int, left: np.ndarray) -> list[int] | None:
    there = left[:gap + 1] > 0
    both = there & there[::-1]
    if gap % 2 == 0 and left[gap // 2] == 1:
        both[gap // 2] = False
    found = np.flatnonzero(both)
    return [int(found[-1]), gap - int(found[-1])] if len(found) else None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(how many sequences, the lengths in each)`` that use up ``counts`` exactly."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def use(lengths: list[int]) -> None:
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((left[kinds] // each).min())
        left[kinds] -= times * each
        plan.append((times, lengths))

    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = exact_fill(capacity - longest, left)
            left[longest] += 1
            if rest is None:
                break
            use([longest, *rest])
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, spare = [longest], left.copy()
            spare[longest] -= 1
            gap = capacity - longest
            while gap and (fits := np.flatnonzero(spare[:gap + 1])).size:
                lengths.append(int(fits[-1]))
                spare[fits[-1]] -= 1
                gap -= int(fits[-1])
            use(lengths)
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length, ...``).

    Pieces of one length are interchangeable: each gets a number within its length and
    the plan says which numbers go to which sequences.  The plan has a few thousand
    entries at most, whatever the number of pieces.
    """
    numbered = running_offsets(pieces.withColumn("_one", F.lit(1)), "length",
                               ["doc_id", "piece"], "_one").drop("_one")
    counts = {r[0]: r[1] for r in numbered.groupBy("length").count().collect()}
    # per length: where a run of numbers starts, its first sequence, pieces per sequence, offset
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    first = 0
    for times, lengths in plan_sequences(counts, capacity):
        at = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            runs.setdefault(length, []).append((used.get(length, 0), first, each, at))
            used[length] = used.get(length, 0) + times * each
            at += each * length
        first += times
    tables = {length: np.array(r, np.int64) for length, r in runs.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length = b.column(b.schema.get_field_index("length")).to_numpy()
            number = b.column(b.schema.get_field_index("offset")).to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for x in np.unique(length):
                rows = np.flatnonzero(length == x)
                run = tables[int(x)]
                start, seq, each, at = run[np.searchsorted(run[:, 0], number[rows], side="right") - 1].T
                sequence[rows] = seq + (number[rows] - start) // each
                offset[rows] = at + (number[rows] - start) % each * x
            keep = [i for i, n in enumerate(b.schema.names) if n != "offset"]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(i) for i in keep), pa.array(sequence), pa.array(offset)],
                names=[*(b.schema.names[i] for i in keep), "sequence_id", "offset"])

    schema = (numbered.drop("offset").withColumn("sequence_id", F.lit(0).cast("long"))
              .withColumn("offset", F.lit(0).cast("long")).schema)
    return numbered.mapInArrow(assign, schema)
