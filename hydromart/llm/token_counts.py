"""Count tokens without keeping any: workers encode batches of text and return lengths only."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters encoded together; longer texts are split into parts of about this length.
BATCH = 1 << 20
#: Characters of known words that a worker keeps; beyond it the memory is emptied and refilled.
KNOWN = 1 << 24


class TokenCounter:
    """Token counts as the tokenizer file's own library gives them for whole texts.

    ``.json`` files are read by ``tokenizers``, ``.model`` files by ``sentencepiece``.
    Neither joins characters across a single space between two other characters, so texts
    are split there and each different word is encoded once.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        if tokenizer_file.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
            # each text gets a space in front, which stands for the one taken out here
            self.boundary = re.compile(r"(?<=\S) (?=\S)")
            self.lengths = lambda words: map(len, pieces.encode(words, num_threads=1))
        else:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_file(tokenizer_file)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.boundary = re.compile(r"(?<=\S)(?= \S)")
            self.lengths = lambda words: map(len, tokenizer.encode_batch_fast(words, add_special_tokens=False))

    def parts(self, text: str) -> Iterator[str]:
        """``text`` in parts of about ``BATCH`` characters that end where words may be split."""
        start = 0
        while len(text) - start > BATCH and (cut := self.boundary.search(text, start + BATCH)):
            yield text[start:cut.start()]
            start = cut.end()
        yield text[start:]

    def batches(self, texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
        """Parts with the number of their text, in batches of about ``BATCH`` characters."""
        batch, size = [], 0
        for i, text in enumerate(texts):
            for part in self.parts(text or ""):
                batch.append((i, part))
                size += len(part)
                if size >= BATCH:
                    yield batch
                    batch, size = [], 0
        yield batch

    def count(self, texts: list[str | None]) -> list[int]:
        counts = [0] * len(texts)
        for batch in self.batches(texts):
            split = [(i, self.boundary.split(part)) for i, part in batch]
            if self.held > KNOWN:
                self.known, self.held = {}, 0
            new = list(set().union(*(words for _, words in split)).difference(self.known))
            self.known.update(zip(new, self.lengths(new)))
            self.held += sum(map(len, new))
            for i, words in split:
                counts[i] += sum(map(self.known.__getitem__, words))
        return counts


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``, repeated rows included.

    Both count the whole text; null and empty texts have none.  Begin, end and padding
    tokens are not counted, and special strings inside a text count as the tokenizer's
    library treats them.  Rows are not shuffled.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_file)
        for b in batches:
            tokens = pa.array(counter.count(b.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), pc.binary_length(b.column(1)).cast(pa.int64()), tokens],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(measure, "doc_id long, n_bytes long, n_tokens long")
