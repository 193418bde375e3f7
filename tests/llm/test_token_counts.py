"""Token counts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os

import pytest

from hydromart.llm import token_counts

DOC = "doc_id long, text string, n_tokens string"
#: Made-up texts with special strings, runs of blanks, joined accents and rare spaces.
TEXTS = ["", " ", "a", " two  words ", "It's 12345 o'clock\n\n now", "end <|endoftext|> of<|startoftext|>text", "e ́ é x",
         "no break wide   mixed", "\tTab\r\nline \x1c x", "汉字 かな 한글 🙂 🙂🙂", "don 't you 're", "x" * 3000, "<s> </s> [INST]",
         " ".join(f"word{i % 50}," for i in range(3000)), "a " * 700 + " " * 900 + "b"]


def plain_counts(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        return [len(x) for x in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    from tokenizers import Tokenizer

    return [len(x.ids) for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("batch", [7, 1000, token_counts.BATCH])
def test_counts_of_split_texts(monkeypatch, odd_root, spark, name, batch):
    monkeypatch.setattr(token_counts, "BATCH", batch)
    monkeypatch.setattr(token_counts, "KNOWN", 20_000)
    texts = TEXTS + [r.text or "" for r in spark.read.parquet(f"{odd_root}/documents.parquet").limit(60).collect()]
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert counter.count(texts) == plain_counts(name, texts)


def test_every_row_is_counted(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(1, "Größe: one"), (1, "Größe: one"), (None, "x"), (2, None), (3, "")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], DOC)
    got = token_counts.count_tokens(docs, path).collect()
    expected = zip(rows, plain_counts("word_bpe_49k.json", [t or "" for _, t in rows]))
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={i}, n_bytes={len((t or '').encode())}, n_tokens={n})" for (i, t), n in expected)
    assert token_counts.count_tokens(docs.where("false"), path).count() == 0
