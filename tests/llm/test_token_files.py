"""Token files against encoding each whole text, and read back as written."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from newswire.llm import token_files
from newswire.llm.token_files import MARK, WordEncoder, map_file, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_ids_of_whole_texts(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["It's", "the", "isn't'll", "Über", "naïve", "é", "́x", "ΟΔΟΣ", "x\xa0y", " ", "和平", "🙂!!", "12345", "<|endoftext|>", "a<|startoftext|>b",
              "***", "\x1c", "\x85", "​", "'s", "don", "'t", "﻿", "İ", "ǅ", "\x00"]
    texts = ["".join(p + rng.choice([" ", "\n", "\t", "  ", "\r\n"]) for p in rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", " ", "long " * 30_000]
    rows = list(zip(rng.sample(range(-50, 10_000), len(texts)), texts)) + [(None, "no id")]
    docs = spark.createDataFrame([(t, i, 3) for i, t in rows], "text string, doc_id long, start int")
    folder = f"{tmp_path}/tokens"
    index = write_token_files(docs, folder, PATH, end_id=1)
    tokenizer = Tokenizer.from_file(PATH)
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = [tuple(r) for r in read_token_files(spark, folder).orderBy("start").collect()]
    assert got == want
    shards = index.orderBy("shard").collect()
    assert len(shards) > 1 and sum(map_file(f"{folder}/shards", f"{s.name}.tokens", "<u2").size for s in shards) == start


def test_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_files(docs, f"{tmp_path}/none", PATH, end_id=1).count() == 0
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_new_words_are_encoded_together():
    encoder, own, sizes = WordEncoder(PATH, 1), Tokenizer.from_file(PATH), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return own.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    plain = " ".join(f"word{i}" for i in range(1000))
    # Words that hold the mark themselves are encoded as any other.
    for text in (plain, f"a{MARK}b c {MARK} {MARK}{MARK} d", f"<|endoftext|> {MARK}x <|endoftext|>y"):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == own.encode(text, add_special_tokens=False).ids + [1]
    assert sizes[0] <= 20


def test_words_in_use_are_remembered_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 40)
    encoder, own, seen = WordEncoder(PATH, 1), Tokenizer.from_file(PATH), []

    class Recording:
        def encode_batch_fast(self, texts, **options):
            seen.extend(word for text in texts for word in text.split() if word != MARK)
            return own.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recording()
    for k in range(30):
        text = " ".join(["These", "words", "return.", *(f"new{k}x{i}" for i in range(5))])
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == own.encode(text, add_special_tokens=False).ids + [1]
    assert len(seen) == len(set(seen)) == 3 + 30 * 5
    assert len(encoder.known) + len(encoder.older) <= 40
