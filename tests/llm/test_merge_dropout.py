"""Merge dropout: lossless, repeatable, and without dropout the model's own ids."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from newswire.llm import merge_dropout
from newswire.llm.merge_dropout import DropoutEncoder, PairTable, decode_tokens, encode_with_dropout

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PLAIN, DROPPED = DropoutEncoder(MODEL, 0.0, 0), DropoutEncoder(MODEL, 0.3, 1)
OWN = SentencePieceProcessor(model_file=MODEL)
TEXTS = st.text(st.one_of(st.sampled_from(" \t\nabethTHE.*-é和🙂"), st.characters(exclude_categories=["Cs"])), max_size=60)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_every_text_comes_back(text):
    assert PLAIN.decode(PLAIN.encode(text)) == text
    assert DROPPED.decode(DROPPED.encode(text, 3)) == text
    if "▁" not in text and "\0" not in text:
        assert PLAIN.encode(text) == OWN.encode(text)


def test_long_and_short_words_follow_the_same_rules(monkeypatch):
    text = "Internationalisation of misunderstandings, heißen Überraschungen 和平 " * 5 + "ab" * 20
    together = DropoutEncoder(MODEL, 0.3, 1).encode(text)
    monkeypatch.setattr(merge_dropout, "SHORT", 1)
    assert DropoutEncoder(MODEL, 0.3, 1).encode(text) == together


def test_every_occurrence_of_a_word_draws_its_own_merges():
    forms = {tuple(DROPPED.encode("misunderstanding", document)) for document in range(300)}
    assert len(forms) > 10
    encoder = DropoutEncoder(MODEL, 0.1, 0)
    usual = sum(encoder.encode("understanding", d) == OWN.encode("understanding") for d in range(2000))
    merges = len(" understanding") - len(OWN.encode("understanding"))
    # A skipped merge can still be made up for by others.
    assert 0.9**merges - 0.05 < usual / 2000 < 0.95


def test_a_table_is_encoded_alike_each_time_and_in_several_ways(spark):
    rows = [(1, "international understanding " * 50), (2, None), (3, ""), (None, " a▁b "), (4, "x" * 20_000), (1, "again")]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, tokens int")
    encoded = encode_with_dropout(docs, MODEL, dropout=0.3)
    got = encoded.collect()
    assert got == encoded.collect()
    assert len({tuple(got[0].tokens[k : k + 4]) for k in range(0, 80)}) > len({tuple(OWN.encode(rows[0][1])[k : k + 4]) for k in range(0, 80)})
    assert [(r.id, r.text) for r in decode_tokens(encoded, MODEL).collect()] == [(i, t or "") for i, t in rows]
    assert encode_with_dropout(docs.limit(0), MODEL).count() == 0


def test_pairs_that_share_a_hash_keep_their_values(monkeypatch):
    monkeypatch.setattr(merge_dropout, "SLOT_BITS", 4)
    values = {(a, (7 * a) % 50): a for a in range(0, 50, 2)}
    a, b = (x.ravel().astype(np.int32) for x in np.mgrid[:50, :50])
    table = PairTable(values, 50, 99)
    assert table.shared.any()
    assert table(a, b).tolist() == [values.get(pair, 99) for pair in zip(a.tolist(), b.tolist())]
