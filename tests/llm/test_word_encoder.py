"""Looked-up ids against those of the whole tokenizer."""

import gc
import os
import weakref

from petalcast.llm.token_store import WordEncoder

TEXTS = ["It's, said the gardener: don't!", "a\x1cb\x85c\xa0d", "  two  spaces \n\n\tand\r\nbreaks", "''s ?!. 're;", "naïve é ́x ﬁ", "١٢ ½ 中文 👍🏽ab",
         "İstanbul ΣΑΣ", "<|endoftext|> end", "", "x\x00y"]


def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return WordEncoder(f.read())


def test_ids_are_those_of_the_tokenizer():
    found = encoder()
    ids, sizes = found.encode(TEXTS, 1)
    plain = [[*found.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in TEXTS]
    assert ids.tolist() == sum(plain, []) and sizes.tolist() == [len(p) for p in plain]


def test_texts_of_known_pieces_are_not_split_again():
    found, calls = encoder(), []
    split = found.split
    found.split = lambda text: calls.append(text) or split(text)
    found.clear()
    found.encode(["It's, said the gardener: don't!"] * 100, 1)
    assert len(calls) == len(set(calls))


def test_encoder_is_freed_with_its_last_use():
    gc.disable()
    try:
        found = encoder()
        found.encode(TEXTS, 1)
        left = weakref.ref(found)
        del found
        assert left() is None
    finally:
        gc.enable()
