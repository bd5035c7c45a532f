"""Token ids of texts cut at spaces, against those of whole texts."""

import os

import numpy as np
import pytest

from tidemark.llm import tokens

#: Made-up texts around the cases where a cut at a space could change the ids.
TEXTS = [None, "", " ", "  ", "a b", "a  b", "   a", "a \n b", "a\n b", "a \nb", "a ", "it's we'll  'd", "1 2 33",
         "x <|endoftext|> y", "\n <|endoftext|>", "日本 語", "é ́a", "\x1c a \x1d b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "HELD", 40)  # the kept pieces are dropped now and then
    source = tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = np.random.default_rng(0)
    texts = TEXTS + ["".join(rng.choice(list(" \n\ta'sB1.é　"), rng.integers(15))) for _ in range(3000)]
    whole = Tokenizer.from_str(source)
    for text, ids in zip(texts, tokens.encoder(source, 7)(texts), strict=True):
        assert ids.tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 7], repr(text)
