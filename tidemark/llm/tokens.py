"""Token ids of texts, by a public tokenizer whose file the caller names.

Most of a tokenizer's time goes into words it has met before. Tokenizers that
split at spaces never join what a space parts, so a text is cut before each
space and every distinct piece is encoded once.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from tidemark.llm.worker import kept

#: Characters of distinct pieces whose ids a worker keeps; beyond that it starts anew.
HELD = 1 << 22
#: A space with white space on both sides may be part of a longer token, so such a text is encoded whole.
WIDE = re.compile(r" (?!\S)(?<!\S )")


def read_tokenizer(path: str) -> str:
    """The tokenizer file as text, to be sent to the workers, which need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def vocabulary_size(tokenizer: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer).get_vocab_size()


def kept_encoder(tokenizer: str, end: int) -> Callable[[Sequence[str | None]], Iterator[np.ndarray]]:
    """An ``encoder`` that the worker process keeps for its next tasks, with the pieces it has met."""
    return kept("encoder", f"{end} {hashlib.sha256(tokenizer.encode()).hexdigest()}", lambda: encoder(tokenizer, end))


def encoder(tokenizer: str, end: int) -> Callable[[Sequence[str | None]], Iterator[np.ndarray]]:
    """A function that gives each text's ids, with ``end`` after the last; null counts as empty."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    splits = model.pre_tokenizer is not None and len(model.pre_tokenizer.pre_tokenize_str("a b")) == 2
    added = [token.content for token in model.get_added_tokens_decoder().values()]
    last = array("I", [end]).tobytes()
    known: dict[str, bytes] = {}
    held = 0

    def encode_all(texts: list[str]) -> Iterator[bytes]:
        for found in model.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", found.ids).tobytes()

    def encode_pieces(text: str) -> bytes:
        nonlocal held
        first, *pieces = text.split(" ")
        if new := [piece for piece in set(pieces) if piece not in known]:
            size = sum(map(len, new))
            if held + size > HELD:
                known.clear()
                new, held = list(set(pieces)), 0
                size = sum(map(len, new))
            known.update(zip(new, encode_all([f" {piece}" for piece in new])))
            held += size
        return b"".join((*encode_all([first]), *map(known.__getitem__, pieces)))

    def encode(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        for text in texts:
            text = text or ""
            whole = not splits or WIDE.search(text) or any(token in text for token in added)
            ids = next(encode_all([text])) if whole else encode_pieces(text)
            yield np.frombuffer(ids + last, np.uint32)

    return encode
