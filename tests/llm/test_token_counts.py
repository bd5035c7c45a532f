"""Token counts equal the tokenizer library's, for whole texts and for texts read in chunks."""

import os
import random

import pytest

from tidemark.llm import token_counts


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(model_path):
    return token_counts.read_pieces(model_path)


@pytest.fixture(scope="module")
def library_count(model_path):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(model.encode(text or ""))


def made_up_texts(pieces, count):
    """Random texts that make tokens meet in unusual ways; made up for the test."""
    draw, vocabulary = random.Random(5), sorted(pieces)
    alphabets = [list("ab  \n=-1▁"), ["th", "e", "in", "g", "s", " ", "er"], [piece.replace("▁", " ") for piece in vocabulary],
                 ["aaaa", "=", "  "], [chr(code) for code in (7, 233, 0x3000, 0x4E2D, 0x1F600, 0x0E01, 0xFB01)]]
    return ["".join(draw.choice(alphabets[at % len(alphabets)]) for _ in range(draw.randrange(50))) for at in range(count)]


def test_counts_equal_the_library(pieces, library_count):
    automaton = token_counts.Transducer(pieces)
    for text in ["", " ", "</s> <unk> <0x0A>", "a" * 3000, *made_up_texts(pieces, 4000)]:
        assert automaton.count(text) == library_count(text), text


def test_few_states_are_enough(pieces, library_count, monkeypatch):
    monkeypatch.setattr(token_counts, "STATES", 3)
    automaton = token_counts.Transducer(pieces)
    for text in made_up_texts(pieces, 100):
        assert automaton.count(text) == library_count(text)


def test_every_row_is_counted_in_any_chunks(spark, pieces, library_count):
    # Long texts with and without places where a token must end, one of them repeated.
    long_texts = ["the river rose  again\n" * 40, "a" * 700, "=" * 333 + "é中" * 90]
    texts = [None, "", " ", "one two", *made_up_texts(pieces, 30), *long_texts, long_texts[0]]
    docs = spark.createDataFrame([(at, text, -1, "x") for at, text in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, text_id string")
    found = token_counts.count_tokens(docs, pieces, limit=200, chunk=50, span=3).collect()
    assert sorted(row.doc_id for row in found) == list(range(len(texts)))
    for row in found:
        tokens = library_count(texts[row.doc_id])
        assert (row.n_tokens, row.over_limit, row.text_id) == (tokens, tokens > 200, "x")
        assert row.n_bytes == len((texts[row.doc_id] or "").encode())


def test_empty_table(spark, pieces):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, pieces).collect() == []
