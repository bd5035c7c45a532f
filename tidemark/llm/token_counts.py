"""Token counts of texts by a transducer compiled from a piece vocabulary.

Byte-pair merging seems to need the whole text, but whether two tokens can stand
side by side depends on these two alone. So the last token of every prefix of a
text follows from the last tokens of the few prefixes before it, and a finite
automaton can read the text once, character by character. Each transition says
by how many tokens the reading so far grows (or shrinks, when a character lets
tokens merge). States are made when a text first needs them.

Between two characters that no piece of the vocabulary holds side by side, a
token always ends, and the automaton is back in its first state. A chunk of a
long text is therefore a small map from states to states: the characters before
its first such place, which any state can run through, then a fixed count and a
fixed state. Maps of neighbouring chunks compose, in any grouping, so one long
text is read by many tasks.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import unused
from tidemark.llm.worker import kept
from tidemark.session import ship_functions

#: Texts of more characters are read in chunks of this size.
CHUNK = 1 << 15
#: Maps of so many neighbouring chunks are composed by one task.
SPAN = 256
#: States that a worker holds before it starts anew.
STATES = 250_000
#: What a space becomes, and what stands before every text.
SPACE = "▁"


class State(dict):
    """Transitions by character, each a pair of the next state and the tokens emitted.

    ``starts`` names the state: for every place where a token that is still
    growing may have begun, its characters so far, the token before it (none if
    it can't matter) and how many tokens the reading had there, from now.
    """

    __slots__ = ("starts", "automaton")

    def __init__(self, automaton: Transducer, starts: tuple):
        self.automaton, self.starts = automaton, starts

    def __missing__(self, character: str) -> tuple[State, int]:
        found = self[character] = self.automaton.step(self.starts, character)
        return found


class Transducer:
    """Counts the tokens that merging the pieces of ``ranks`` (lowest first) leaves of a text."""

    START = (("", None, 0),)

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.prefixes = {piece[:end] for piece in ranks for end in range(1, len(piece))}
        self.inner_pairs = {piece[at:at + 2] for piece in ranks for at in range(len(piece) - 1)}
        self.states: dict[tuple, State] = {}
        self.fitting: dict[tuple, bool] = {}

    def state(self, starts: tuple) -> State:
        if starts not in self.states:
            if len(self.states) >= STATES:
                for old in self.states.values():
                    old.clear()
                self.states.clear()
                self.fitting.clear()
            self.states[starts] = State(self, starts)
        return self.states[starts]

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text, by merging the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            pairs = [(self.ranks[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: str | None, token: str) -> bool:
        """Whether ``token`` can follow ``before``."""
        if (before, token) not in self.fitting:
            tokens = [token] if before is None else [before, token]
            self.fitting[before, token] = self.merge("".join(tokens)) == tokens
        return self.fitting[before, token]

    def step(self, starts: tuple, character: str) -> tuple[State, int]:
        grown = []
        for begun, before, count in starts:
            if not begun and before is not None and before[-1] + character not in self.inner_pairs:
                before = None
            grown.append((begun + character, before, count))
        last, count = next((token, count) for token, before, count in grown
                           if (token in self.ranks or len(token) == 1) and self.fits(before, token))
        # A character outside the vocabulary is spelled in bytes.
        emitted = count + (1 if last in self.ranks else len(last.encode("utf-8", "surrogatepass")))
        following = [(token, before, count - emitted) for token, before, count in grown if token in self.prefixes]
        return self.state((*following, ("", last, 0))), emitted

    def read(self, text: str, state: State) -> tuple[State, int]:
        total = 0
        for character in text:
            state, emitted = state[character]
            total += emitted
        return state, total

    def count(self, text: str | None) -> int:
        """The tokens of a whole text; null and empty texts have none."""
        return self.read(SPACE + text.replace(" ", SPACE), self.state(self.START))[1] if text else 0


class ChunkMap(NamedTuple):
    """What a stretch of text does to any state: run through ``head``, then add ``tokens`` and go on from ``exit``.

    ``exit`` is the name of a state, or null if all characters are in ``head``.
    """

    head: str
    tokens: int
    exit: str | None


#: The map that leads from anywhere to the first state.
ENTRY = ChunkMap("", 0, json.dumps(Transducer.START))
MAP_COLUMNS = "text_id string, part int, head string, tokens long, exit string"


def chunk_map(automaton: Transducer, chunk: str) -> ChunkMap:
    cut = next((at for at in range(1, len(chunk)) if chunk[at - 1:at + 1] not in automaton.inner_pairs), None)
    if cut is None:
        return ChunkMap(chunk, 0, None)
    state, tokens = automaton.read(chunk[cut:], automaton.state(Transducer.START))
    return ChunkMap(chunk[:cut], tokens, json.dumps(state.starts))


def compose(automaton: Transducer, maps: Iterable[ChunkMap]) -> ChunkMap:
    """The map of neighbouring stretches together."""
    heads, tokens, exit = [], 0, None
    for following in maps:
        if exit is None:
            heads.append(following.head)
        else:
            entered = automaton.state(tuple(map(tuple, json.loads(exit))))
            state, read = automaton.read(following.head, entered)
            tokens, exit = tokens + read, json.dumps(state.starts)
        tokens, exit = tokens + following.tokens, following.exit or exit
    return ChunkMap("".join(heads), tokens, exit)


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece merge model, with the order in which they are merged.

    Models that rewrite characters before merging aren't supported.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    trial = " \ufb01  A\u030a\u3000b\t"
    if model.normalize(trial) != SPACE + trial.replace(" ", SPACE):
        raise ValueError(f"{path} rewrites characters")
    return {model.id_to_piece(at): -model.get_score(at) for at in range(model.get_piece_size())
            if not (model.is_control(at) or model.is_unknown(at) or model.is_byte(at) or model.is_unused(at))}


def count_tokens(docs: DataFrame, pieces: dict[str, float], limit: int = 4096, chunk: int = CHUNK,
                 span: int = SPAN) -> DataFrame:
    """``docs`` with the columns ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null and empty texts have no tokens. Every row keeps its own count, repeated rows too; columns of ``docs`` with the
    names of the new ones are replaced. A text over ``chunk`` characters is read in chunks that all tasks share, and only
    once, however many rows hold it.
    """
    ship_functions()
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    version = hashlib.sha256(json.dumps(pieces).encode()).hexdigest()

    def automaton() -> Transducer:
        return kept("transducer", version, lambda: Transducer(shared.value))

    @F.pandas_udf("long")
    def count_whole(texts: pd.Series) -> pd.Series:
        return pd.Series([automaton().count(text) for text in texts], dtype="int64")

    def map_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [SPACE * (part == 0) + text.replace(" ", SPACE) for part, text in zip(batch["part"], batch["text"])]
            maps = pd.DataFrame([chunk_map(automaton(), text) for text in texts], columns=ChunkMap._fields)
            yield pd.concat([batch[["text_id", "part"]], maps], axis=1)

    def compose_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        whole = compose(automaton(), rows[list(ChunkMap._fields)].itertuples(index=False))
        return pd.DataFrame([(*rows[["text_id", "part"]].iloc[0], *whole)], columns=["text_id", "part", *ChunkMap._fields])

    def compose_text(rows: pd.DataFrame) -> pd.DataFrame:
        maps = rows.sort_values("part")[list(ChunkMap._fields)].itertuples(index=False)
        tokens = compose(automaton(), [ENTRY, *maps]).tokens
        return pd.DataFrame({"text_id": [rows["text_id"].iloc[0]], "tokens": [tokens]})

    docs = docs.select(*(name for name in docs.columns if name not in ("n_bytes", "n_tokens", "over_limit")),
                       F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    text_id = unused(docs, "text_id")
    long_docs = docs.where(is_long).withColumn(text_id, F.sha2("text", 256))
    chunks = long_docs.select(
        F.col(text_id).alias("text_id"),
        F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))).alias("part", "text"))
    maps = chunks.dropDuplicates(["text_id", "part"]).mapInPandas(map_chunks, MAP_COLUMNS)
    blocks = maps.groupBy("text_id", F.floor(F.col("part") / span)).applyInPandas(compose_block, MAP_COLUMNS)
    totals = blocks.groupBy("text_id").applyInPandas(compose_text, "text_id string, tokens long")
    counted = long_docs.join(totals.withColumnsRenamed({"text_id": text_id, "tokens": "n_tokens"}), text_id).drop(text_id)
    return (docs.where(~is_long).withColumn("n_tokens", count_whole("text")).unionByName(counted)
            .withColumn("over_limit", F.col("n_tokens") > limit))
