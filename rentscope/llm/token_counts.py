"""Counting tokens with a finite-state transducer compiled from BPE pieces.

The number of tokens of a growing word changes by a small amount with each
character. The transducer's states hold just what that change depends on, and
each transition carries the change, so a count is one walk over the text.

A state is the set of places where a piece may have begun that can still grow.
For each it keeps the trie node reached since, the last token before it, and
how many tokens the text has gained there. A piece that ends now is the last
token exactly if it and the token before it stay as they are when both are
merged together. Of all such pieces one always fits.

Words start anew at a space, so a text is cut into chunks, each summarised as
a map from the state before it to the state after it and the tokens gained.
Maps compose in any grouping. Neighbours are joined in pairs, as in the first
half of a prefix scan; the second half isn't needed for the count of a text.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rentscope.llm.batches import WordCache, map_slices

SPACE = "▁"  # how pieces write a space
CHUNK = 65_536  # characters summarised at a time
STATES = 150_000  # states kept before the transducer is compiled anew


class Walk(NamedTuple):
    """A walk from the border of a word: the state and the tokens gained after each character."""

    text: str
    states: array
    totals: array


class Stretch(NamedTuple):
    """What characters inside a word do to any state before them.

    Each walk is noted once. From another state, a walk soon meets a noted
    state and needn't go on. `state` and `gained` are those at the end of all
    walks, if the first one starts at the border of a word.
    """

    walks: tuple[Walk, ...] = ()
    state: int = 0
    gained: int = 0


class StateMap(NamedTuple):
    """What a chunk does to any state before it.

    `head` continues the word before the chunk. If a word starts in the chunk,
    `gained` counts the tokens from there on and `state` is the one at its end.
    """

    head: Stretch
    gained: int = 0
    state: int | None = None


class Transducer:
    """Token counts of words under the merges that the pieces' scores define."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        if source.normalize(" a  b\n") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b\n":
            raise ValueError("only models that keep the text and mark its start are supported")
        own = [i for i in range(source.get_piece_size()) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))]
        self.scores = {source.id_to_piece(i): source.get_score(i) for i in own}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("pieces that span words are not supported")
        self.prefixes = {piece[:end]: piece[:end] for piece in self.scores for end in range(1, len(piece))}
        self.fits = WordCache(self.keeps_border, 200_000)
        self.letters = re.compile(r"[^\W\d_]+|[\W\d_]+")
        self.separable = all(len(self.letters.findall(piece.lstrip(SPACE))) < 2 for piece in self.scores)
        self.parts = WordCache(self.count_part)
        self.words = WordCache(self.count_word)
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first, which is the border of a word."""
        self.ids = {(("", "", 0),): 0}
        self.states = [(("", "", 0),)]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            score, at = min(
                (-self.scores.get(a + b, float("-inf")), at) for at, (a, b) in enumerate(zip(parts, parts[1:]))
            )
            if score == float("inf"):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def keeps_border(self, pair: str) -> bool:
        """Whether two neighbouring tokens, given with a tab between, stay as they are."""
        before, token = pair.split("\0")
        return self.merge(before + token) == ([before, token] if before else [token])

    def last_token(self, state: int, character: str) -> tuple[str, int]:
        """The token that ends with the next character, and the tokens gained by it."""
        for text, before, gained in self.states[state]:
            text += character
            if text in self.scores and self.fits[f"{before}\0{text}"]:
                return text, 1 - gained
        # No piece has this character: it is spelled in bytes and merges with nothing.
        return "", len(character.encode("utf-8", "surrogatepass"))

    def compile(self, state: int, character: str) -> tuple[int, int]:
        """Build the transition for a character: the next state and the tokens gained."""
        last, change = self.last_token(state, character)
        grown = []
        if last:
            for text, before, gained in self.states[state]:
                if kept := self.prefixes.get(text + character):
                    grown.append((kept, before, gained + change))
        following = (*grown, ("", last, 0))
        if following not in self.ids:
            self.ids[following] = len(self.states)
            self.states.append(following)
            self.moves.append({})
        move = self.moves[state][character] = self.ids[following], change
        return move

    def count_part(self, part: str) -> int:
        """Tokens of a stretch from the border of a word; the state at its end is not needed."""
        state, total = self.walk(0, part[:-1])
        move = self.moves[state].get(part[-1])
        return total + (move[1] if move else self.last_token(state, part[-1])[1])

    def walk(self, state: int, text: str) -> tuple[int, int]:
        """The state after `text` and the tokens gained on the way."""
        total, moves = 0, self.moves
        for character in text:
            state, change = moves[state].get(character) or self.compile(state, character)
            total += change
        return state, total

    def stretch(self, text: str) -> Stretch:
        """The map of characters inside a word."""
        if not text:
            return Stretch()
        walk, state, total = Walk(text, array("i"), array("i")), 0, 0
        for character in text:
            state, change = self.moves[state].get(character) or self.compile(state, character)
            total += change
            walk.states.append(state)
            walk.totals.append(total)
        return Stretch((walk,), state, total)

    def follow(self, state: int, stretch: Stretch) -> tuple[int, int]:
        """The state after a stretch that begins in `state`, and the tokens gained."""
        total = 0
        for walk in stretch.walks:
            for character, noted, tokens in zip(walk.text, walk.states, walk.totals):
                state, change = self.moves[state].get(character) or self.compile(state, character)
                total += change
                if state == noted:
                    if walk is stretch.walks[0]:
                        return stretch.state, total + stretch.gained - tokens
                    state, total = walk.states[-1], total + walk.totals[-1] - tokens
                    break
        return state, total

    def summarise(self, chunk: str, after_space: bool) -> StateMap:
        """The state map of a chunk; all its words but the last are looked up.

        A word starts at a space that no other space precedes.
        """
        spaces = len(chunk) - len(chunk.lstrip(" ")) if after_space else 0
        rest = chunk[spaces:]
        head, *words = re.split(r"(?<! ) ", rest) if "  " in rest else rest.split(" ")
        head = self.stretch(SPACE * spaces + head.replace(" ", SPACE))
        if not words:
            return StateMap(head)
        *closed, last = words
        state, gained = self.walk(0, SPACE + last.replace(" ", SPACE))
        return StateMap(head, gained + sum(map(self.words.__getitem__, closed)), state)

    def count_word(self, word: str) -> int:
        """Tokens of a word after its space.

        Where no piece joins letters with other characters, the stretches of
        either kind are counted one by one.
        """
        word = word.replace(" ", SPACE)
        if not (self.separable and word):
            return self.parts[SPACE + word]
        first, *others = self.letters.findall(word)
        return self.parts[SPACE + first] + sum(map(self.parts.__getitem__, others))

    def join(self, first: StateMap, second: StateMap) -> StateMap:
        """The map of two neighbouring chunks."""
        if first.state is None:
            walks = first.head.walks + second.head.walks
            state, gained = self.follow(first.head.state, second.head)
            return StateMap(Stretch(walks, state, first.head.gained + gained), second.gained, second.state)
        state, gained = self.follow(first.state, second.head)
        if second.state is not None:
            state = second.state
        return StateMap(first.head, first.gained + gained + second.gained, state)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self.states) > STATES:
            self.restart()
        if not text:
            return 0
        text = " " + text.replace(SPACE, " ")
        maps = [self.summarise(text[at : at + CHUNK], text[at - 1 : at] == " ") for at in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            pairs = [self.join(*maps[at : at + 2]) for at in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs) :]
        return maps[0].gained


@lru_cache(maxsize=1)
def transducer(model: bytes) -> Transducer:
    """The transducer, kept between the tasks of one Python worker."""
    return Transducer(model)


def count_tokens(texts: DataFrame, key: str, text: str, model: str) -> DataFrame:
    """Tokens of every text under the BPE piece model at path `model`: `key`, `n_bytes`, `n_tokens`.

    `n_bytes` is the text's length in UTF-8. Special tokens spelled out in a
    text count as ordinary text. A null or empty text has no tokens; repeated
    and null keys are kept row by row; other columns are left out.
    """
    with open(model, "rb") as file:
        content = texts.sparkSession.sparkContext.broadcast(file.read())
    name, kind = key, texts.schema[key].dataType.simpleString()

    def start():
        counter = transducer(content.value)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = [value or "" for value in batch.column(1).to_pylist()]
            sizes = pa.array([len(value.encode()) for value in values], pa.int64())
            counts = pa.array([counter.count(value) for value in values], pa.int64())
            return pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], [name, "n_bytes", "n_tokens"])

        return step

    return map_slices(texts.select(key, text), start, f"`{key}` {kind}, n_bytes long, n_tokens long")
