"""Token counts of whole texts from a byte-level BPE vocabulary compiled to finite-state form.

Two deterministic automata give the number of tokens without producing any:

* A splitter reads characters and marks where words start.  Its transitions are
  functions on seven states, and the few functions that arise from composing them
  are tabulated.  The state before every character then comes from a parallel
  prefix scan over table lookups, however long the text is.
* A transducer reads a word's bytes.  Every transition is annotated with the
  change of the token count.  States are compiled when a text first needs them.

The transducer rests on a property of byte-pair encodings: two neighbouring tokens
are final exactly if no merge crosses the place between them, so the last token of
a prefix depends on nothing but the tokens that can end there.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, lru_cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.texts import BYTE_LETTERS, annotated, free_name, run_hashes

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SEGMENT_BYTES = 1 << 20
CACHED_WORDS = 1 << 20
COMPILED_STATES = 1 << 19

# Kinds of characters; a break stands between texts.
LETTER, NUMBER, OTHER, WHITE, SPACE, BREAK = range(6)
# Splitter states beyond the first four kinds: a new word must start, or one or two characters of a contraction are left.
NEW, ONE_LEFT, TWO_LEFT = range(4, 7)
STATES = 7
CONTRACTIONS = re.compile(rb"'(?:[stmd]|(re|ve|ll))")
_BREAK_BYTE = b"\xff"
# A space behind a printable character starts a word in every state, so long texts may be cut there.
_SAFE_CUT = re.compile(rb"[!-~](?= )")


def _split_step(state: int, kind: int, follows: int, contraction: int) -> tuple[int, bool]:
    """The splitter's next state, and whether a word starts at this character."""
    if kind == BREAK:
        return NEW, True
    if state in (ONE_LEFT, TWO_LEFT):
        return (NEW if state == ONE_LEFT else ONE_LEFT), False
    if state < NEW and state == min(kind, WHITE):
        # The last of several white characters belongs to what follows.
        if state != WHITE or follows == WHITE:
            return state, False
    if contraction:
        return (ONE_LEFT if contraction == 1 else TWO_LEFT), True
    if kind < WHITE:
        return kind, True
    if follows == WHITE:
        return WHITE, True
    return (follows if kind == SPACE else NEW), True


class Splitter:
    """Word starts of byte strings, found by a prefix scan over composed transitions."""

    def __init__(self, tokenizer):
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(0x110001, 255, np.uint8)
        self._kinds[0x110000], self._kinds[32] = BREAK, SPACE
        # A symbol is a kind with the kind that follows, or the apostrophe of a contraction.
        symbols = [(kind, follows, 0) for kind, follows in product(range(6), range(4))] + [(OTHER, LETTER, 1), (OTHER, LETTER, 2)]
        steps = [[_split_step(state, *symbol) for state in range(STATES)] for symbol in symbols]
        self._starts = np.array([[start for _, start in step] for step in steps])
        maps = [tuple(range(STATES)), *dict.fromkeys(tuple(state for state, _ in step) for step in steps)]
        number = {found: at for at, found in enumerate(dict.fromkeys(maps))}
        maps = list(number)
        for one in maps:  # grows until every composition is known
            for other in list(maps):
                for made in (tuple(other[state] for state in one), tuple(one[state] for state in other)):
                    if made not in number:
                        number[made] = len(maps)
                        maps.append(made)
        self._symbol_map = np.array([number[tuple(state for state, _ in step)] for step in steps], np.int32)
        self._size = len(maps)
        self._then = np.array([number[tuple(other[state] for state in one)] for one in maps for other in maps], np.int32)
        self._state = np.array([found[NEW] for found in maps])

    def _kind(self, points: np.ndarray) -> np.ndarray:
        """Kinds of code points, as the tokenizer's own pattern tells them."""
        kinds = self._kinds[points]
        if (kinds == 255).any():
            for point in np.unique(points[kinds == 255]).tolist():
                # A character that continues a run of one kind is of that kind.
                letter = "\ufffd" if 0xD800 <= point < 0xE000 else chr(point)
                runs = (kind for kind, run in enumerate("a1!") if len(self._pieces(run + letter)) == 1)
                self._kinds[point] = next(runs, WHITE)
            kinds = self._kinds[points]
        return kinds

    def _before(self, maps: np.ndarray) -> np.ndarray:
        """For every place, the composition of all maps before it."""
        levels = [maps]
        while len(levels[-1]) > 1:
            level = levels[-1]
            if len(level) % 2:
                level = levels[-1] = np.append(level, 0)
            levels.append(self._then[level[::2] * self._size + level[1::2]])
        before = np.zeros(1, np.int32)
        for level in levels[-2::-1]:
            found = np.empty(len(level), np.int32)
            found[::2] = before[: len(level) // 2]
            found[1::2] = self._then[found[::2] * self._size + level[::2]]
            before = found
        return before[: len(maps)]

    def starts(self, text: bytes) -> np.ndarray:
        """Offsets of word starts; texts joined by a break byte don't affect each other, and breaks count as starts."""
        codes = np.frombuffer(text, np.uint8)
        at = np.flatnonzero((codes & 0xC0) != 0x80)
        kinds = self._kind(_code_points(codes, at))
        follows = np.append(np.minimum(kinds[1:], WHITE), WHITE)
        symbols = kinds.astype(np.int64) * 4 + follows
        found = [(match.start(), 25 if match[1] else 24) for match in CONTRACTIONS.finditer(text)]
        if found:
            places, marks = np.array(found).T
            symbols[np.searchsorted(at, places)] = marks
        states = self._state[self._before(self._symbol_map[symbols])]
        return at[self._starts[symbols, states]]


def _code_points(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the characters that start at ``at``; a break byte gives 0x110000."""
    points = codes[at].astype(np.int32)
    long = np.flatnonzero(points >= 0xC0)
    if len(long):
        first, places = points[long], at[long]
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        value = first & np.array([0, 0, 0x1F, 0x0F, 0x07])[size]
        for step in (1, 2, 3):
            more = codes[np.minimum(places + step, len(codes) - 1)] & 0x3F
            value = np.where(step < size, value << 6 | more, value)
        points[long] = np.where(first == 0xFF, 0x110000, np.minimum(value, 0x10FFFF))
    return points


class CountTransducer:
    """Reads a word's bytes; each transition changes the token count by a fixed number.

    A state holds every place where the last token may have begun: the bytes read
    since, the token before that place, and the count there less the present count.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        byte_of = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self._pieces: dict[bytes, bytes | None] = {}
        for token in vocabulary:
            whole = bytes(byte_of[ord(letter)] for letter in token)
            for end in range(1, len(whole)):
                self._pieces.setdefault(whole[:end], None)
            self._pieces[whole] = whole
        self._ranks, self._parts = {}, {}
        for rank, pair in enumerate(merges):
            one, other = (bytes(byte_of[ord(letter)] for letter in part) for part in pair)
            if one + other in self._parts:
                raise ValueError(f"two merges make {one + other!r}; their order can't be compiled")
            self._ranks[one, other] = rank
            self._parts[one + other] = (one, other, rank)
        self._final = cache(self._final)
        self._edge = cache(self._edge)
        self._clear()

    def _clear(self) -> None:
        self._states = [((b"", None, 0),)]
        self._numbers = {self._states[0]: 0}
        self._moves: list[dict[int, tuple[int, int]]] = [{}]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of a token while it is merged, each with the rank that merges it away."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self._parts:
                return found
            until, token = self._parts[token][2], self._parts[token][side]

    def _final(self, one: bytes, other: bytes) -> bool:
        """Whether two neighbouring tokens stay: no merge across their border comes first."""
        for left, left_until in self._edge(one, 1):
            for right, right_until in self._edge(other, 0):
                rank = self._ranks.get((left, right))
                # Equal ranks are one merge at two places, of which the left one is made.
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition from a state on a byte."""
        opened, last, change = [], None, None
        for read, before, behind in self._states[state]:
            read += bytes((byte,))
            if read in self._pieces:
                opened.append((read, before, behind))
                if change is None and self._pieces[read] and (before is None or self._final(before, read)):
                    last, change = read, behind + 1
        target = (*((read, before, behind - change) for read, before, behind in opened), (b"", last, 0))
        if target not in self._numbers:
            self._numbers[target] = len(self._states)
            self._states.append(target)
            self._moves.append({})
        self._moves[state][byte] = move = (self._numbers[target], change)
        return move

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        if len(self._states) > COMPILED_STATES:
            self._clear()
        state = total = 0
        moves = self._moves
        for byte in word:
            state, change = moves[state].get(byte) or self._compile(state, byte)
            total += change
        return total


class TokenCounter:
    """Token counts of batches of texts for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        layout = json.loads(vocabulary)
        model, split = layout["model"], layout["pre_tokenizer"]
        added = layout["added_tokens"]
        plain = not any(token[flag] for token in added for flag in ("lstrip", "rstrip", "single_word", "normalized"))
        if model["type"] != "BPE" or layout["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not plain:
            raise ValueError("only byte-level BPE vocabularies without normalizer and added spaces can be compiled")
        merges = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
        self._splitter = Splitter(Tokenizer.from_str(vocabulary))
        self._transducer = CountTransducer(model["vocab"], merges)
        special = sorted((re.escape(token["content"].encode()) for token in added), key=len, reverse=True)
        self._special = re.compile(b"|".join(special)) if special else None
        # Counts of words seen lately, in the slot that a word's hash gives.
        self._known = np.zeros(CACHED_WORDS, np.uint64)
        self._counts = np.zeros(CACHED_WORDS, np.int64)

    def _word_counts(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = run_hashes(np.frombuffer(text, np.uint8), starts, ends)
        slots = (hashes % np.uint64(CACHED_WORDS)).astype(np.int64)
        counts = self._counts[slots]
        missing = np.flatnonzero(self._known[slots] != hashes)
        if len(missing):
            _, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            words = missing[first]
            made = np.array([self._transducer.count(text[starts[at] : ends[at]]) for at in words.tolist()], np.int64)
            counts[missing] = made[back]
            # Two new words may share a slot; both arrays must then keep the same one.
            taken, last = np.unique(slots[words], return_index=True)
            self._known[taken], self._counts[taken] = hashes[words[last]], made[last]
        return counts

    def _segments(self, text: bytes):
        """Parts of a text that can be counted by themselves, each of about ``SEGMENT_BYTES`` at most."""
        at = 0
        while len(text) - at > SEGMENT_BYTES and (cut := _SAFE_CUT.search(text, at + SEGMENT_BYTES)):
            yield text[at : cut.end()]
            at = cut.end()
        yield text[at:] if at else text

    def __call__(self, texts: list[bytes | None]) -> list[int]:
        """Tokens of every text; null is an empty text."""
        totals = np.zeros(len(texts), np.int64)
        parts, owners, held = [], [], 0

        def settle() -> None:
            joined = _BREAK_BYTE.join([*parts, b""])
            starts = self._splitter.starts(joined)
            breaks = np.frombuffer(joined, np.uint8)[starts] == 0xFF
            words = np.flatnonzero(~breaks)
            counts = self._word_counts(joined, starts[words], starts[words + 1])
            owner = np.array(owners)[np.cumsum(breaks)[words]]
            np.add.at(totals, owner, counts)

        for number, text in enumerate(texts):
            text = text or b""
            if self._special:
                text, found = self._special.subn(_BREAK_BYTE, text)
                totals[number] += found
            for part in text.split(_BREAK_BYTE):
                for segment in self._segments(part):
                    parts.append(segment)
                    owners.append(number)
                    held += len(segment) + 1
                    if held >= SEGMENT_BYTES:
                        settle()
                        parts, owners, held = [], [], 0
        if parts:
            settle()
        return totals.tolist()


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """The compiled vocabulary of this process, shared by its tasks."""
    return TokenCounter(vocabulary)


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file as text, from ``folder`` or the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_counts(documents: DataFrame, text: str, vocabulary: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` plus ``tokens``: ``n_bytes`` and ``n_tokens`` of every whole text.

    Counts equal the tokenizer's own, without special tokens around the text;
    special strings inside a text are one token each.  Null and empty texts have 0
    of both.  Rows never leave their task, and memory is bounded by the longest
    text.  If a kept column is called ``tokens``, the new one gets an underscore.
    """

    def counter():
        count = _counter(vocabulary)
        return lambda texts: {"n_bytes": [len(text or b"") for text in texts], "n_tokens": count(texts)}

    return annotated(documents, text, keep, free_name(documents.select(*keep), "tokens"), "n_bytes long, n_tokens long", counter)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, marking those that exceed a context of 1024 tokens."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counted = token_counts(documents, "text", read_vocabulary(), ["doc_id"]).select("doc_id", "tokens.*")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
