"""Best-fit packing of documents into training sequences, planned over lengths.

Best-fit looks for the fullest sequence that still has room.  Documents of equal
length are interchangeable, so the search runs over the histogram of lengths,
which has at most as many entries as a sequence has tokens.  Documents then take
the planned slots by their rank among documents of the same length.

Documents in the order of a mixture are packed in windows of neighbouring turns,
so that the sequences keep that order and its weights.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.mixing import TURN
from landfall.llm.staging import sized, staged
from landfall.llm.texts import BYTE_LETTERS, annotated

SEQUENCE_TOKENS = 2048
END_ID = 0
CACHED_WORDS = 700_000
# ASCII punctuation but for the apostrophe, which starts tokens such as 's, and |, part of special tokens.
_PUNCTUATION = b"!\"#$%&()*+,-./:;<=?@[\\]^_`{}~"
RANKED_TOGETHER = 512
# Turns of a mixture that are packed together: enough documents to fill nearly all sequences.
WINDOW_TURNS = 256
VOCABULARY = "word_bpe_49k.json"


class Slots(NamedTuple):
    """Places for the pieces of one length, from rank ``rank`` on.

    Each sequence from ``sequence`` on takes ``each`` pieces in a row, the first
    at ``offset``.
    """

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_slots(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> tuple[list[Slots], int]:
    """Best-fit decreasing over a length histogram: slots and the number of sequences.

    Sequences with the same free room form groups; every length is placed into
    the groups with the least sufficient room first, then into new sequences.
    """
    slots: list[Slots] = []
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
    used = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def fill(room: int, first: int, many: int) -> None:
            """Place pieces into ``many`` alike sequences, as many as fit or are left."""
            nonlocal rank, left
            each = min(room // length, left)
            whole = min(many, left // each)
            slots.append(Slots(length, rank, first, each, size - room))
            rooms[room - each * length].append((first, whole))
            rank, left = rank + each * whole, left - each * whole
            if whole < many:
                rooms[room].append((first + whole, many - whole))

        for room in sorted(room for room in rooms if room >= length):
            while left and rooms[room]:
                fill(room, *rooms[room].pop())
            if not rooms[room]:
                del rooms[room]
            if not left:
                break
        while left:
            each = min(size // length, left)
            many = left // each
            used += many
            fill(size, used - many, many)
    return slots, used


class _Words(dict):
    """Token ids of single words, as little-endian bytes.

    Letters and the ASCII punctuation behind them are always separate tokens, so
    they are kept apart, which makes most words known.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        letters = word.rstrip(_PUNCTUATION)
        text = letters.decode("utf-8", "replace")
        low = text.lower()
        if not low.isalpha() or "\u03a3" in text or not is_normalized("NFC", text):
            ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            value = np.array(ids, "<u4").tobytes()
        elif letters != word:
            value = self[letters] + self[word[len(letters) :]]
        else:
            # A word of letters is one unit for the merges; normalising and splitting it would cost more than they do.
            units = low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_LETTERS)
            tokens = self.tokenizer.model.tokenize(units)
            value = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        if len(word) <= 64:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def _words(vocabulary: str) -> _Words:
    """The cache of this process, shared by its tasks."""
    return _Words(vocabulary)


def _cutter(vocabulary: str, size: int):
    words = _words(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()

    def cut(texts: list[bytes | None]) -> dict[str, object]:
        pieces = []
        for text in texts:
            text = text or b""
            # The vocabulary is lower-case and drops white space, so words are
            # encoded alone; only special tokens depend on their case.
            parts = (text if b"<|" in text else text.lower()).split()
            ids = b"".join([*map(words.__getitem__, parts), end])
            step = 4 * size
            pieces.append([
                {"piece": at // step, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                for at in range(0, len(ids), step)
                for part in [ids[at : at + step]]
            ])
        return {"pieces": pieces}

    return cut


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file as text, from ``folder`` or the folder in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def token_pieces(documents: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Pieces of at most ``size`` tokens of every document, its end token included, with the columns ``keep``.

    Null and empty texts are a single end token.  The vocabulary must lower-case
    and drop white space.
    """
    fields = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    cut = annotated(documents, "text", list(keep), "cut", fields, lambda: _cutter(vocabulary, size))
    return cut.select(*keep, F.inline("cut.pieces"))


def _places(slots: list[Slots]):
    """A function from lengths and ranks to sequences and offsets."""
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    # Ranks stay below 2^40, lengths below 2^22.
    keys = (table[:, 0] << 40) | table[:, 1]

    def find(length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first, sequence, each, offset = table[np.searchsorted(keys, (length << 40) | rank, side="right") - 1].T
        turn, place = np.divmod(rank - first, np.maximum(each, 1))
        return sequence + turn, offset + place * length

    return find


def _assigner(slots: list[Slots]):
    find = _places(slots)

    def assign(batches):
        for batch in batches:
            made = [pa.array(column) for column in find(batch["length"].to_numpy(), batch["rank"].to_numpy())]
            columns = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(columns + made, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return assign


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; sequences have no gaps.

    ``pieces`` must be a stored table, as it is read twice.  Ranks are counted in
    small hashed groups and shifted by the groups before them, so one frequent
    length does not meet in one task.
    """
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots, _ = plan_slots(counts, size)
    groups = pieces.groupBy("length").agg(F.ceil(F.count("*") / RANKED_TOGETHER).alias("groups"))
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.col("groups"))
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("length", "part").count()
    shifts = shifts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("within", F.row_number().over(within)).join(shifts, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("shift") + F.col("within") - 1)
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    schema = "doc_id {}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(_assigner(slots), schema.format(pieces.schema["doc_id"].dataType.simpleString()))


def _window_packer(size: int):
    def place(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([(name, "ascending") for name in (TURN, "doc_id", "piece", "ids_crc32")])
        length = pieces["length"].to_numpy()
        lengths, starts, counts = np.unique(np.sort(length), return_index=True, return_counts=True)
        rank = np.empty(len(length), np.int64)
        rank[np.argsort(length, kind="stable")] = np.arange(len(length)) - np.repeat(starts, counts)
        slots, used = plan_slots(dict(zip(lengths.tolist(), counts.tolist())), size)
        sequence, offset = _places(slots)(length, rank)
        # Sequences are numbered by the turns of their first pieces.
        number = np.empty(used, np.int64)
        number[sequence[offset == 0]] = np.arange(used)
        return pieces.drop_columns([TURN]).append_column("sequence_id", pa.array(number[sequence])).append_column("offset", pa.array(offset))

    return place


def pack_mixture(pieces: DataFrame, size: int = SEQUENCE_TOKENS, turns: int = WINDOW_TURNS) -> DataFrame:
    """As :func:`pack`, for pieces with a ``TURN``: sequences follow the mixture.

    Every ``turns`` turns are packed by themselves, and their sequences come
    before those of later turns.
    """
    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"window long, doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = pieces.select(F.floor(F.col(TURN) / turns).alias("window"), TURN, "doc_id", "piece", "start", "length", "ids_crc32")
    placed = staged(dealt.groupBy("window").applyInArrow(_window_packer(size), schema), "packed-windows")
    used = placed.groupBy("window").agg((F.max("sequence_id") + 1).alias("used"))
    before = F.sum("used").over(Window.orderBy("window").rowsBetween(Window.unboundedPreceding, -1))
    shifts = staged(used.select("window", F.coalesce(before, F.lit(0)).alias("shift")), "window-shifts")
    return placed.join(sized(shifts), "window").select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence_id") + F.col("shift")).alias("sequence_id"), "offset")


def packed(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pipeline stage: the packed pieces of all documents, in mixture order if they have one."""
    if TURN in documents.columns:
        return pack_mixture(token_pieces(documents, read_vocabulary(), keep=("doc_id", TURN)))
    return pack(staged(token_pieces(documents, read_vocabulary()), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
