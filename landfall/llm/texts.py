"""Words of many texts at once: vectorised splitting and 64-bit word hashes.

Texts are UTF-8 bytes.  A word is a run of bytes that an alphabet keeps; bytes
from 0x80 on belong to words in every alphabet.  Hashes depend on a word's bytes
alone, so every task and every rerun gives a word the same number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

GROUP_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 20
SLICE_BYTES = 6 << 20


def _alphabet(keeps: Callable[[int], bool]) -> bytes:
    lowered = (byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
    return bytes(byte if byte >= 128 or keeps(byte) else 32 for byte in lowered)


# Lower-cased words between white space; of letters and digits; of letters alone.
SPACED = _alphabet(lambda byte: byte not in (9, 10, 11, 12, 13, 32))
ALPHANUMERIC = _alphabet(lambda byte: 48 <= byte <= 57 or 97 <= byte <= 122)
ALPHABETIC = _alphabet(lambda byte: 97 <= byte <= 122)

# The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on.
_HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174)]
BYTE_LETTERS = {byte: byte for byte in range(256)} | {byte: 256 + number for number, byte in enumerate(_HIDDEN)}

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers: dict[str, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits (the splitmix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_order(hashes: np.ndarray) -> np.ndarray:
    """Places of hashes in ascending order.

    Sorting numbers that hold a hash's leading bits and its place is several times as
    fast as ``argsort``, which then only settles hashes that agree in these bits.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    found = hashes[order]
    return order if np.all(found[1:] >= found[:-1]) else order[np.argsort(found, kind="stable")]


def paired(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mixed(left * np.uint64(0xD6E8FEB86659FD93) + right + np.uint64(salt))


def unpaired(pairs: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The right hashes of pairs hashed by :func:`paired`, given the left ones."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        pairs = pairs ^ (pairs >> np.uint64(shift)) ^ (pairs >> np.uint64(2 * shift))
        pairs = pairs * np.uint64(pow(factor, -1, 1 << 64))
    return pairs - left * np.uint64(0xD6E8FEB86659FD93)


def _raised(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for ``size`` positions."""
    if not _powers or len(_powers["up"]) < size:
        size = max(size, SEGMENT_BYTES + 4096)
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor & _MASK, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_edges(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without a space."""
    inside = np.zeros(len(text) + 2, bool)
    np.not_equal(text, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run of bytes; equal runs have equal hashes wherever they stand."""
    up, down = _raised(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    values = codes.astype(np.uint64)
    values += np.uint64(1)
    values *= up[: len(codes)]
    np.cumsum(values, out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def _segment(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer(text, np.uint8)
    starts, ends = word_edges(codes)
    return starts, run_hashes(codes, starts, ends)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a text already mapped by an alphabet.

    Long texts are hashed in segments that end at a space, which bounds memory.
    """
    found, at = [], 0
    while at < len(text):
        end = text.find(b" ", at + SEGMENT_BYTES) if len(text) - at > SEGMENT_BYTES else -1
        end = len(text) if end < 0 else end
        starts, hashes = _segment(text[at:end])
        found.append((starts + at, hashes))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def text_groups(texts: list[bytes | None], alphabet: bytes, size: int = GROUP_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of neighbouring texts of about ``size`` bytes: (first, last, joined text, starts).

    A longer text makes a run of its own.  ``starts`` has one entry more than
    there are texts: the last is the length of the joined text.
    """
    first, parts, held = 0, [], 0
    for number, text in enumerate(texts):
        parts.append((text or b"").translate(alphabet))
        held += len(parts[-1]) + 1
        if held >= size or number == len(texts) - 1:
            starts = np.zeros(len(parts) + 1, np.int64)
            np.cumsum([len(part) + 1 for part in parts], out=starts[1:])
            yield first, number + 1, b" ".join([*parts, b""]), starts
            first, parts, held = number + 1, [], 0


def word_groups(texts: list[bytes | None], alphabet: bytes, size: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """As :func:`text_groups`, with word hashes and each text's range among them."""
    for first, last, joined, starts in text_groups(texts, alphabet, size):
        at, hashes = hashed_words(joined)
        yield first, last, hashes, np.searchsorted(at, starts)


def slices(batches: Iterator[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Batches cut to about ``size`` bytes of text, with the texts; bounds what a task holds at once."""
    for batch in batches:
        lengths = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            used = lengths[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(lengths, used + size, side="right")))
            part = batch.slice(at, end - at)
            yield part, part.column(column).cast(pa.binary()).to_pylist()
            at = end


def annotated(
    frame: DataFrame,
    text: str,
    keep: list[str],
    into: str,
    fields: str,
    make: Callable[[], Callable[[list[bytes | None]], dict[str, object]]],
) -> DataFrame:
    """The columns ``keep`` plus a struct column ``into``, computed from the text column.

    ``make`` is called once in every task and returns the function that turns a
    batch of texts into the values of ``fields``; kept columns pass through as
    they are.
    """
    columns = list(dict.fromkeys([*keep, text]))
    source = frame.select(*[F.col(f"`{name}`") for name in columns])
    added = T._parse_datatype_string(fields)
    schema = T.StructType([*[source.schema[name] for name in keep], T.StructField(into, added)])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch, texts in slices(batches, columns.index(text)):
            made = function(texts)
            values = [pa.array(made[field.name], type=field.type) for field in arrow]
            struct = pa.StructArray.from_arrays(values, fields=list(arrow))
            yield pa.RecordBatch.from_arrays([batch.column(columns.index(name)) for name in keep] + [struct], names=[*keep, into])

    return source.mapInArrow(run, schema)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def remainder(doc_id: str, divisor: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``divisor``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % divisor
