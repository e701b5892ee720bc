"""Operators that compare or arrange whole tables, against brute force."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import mixing, neardups, neighbours, packing, search

WORDS = [f"w{n}" for n in range(400)]


def grouped(count, pairs):
    root = list(range(count))
    for _ in range(count):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicate_texts_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = list(rng.choice(WORDS, 120))
    texts = [None, "", "  ", "one two", "ONE two", "one two", " ".join(base)]
    for _ in range(60):
        words = list(base)
        for at in rng.integers(0, 120, rng.integers(0, 8)):
            words[at] = str(rng.choice(WORDS))
        texts.append(" ".join(words))
    texts += [" ".join(rng.choice(WORDS, 50)) for _ in range(20)]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[at : at + 3]) for at in range(max(1, len(words) - 2))} if words else set())
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.n_shingles) for r in neardups.near_duplicates(frame, "doc_id", words=3, percent=85).collect()}
    assert found == {n: (root, len(sets[n])) for n, root in enumerate(grouped(len(texts), pairs))}


def test_linked_vectors_and_top_scores_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(80, 16))
    good[40:60] = good[0] + 0.15 * rng.normal(size=(20, 16))
    good[60:64] = good[1]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(n, v.tolist()) for n, v in enumerate(good)] + [(100 + n, v) for n, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    units = good / np.linalg.norm(good, axis=1)[:, None]
    near = units @ units.T >= 0.9
    pairs = [(a, b) for a, b in zip(*np.nonzero(near)) if a != b]
    expected = {n: (int(near[n].sum()) - 1, root) for n, root in enumerate(grouped(80, pairs))} | {100 + n: (0, 100 + n) for n in range(len(odd))}
    assert {r.id: (r.n_links, r.component_id) for r in neighbours.link_vectors(frame, "id", "vector").collect()} == expected

    whole = np.floor(1024 * np.vstack([good, np.zeros(16)])).astype(int)
    ids = np.array([*range(80), 102])
    best = []
    for query in (0, 1, 62):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((ids, -scores)) if n != query][:10]
        best += [(query, rank, int(ids[n]), int(scores[n])) for rank, n in enumerate(order, 1)]
    got = search.top_scores(frame, frame.where("id in (0, 1, 62, 100)"))
    assert sorted(map(tuple, got.collect())) == best


def test_packing_keeps_every_token_in_gapless_sequences(spark):
    texts = [None, "", "It's <|endoftext|> (a) b, É. ΟΔΟΣ", *(" ".join(WORDS[:n]) for n in range(0, 400, 7)), "word " * 5000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = packing.read_vocabulary()
    rows = packing.pack(packing.token_pieces(frame, vocabulary)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    expected = set()
    for number, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(number, at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes())) for at in range(0, len(ids), 2048)}
    assert {(r.doc_id, r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(r.length for r in rows) // 2048 + 2


def test_sources_stay_within_one_block_of_their_weights(spark):
    rows = [(n, "big" if n % 3 else "mid" if n % 2 else None if n % 5 else "small") for n in range(6000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string")
    options = {"targets": {"big": 0.5, "mid": 0.3, "small": 0.1}, "round_blocks": 10, "block_rows": 16}
    weights = {r.source: r.weight for r in mixing.source_weights(frame, "source", **options).collect()}
    assert weights == pytest.approx({"big": 50 / 9, "mid": 30 / 9, "small": 10 / 9, None: 1})
    mixed = mixing.mix(frame, "doc_id", "source", **options).collect()
    assert len(mixed) == 6000
    turns = {r.mix.turn: r.source for r in mixed}
    assert len(turns) == len({(r.source, r.mix.block) for r in mixed})
    placed, total = dict.fromkeys(weights, 0), sum(weights.values())
    for turn in range(110):  # turns in which all sources have blocks
        if turn in turns:
            placed[turns[turn]] += 1
            assert all(abs(placed[name] - (turn + 1) * weight / total) < 1 for name, weight in weights.items())


def test_sources_keep_to_targets_that_are_no_whole_blocks(spark):
    targets = {"a": 0.3, "b": 0.699, "c": 0.001}
    rows = [(n, "a" if n % 10 < 3 else "c" if n % 500 == 7 else "b") for n in range(8000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string")
    places = {(r.source, r.mix.block, r.mix.turn) for r in mixing.mix(frame, "doc_id", "source", targets=targets, block_rows=1).collect()}
    assert max(turn for _, _, turn in places) > 7000
    # Block k comes when k blocks of its source are placed.
    assert all(abs(block - turn * targets[source]) < 1 for source, block, turn in places if turn < 7000)


@pytest.mark.parametrize("axes", list(neighbours.TABLES))
def test_close_vectors_share_a_bucket_for_any_number_of_axes(axes):
    rng = np.random.default_rng(axes)
    one = neighbours.units(rng.normal(size=(3000, 64)))
    aside = rng.normal(size=one.shape)
    aside = neighbours.units(aside - (aside * one).sum(1, keepdims=True) * one)
    keys, others = (neighbours.bucket_keys(vectors, axes) for vectors in (one, 0.9 * one + np.sqrt(0.19) * aside))
    found = [len(np.intersect1d(a, b)) > 0 for a, b in zip(keys, others)]
    assert np.mean(found) > 0.995


def test_buckets_grow_in_number_with_the_vectors():
    assert [neighbours.bucket_axes(count, 64) for count in (0, 250_000, 300_000, 100_000_000, 10**15)] == [2, 2, 3, 4, 5]


def test_spans_make_one_schedule_wherever_they_start(spark):
    rng = np.random.default_rng(5)
    weights, blocks = rng.pareto(0.8, 12) + 0.01, rng.integers(1, 90, 12)
    sources = spark.createDataFrame([(f"s{n:02}", float(w), int(b)) for n, (w, b) in enumerate(zip(weights, blocks))], "source string, weight double, blocks long")
    total = int(blocks.sum())
    whole = {(r.turn, r.member, r.block) for r in mixing.block_turns(sources, turns=total).collect()}
    assert {turn for turn, _, _ in whole} == set(range(total))
    assert {(member, block) for _, member, block in whole} == {(n, block) for n in range(12) for block in range(blocks[n])}
    for lead in (0, 20):
        assert {(r.turn, r.member, r.block) for r in mixing.block_turns(sources, turns=50, lead=lead).collect()} == whole
    # What every source has earned after each turn, also once others ran out.
    clock, placed = 0.0, np.zeros(12)
    for turn, member, _ in sorted(whole):
        left = 1.0
        while left > 1e-9:
            going = weights * clock < blocks - 1e-9
            if not going.any():
                break
            step = min(left / weights[going].sum(), (blocks[going] / weights[going] - clock).min())
            clock, left = clock + step, left - step * weights[going].sum()
        placed[member] += 1
        assert (abs(placed - np.minimum(weights * clock, blocks)) < 1 + 1e-6).all()


def test_packed_sequences_follow_the_mixture(spark):
    rows = [(n, " ".join(WORDS[: n * 37 % 300]), "a" if n % 9 else "b") for n in range(30_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    turns = {r.doc_id: r.mix.turn for r in mixing.mix(frame, "doc_id", "source").collect()}
    pieces = sorted(packing.packed(spark, mixing.mixed_sources(spark, frame, ""), "").collect(), key=lambda r: (r.sequence_id, r.offset))
    assert {r.doc_id for r in pieces} == set(turns)
    windows = [turns[r.doc_id] // packing.WINDOW_TURNS for r in pieces]
    assert windows == sorted(windows) and windows[-1] == 1
    ends = {}
    for row in pieces:
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 2048 and list(ends) == list(range(len(ends)))
    assert sum(ends.values()) > 0.99 * 2048 * len(ends)


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert neardups.near_duplicates(documents, "doc_id").count() == 0
    assert packing.pack(packing.token_pieces(documents, packing.read_vocabulary())).count() == 0
    assert mixing.mix(documents, "doc_id", "source").count() == 0
    assert packing.packed(spark, mixing.mixed_sources(spark, documents, ""), "").count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<float>")
    assert neighbours.link_vectors(vectors, "id", "vector").count() == 0
    assert search.top_scores(vectors, vectors).count() == 0
