"""Operators that read one text at a time; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from landfall.llm import articles, backoff, language, licences, toxicity
from landfall.llm.texts import hash_order

EN, DE = "the cat and the dog are in the house with the children ", "der hund und die katze sind in dem haus mit den kindern "
ODD = [None, "", " \n\t", "12 34 !!", "★", "a", "ab cd", EN * 3000]


def docs(spark, texts, **extra):
    """Documents with a clashing extra column."""
    rows = [(number, text, "x") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_language_spans_of_mixed_text_and_odd_texts(spark):
    training = spark.createDataFrame([(EN * 5, "en"), (DE * 5, "de"), (None, "en"), (EN, None)], "text string, lang string")
    model = language.train(training)
    assert model.languages == ["de", "en"]
    found = language.identify(docs(spark, [EN * 2 + DE * 3, *ODD]), model, ["doc_id", "spans"]).orderBy("doc_id").collect()
    mixed = found[0].language
    assert (mixed.lang, [(s.first_word, s.words, s.lang) for s in mixed.spans]) == ("de", [(0, 24, "en"), (24, 36, "de")])
    assert [row.language.lang for row in found[1:6]] == ["und"] * 5
    assert found[8].language.lang == "en" and found[8].language.share == 1.0
    nothing = language.identify(docs(spark, [EN]), language.train(training.limit(0)), ["doc_id"]).first()
    assert (nothing.language.lang, nothing.language.share) == ("und", 0.0)


def test_toxicity_learns_a_word_and_scores_odd_texts(spark):
    texts = [EN + (f"you rotten fool {n}" if n % 2 else f"you good friend {n}") for n in range(200)]
    labels = spark.createDataFrame([(n, n % 2) for n in range(200)] + [(None, 1), (1, None)], "doc_id long, label int")
    weights = toxicity.train(docs(spark, texts), labels)
    assert 0 < len(weights.features) < 200
    scores = [r.toxicity.score for r in toxicity.score(docs(spark, ["a rotten fool", "a good friend", *ODD]), weights, ["doc_id"]).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] and all(0 <= score <= 1 for score in scores)
    none = toxicity.train(docs(spark, texts), labels.limit(0))
    assert toxicity.score(docs(spark, ["a"]), none, ["doc_id"]).first().toxicity.score == 0.5


def test_article_text_of_a_host_layout(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><ul class="menu"><li><a href="/">Home</a></li></ul>
    <div class="post-{n}"><h1>Head &amp; line</h1><p>One   <b>bold</b>
    word{n}</p><script>"<p>no</p>"</script><p>Two &lt;3</p></div>
    <div class="comments"><p>{many}</p></div><footer>End</footer></body></html>"""
    pages = [(n, f"https://A.example/{n}", page.format(n=n, many="I disagree. " * 50)) for n in range(3)]
    pages += [(3, None, None), (4, "x", ""), (5, "https://a.example/", "<p>Lone paragraph"), (6, "https://b.example", "<a title=\"x>y")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = articles.extract_text(frame, articles.host_paths(frame), ["page_id"])
    texts = {row.page_id: row.article.text for row in found.collect()}
    assert texts == {**{n: f"Head & line\nOne bold word{n}\nTwo <3" for n in range(3)}, 3: "", 4: "", 5: "Lone paragraph", 6: "y"}


@pytest.mark.parametrize("names", ["layout has-sidebar", "page with-header", "page sidebar-left"])
def test_page_wrappers_keep_their_article(names):
    page = f"""<body><div class="{names}"><div class="sidebar"><p>Links</p></div><article><p>Story</p></article>
    <div class="comments"><article><p>Reply</p></article></div></div></body>"""
    assert [block.text for block in articles.blocks(page) if "article" in block.path] == ["Story"]


STORY = "<h1>Head</h1><p>{n} first part of a story that is long enough to count</p><p>Second part of it</p>"
AROUND = '<div class="nav"><a href="/">Home</a></div>{}<div class="comments"><p>I disagree with all of it</p></div><div class="footer">Legal</div>'
LAYOUTS = {
    "a form around the page": '<form id="aspnetForm"><input name="q">' + AROUND.format("<article>" + STORY + "</article>") + "</form>",
    "a form without an article": '<form id="aspnetForm">' + AROUND.format('<div class="text">' + STORY + "</div>") + "</form>",
    "text in widgets": AROUND.format("".join(
        f'<div class="elementor-widget"><div class="elementor-widget-container">{part}</div></div>' for part in STORY.replace("><", ">|<").split("|"))),
    "a wrapper named after its sidebar": '<div class="page sidebar-left">' + AROUND.format(
        '<div class="sidebar"><p>Most read stories</p></div><div class="text">' + STORY + "</div>") + "</div>",
    "parts side by side": AROUND.format(
        '<div class="post"><div class="top"><h1>Head</h1></div><div class="lead"><p>{n} first part of a story that is long enough to count</p></div>'
        '<div class="text"><p>Second part of it</p></div></div>') + '<div class="x"><p>Unmarked line</p></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_are_whole_in_any_layout(spark, layout):
    # Made-up pages of one host.
    rows = [(n, "https://a.example/", f"<html><body>{LAYOUTS[layout].replace('{n}', str(n))}</body></html>") for n in range(3)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {row.page_id: row.article.text for row in articles.extract_text(frame, articles.host_paths(frame), ["page_id"]).collect()}
    assert texts == {n: f"Head\n{n} first part of a story that is long enough to count\nSecond part of it" for n in range(3)}


def test_licence_phrases_match_a_plain_search_and_notices_survive_edits(spark):
    mit = licences.NOTICES[1][1]
    texts = ["Under the MIT License, under the mit license", "CC-BY-NC cc by", mit.replace("charge", "any charge at all"), "under the mit", *ODD]
    rows = licences.find_licences(docs(spark, texts), ["doc_id"]).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for at in range(len(words)) for phrase, label in licences.PHRASES.items() if words[at : at + len(phrase.split())] == phrase.split()]
        assert row.licences.n_words == len(words)
        assert sorted((p.first_word, p.label) for p in row.licences.phrases) == places
    assert [span.label for span in rows[2].licences.notices] == ["mit"]


def test_every_notice_gets_its_own_label(spark):
    others = [
        ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
         "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
        ("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
         "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ]
    given = [*licences.NOTICES, *others]
    texts = [f"Some words before. {notice} Other words." for _, notice in given] + [" ".join(notice for _, notice in given)]
    rows = licences.find_licences(docs(spark, texts), ["doc_id"]).orderBy("doc_id").collect()
    assert [[span.label for span in row.licences.notices] for row in rows[:-1]] == [[label] for label, _ in given]
    assert [span.label for span in rows[-1].licences.notices] == [label for label, _ in given]


@pytest.mark.parametrize("filler", [0, 1_300_000])
def test_scores_equal_a_plain_backoff_model_that_sums_to_one(spark, filler):
    # Beside a long filler text the other n-grams are rare, but still belong to the model.
    texts = ["a b a b c", "a b c a b", "b c", None, ""] * 3 + ["z " * filler] * (filler > 0)
    frame = docs(spark, texts)
    got = backoff.score_texts(frame, frame, ["doc_id"]).orderBy("doc_id").collect()
    lists = [[*(text or "").split(), "."] for text in texts]
    grams = [Counter(tuple(words[at : at + size]) for words in lists for at in range(len(words) - size + 1)) for size in (1, 2, 3)]
    total, distinct = sum(grams[0].values()), len(grams[0])

    @cache
    def chance(history, word):
        if not history:
            return (grams[0][word,] + 1) / (total + distinct + 1)
        lower = chance(history[1:], word)
        kept = {gram[-1]: n for gram, n in grams[len(history)].items() if gram[:-1] == history and n >= 2}
        if not kept:
            return lower
        seen = grams[len(history) - 1][history]
        return (max(kept.get(word, 0) - 0.75, 0) + (seen - sum(n - 0.75 for n in kept.values())) * lower) / seen

    for history in ((), ("a",), ("a", "b"), ("b", "c")):
        assert sum(chance(history, word) for word in [*(gram[0] for gram in grams[0]), "unseen"]) == pytest.approx(1)
    for row, words in zip(got, lists):
        assert row.score == pytest.approx(sum(math.log10(chance(tuple(words[max(at - 2, 0) : at]), word)) for at, word in enumerate(words)))
        assert row.base_score == pytest.approx(sum(math.log10(chance((), word)) for word in words))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), len(words), total)


def test_hashes_that_agree_in_their_leading_bits_are_ordered():
    # Numbers made up for the test: pairs, triples and single ones that differ in the last bits only.
    draw = np.random.default_rng(1)
    hashes = (draw.integers(0, 4, 5000, np.uint64) << np.uint64(62)) | draw.integers(0, 3000, 5000, np.uint64)
    order = hash_order(hashes)
    assert sorted(order.tolist()) == list(range(5000)) and hashes[order].tolist() == sorted(hashes.tolist())
    assert hash_order(hashes[:0]).tolist() == [] and hash_order(hashes[:1]).tolist() == [0]


def stored_bytes(spark):
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return sum(file.stat().st_size for file in root.rglob("*") if file.is_file())


def test_scoring_stores_less_than_a_hash_for_each_ngram(spark):
    # Words made up for the test; hardly any n-gram of them occurs twice.
    draw = random.Random(1)
    frame = docs(spark, [" ".join(f"w{draw.randrange(2000)}" for _ in range(20_000)) for _ in range(5)])
    before = stored_bytes(spark)
    backoff.score_texts(frame, frame, ["doc_id"])
    assert 0 < stored_bytes(spark) - before < 100_000 * 8
