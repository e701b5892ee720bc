"""Token counts from the compiled vocabulary, against the tokenizer itself."""

import random

import pytest
from tokenizers import Tokenizer

from landfall.llm import tokencounts


@pytest.fixture(scope="module")
def vocabulary():
    return tokencounts.read_vocabulary()


def expected(vocabulary, texts):
    found = Tokenizer.from_str(vocabulary).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [len(each.ids) for each in found]


@pytest.mark.parametrize("alphabet", ["ab", "aaaa ", "ab ' slrevtmd", "x1 \n\t\r?é中", "=-_*# ", "́ก中\U0001f600 a1　", "etaoinshrdlu \n"])
def test_random_texts_count_as_the_tokenizer_does(vocabulary, alphabet):
    drawn = random.Random(alphabet)
    texts = ["".join(drawn.choice(alphabet) for _ in range(drawn.randrange(80))) for _ in range(3000)]
    assert tokencounts.TokenCounter(vocabulary)([text.encode() for text in texts]) == expected(vocabulary, texts)


def test_odd_and_long_texts_in_a_table_with_other_columns(spark, vocabulary):
    long = " ".join(f"word{number % 977} it's" for number in range(200_000))
    texts = [None, "", " ", "<|endoftext|>", "a<|endoftext|> b  <|endoftext|>", "a" * 100_000, long, long, "  x \n\n y ", "\x00�￿"]
    frame = spark.createDataFrame([(number, text, "kept") for number, text in enumerate(texts)], "tokens long, text string, n_tokens string")
    rows = tokencounts.token_counts(frame, "text", vocabulary, ["tokens", "n_tokens"]).collect()
    assert [(row.tokens_.n_bytes, row.tokens_.n_tokens) for row in sorted(rows)] == [
        (len((text or "").encode()), count) for text, count in zip(texts, expected(vocabulary, texts))]
    assert {row.n_tokens for row in rows} == {"kept"}


def test_documents_over_the_limit(spark, tmp_folder, vocabulary):
    texts = ["the " * 1024, "the " * 1023, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    rows = sorted(tokencounts.document_token_counts(spark, tmp_folder).collect())
    assert [(row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) for row in rows] == [(0, 4096, 1025, True), (1, 4092, 1024, False), (2, 0, 0, False)]


def test_a_vocabulary_with_two_merges_for_one_token_is_refused():
    with pytest.raises(ValueError, match="two merges"):
        tokencounts.CountTransducer({"a": 0, "b": 1, "ab": 2, "aba": 3, "ba": 4}, [("a", "b"), ("b", "a"), ("ab", "a"), ("a", "ba")])
