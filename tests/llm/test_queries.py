"""The queries over a folder of tables, each run once on small tables."""

import zlib

import pytest

from landfall.llm import articles, backoff, language, licences, mixing, neardups, neighbours, packing, search, toxicity

TEXT = "the cat and the dog are in the house number {n} with children and the old bird sings for them every day of the year"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, TEXT.format(n=n // 2 if n < 20 else n) + (" rotten fool" if n % 3 == 0 else f" item {n}"), "en", "web" if n % 4 else None, 100) for n in range(60)]
    rows += [(60, None, None, "web", None), (61, "", "en", "", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n % 3 == 0)) for n in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [(n, [float(n % 7 == at) + 0.01 * n * at for at in range(8)], n) for n in range(120)] + [(120, None, 0)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame([(1, "https://a.example/", "<p>One"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def fold(number, divisor):
    return zlib.crc32(str(number).encode()) % divisor


def test_every_document_has_one_result(spark, folder):
    for query, columns in [
        (toxicity.document_toxicity, ["doc_id", "held_out", "score", "predicted"]),
        (language.document_languages, ["doc_id", "held_out", "lang_pred", "score"]),
        (neardups.document_groups, ["doc_id", "n_shingles", "component_id", "kept"]),
        (licences.document_licences, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]),
        (backoff.document_scores, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]),
        (mixing.document_mixture, ["doc_id", "source", "block", "turn"]),
    ]:
        result = query(spark, folder)
        rows = result.collect()
        assert result.columns[: len(columns)] == columns and sorted(row.doc_id for row in rows) == list(range(62))
        if "held_out" in columns:
            divisor, held = (7, 2) if query is backoff.document_scores else (5, 0)
            assert all(row.held_out == (fold(row.doc_id, divisor) == held) for row in rows)
        if "kept" in columns:
            assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_packing_pages_and_vectors(spark, folder):
    pieces = packing.packed_documents(spark, folder)
    assert pieces.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] and pieces.count() == 62
    assert {(row.page_id, row.text, row.n_chars) for row in articles.page_articles(spark, folder).collect()} == {(1, "One", 3), (2, "", 0)}
    links = neighbours.embedding_links(spark, folder)
    assert links.columns[:4] == ["vec_id", "n_links", "component_id", "kept"] and links.count() == 121
    found = search.embedding_search(spark, folder)
    assert found.columns[:4] == ["query_id", "rank", "vec_id", "score"] and found.count() == 20
