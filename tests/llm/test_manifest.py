"""Manifest proofs against a tree built row by row."""

import hashlib
import zlib

from landfall.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, proof string"


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return hashed(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def tree(leaves):
    """The top, and for each leaf the digests before and after it on every level."""
    nodes, paths = [(name, [at]) for at, name in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = [name for name, _ in nodes[at : at + 16]]
            for place, (_, below) in enumerate(nodes[at : at + 16]):
                for number in below:
                    paths[number].append(("".join(run[:place]), "".join(run[place + 1 :])))
            above.append((hashed(*run), [number for _, below in nodes[at : at + 16] for number in below]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda name: (name is not None, (name or "").encode()))
    for name in names:
        sources[name].sort(key=lambda row: (row[0], leaf(row, row[4])))
    below = [tree([leaf(row, row[4]) for row in sources[name]]) for name in names]
    root, upper = tree([top for top, _ in below])
    for name, (top, paths), rest in zip(names, below, upper):
        for row, path in zip(sources[name], paths):
            text = row[4]
            if text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(letter.lower() if "A" <= letter <= "Z" else letter for letter in text)
            node = leaf(row, text)
            for before, after in path + rest:
                node = hashed(before, node, after)
            proof = hashed(*[before + after for before, after in path + rest])
            yield row[0], leaf(row, row[4]), top, root, proof, node, node == root


def test_proofs_equal_a_tree_built_row_by_row(spark, tmp_folder):
    texts = [None, "", "Émile", "UPPER and lower", "x" * 300_000]
    rows = [(number * 7 % 5000, "big" if number % 9 else f"s{number % 20}", None if number % 4 else "en", number, texts[number % 5], "p") for number in range(700)]
    rows += [(number, None, "en", 3, "Abc", "p") for number in range(17)] + [(1, "alone", None, None, None, None), (8, "é", "", 0, "A", "")]
    rows += [(70, "big", "en", 1, "Copy", "p")] * 3 + [(70, "big", "en", 1, "copy", "p")]
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{tmp_folder}/documents.parquet")
    found = manifest.document_manifest(spark, tmp_folder).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows))
    assert 0 < sum(row.verified for row in found) < len(rows)


def test_single_rows_and_empty_tables_and_taken_names(spark):
    schema = "path string, tree long, proof string, place long"
    one = manifest.manifest(spark.createDataFrame([("aa", 1, "kept", None)], schema), "tree", ["place"], "path").collect()
    assert [tuple(row) for row in one] == [("aa", 1, "kept", None, ("aa", "aa", []))]
    assert one[0].proof_.root == "aa"
    assert manifest.manifest(spark.createDataFrame([], schema), "tree", ["place"], "path").count() == 0
