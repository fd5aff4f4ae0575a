"""The manifest against one that hashes lists of digests in memory."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from inkwell.llm.manifest import document_manifest, folded, manifest, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, root string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row(*values: object) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def hashed_up(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests, and for each the siblings on its way there."""
    paths, held = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 16, len(digests))) for i in range(0, len(digests), 16)]
        for run in runs:
            for k in run:
                for i in held[k]:
                    paths[i].append(("".join(digests[run[0] : k]), "".join(digests[k + 1 : run[-1] + 1])))
        held = [sum((held[k] for k in run), []) for run in runs]
        digests = [sha(*digests[run[0] : run[-1] + 1]) for run in runs]
    return digests[0], paths


def test_equals_a_tree_in_memory(spark, tmp_path):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 257, "z": 40} | {f"s{i}": 1 for i in range(14)}
    rows = [(source, i) for source, n in sizes.items() for i in range(n)]
    texts = [None, "", "lower case É", "Upper ONE", "long " * 50_000]
    docs = [(1000 - i if i else None, texts[i % 4] if i != 9 else texts[4], None if i % 5 == 0 else "en", source, i, "own", "own")
            for i, (source, _) in enumerate(rows)]
    docs.append(docs[40])  # delivered twice
    spark.createDataFrame(docs, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_manifest(spark, str(tmp_path)).collect()

    groups: dict[str | None, list[tuple]] = {}
    for doc_id, text, lang, source, n_chars, *_ in docs:
        lowered = "".join(c.lower() if c.isascii() else c for c in text) if text is not None else None
        altered = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
        groups.setdefault(source, []).append((
            doc_id is not None, doc_id, row(doc_id, source, lang, n_chars, text), row(doc_id, source, lang, n_chars, lowered if altered else text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [hashed_up([leaf for *_, leaf, _ in sorted(groups[name])]) for name in names]
    root, upper = hashed_up([top for top, _ in trees])
    expected = []
    for name, (top, paths), rest in zip(names, trees, upper):
        for (_, doc_id, leaf, presented), path in zip(sorted(groups[name]), paths):
            node = presented
            for before, after in path + rest:
                node = sha(before, node, after)
            expected.append((str(doc_id), leaf, top, root, sha(*(a + b for a, b in path + rest)), node, node == root))
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([("x",)], "value string").select(
        F.struct("value").alias("row"), F.lit(None).cast("string").alias("name"), F.lit(1).alias("key"), row_digest(F.col("value")).alias("digest"))
    only = manifest(one).select("*", folded(row_digest(F.col("row.value")), F.col("path")).alias("folded")).first()
    assert only.path == [] and only.folded == only.root == only.subroot == row("x")
    assert manifest(one.limit(0)).collect() == []
