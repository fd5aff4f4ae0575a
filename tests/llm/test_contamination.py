"""Benchmark text in documents against a plain search for every window of words."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from inkwell.llm.contamination import contamination, document_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, words string, row_id long"
ITEMS = "item_id string, text string, doc_id long, width int"


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def searched(text: str | None, items: list[tuple]) -> tuple[set[int], set[str]]:
    """The words of ``text`` that lie in a window of an item, and those items."""
    there, hit, whose = words(text), set(), set()
    for item_id, item, *_ in items:
        item_words = words(item)
        width = min(10, len(item_words))
        windows = {tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)} if width else set()
        for i in range(len(there) - width + 1):
            if tuple(there[i : i + width]) in windows:
                hit.update(range(i, i + width))
                whose.add(item_id)
    return hit, whose - {None}


@pytest.fixture(scope="module")
def rows() -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(8)
    text = lambda n: " ".join(pick.choice(["one", "Two", "thrée", "4", "five-six", "É", "x"]) for _ in range(n))
    quoted = [text(n) for n in (10, 11, 30, 60, 9, 3)]
    items = [(f"q{i}", t) for i, t in enumerate(quoted)]
    items += [("q2", quoted[2]), (None, quoted[3]), ("same", quoted[3]), ("none", None), ("marks", "?! --"), ("again", "rare again " * 20)]
    texts = [None, "", " ...", quoted[0], quoted[0].upper(), quoted[3], quoted[2].replace(" ", ",\n"), "one", text(50) + "!" + quoted[1] + " " + text(40),
             " ".join(words(quoted[2])[:9]), "rare again " * 30, text(30_000) + " " + quoted[3], *[text(80) for _ in range(30)]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(5, quoted[3]), (None, quoted[3])]
    return [(*d, "own", "w", 1) for d in docs], [(*i, 7, 3) for i in items]


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_equals_a_search_for_every_window(spark, rows, broadcast):
    docs, items = rows
    found = contamination(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), broadcast).collect()
    expected = []
    for doc_id, text, *_ in docs:
        hit, whose = searched(text, items)
        expected.append((doc_id is None, doc_id, len(words(text)), sorted(hit), sorted(whose)))
    covered = lambda hits: [i for hit in hits for i in range(hit["begin"], hit["end"])]
    assert sorted((r.doc_id is None, r.doc_id, r.n_words, covered(r.hits), r["items"]) for r in found) == sorted(expected)


def test_query_and_empty_tables(spark, rows, tmp_path):
    docs, items = rows
    for name, doc_rows, item_rows in (("full", docs, items), ("no_docs", [], items), ("no_items", docs, [])):
        spark.createDataFrame(doc_rows, DOCS).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(item_rows, ITEMS).write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    for row in document_contamination(spark, f"{tmp_path}/full").where("doc_id IS NOT NULL").collect():
        hit, whose = searched(docs[row.doc_id][1], items)
        listed = hashlib.sha256(",".join(sorted(whose)).encode()).hexdigest()
        assert (row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(hit), len(whose), listed, bool(hit))
    assert document_contamination(spark, f"{tmp_path}/no_docs").collect() == []
    clean = document_contamination(spark, f"{tmp_path}/no_items").collect()
    assert len(clean) == len(docs) and not any(r.contaminated for r in clean)
