"""Document operations against brute-force versions, on small made-up rows:
copies, shared passages, repeated words and lines, marks, empty and null texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pytest
import tiktoken

import corpus_pipeline
from inkwell.llm import (
    byte_bpe, near_duplicates, quality_rules, repeated_passages, source_mixing)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words int"


def _texts() -> list[str | None]:
    pick = random.Random(5)
    word = lambda: "".join(pick.choices(["an", "the", "re", "io", "É", "ti"], k=pick.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(200)
    near = base.split()
    near[60] = "changed"
    return [None, "", " \t\n", "one", "One two", "one two", base, base.upper(), " ".join(near), base, text(90) + "\n" + passage,
            passage + "\n" + text(70), "la la la " * 60, "same line\n" * 40, "a*** b&&& " * 80, text(4000), *[text(60 + i) for i in range(40)]]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "own", 1) for i, t in enumerate(_texts())]
    root = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 2), None) for i in range(0, 50, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def no_docs(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("none"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_quality_counts(spark, docs):
    texts = dict(enumerate(_texts()))
    for row in quality_rules.quality_verdicts(spark, docs).collect():
        text = texts[row.doc_id] or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_mix_reaches_targets_within_a_document(spark, docs):
    rows = source_mixing.mix_plan(spark, docs).collect()
    assert rows and sorted(map(tuple, rows), key=str) == sorted(map(tuple, source_mixing.mix_plan(spark, docs).collect()), key=str)
    total = sum(r["size"] for r in rows)
    assert math.isclose(sum({r.source: r.target for r in rows}.values()), total)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1
        assert all(r.taken <= 3 * r["size"] for r in own)


def test_near_duplicates_equal_all_pairs(spark, docs):
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(spark, docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("most_fragments", [repeated_passages.FRAGMENTS, 1])
def test_repeated_passages_equal_a_count_of_all_strings(spark, docs, monkeypatch, most_fragments):
    monkeypatch.setattr(repeated_passages, "FRAGMENTS", most_fragments)
    texts = {i: (t or "").encode() for i, t in enumerate(_texts())}
    seen = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    for row in repeated_passages.passage_digests(spark, docs).collect():
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        left = bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_removed, row.kept_sha256) == (sum(gone), hashlib.sha256(left).hexdigest())


def test_byte_bpe_equals_the_library_and_decodes(spark, docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.Encoder(ranks)
    pick = random.Random(2)
    for text in ["a" * 3000, "ab" * 999, "".join(pick.choices("etaoins", k=5000)), "\x1c\x85\xa0 x\r\n", "é漢😀'll 12", ""]:
        assert encoder.encode(text).tolist() == library.encode_ordinary(text)
    texts = dict(enumerate(_texts()))
    for row in byte_bpe.token_digests(spark, docs).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_passages_of_many_words_go_wherever_they_stand(spark):
    pick = random.Random(12)
    text = lambda n: " ".join("".join(pick.choices("aeiouést", k=pick.randint(1, 3))) + pick.choice(["", "\n", "  "]) for _ in range(n))
    long, short, tiny = text(60), text(49), " ".join(pick.choices("abcdefgh", k=51))
    texts = [text(30) + " " + long + " " + text(9), long, text(5) + " " + long.replace("\n", " "), short + " " + text(20), text(8) + " " + short,
             text(3) + " " + tiny, tiny + " " + text(70), "la " * 120, text(20_000) + " " + tiny + " end", None, "", text(200)]
    rows = [(i, t, len(t or ""), "own") for i, t in enumerate(texts)]
    left = repeated_passages.deduplicated_texts(spark.createDataFrame(rows, "doc_id long, text string, n_chars long, ranges string").repartition(3))

    counts = Counter(tuple(w[i : i + 50]) for w in ((t or "").split() for t in texts) for i in range(len(w) - 49))
    for row in left.collect():
        words = (texts[row.doc_id] or "").split()
        gone = {j for i in range(len(words) - 49) if counts[tuple(words[i : i + 50])] > 1 for j in range(i, i + 50)}
        assert (row.text or "").split() == [w for i, w in enumerate(words) if i not in gone]
        assert gone or row.text == texts[row.doc_id]
        assert row.n_chars == len(row.text or "")


def test_pipeline_keeps_columns_and_drops_copies(spark, docs):
    table = spark.read.parquet(f"{docs}/documents.parquet")
    rows = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.checkpointed(stage(spark, rows, docs), "test")
        assert rows.columns == table.columns, name
    kept = {r.doc_id for r in rows.collect()}
    assert len(kept & {6, 7, 8, 9}) <= 1 and not kept & {0, 1, 2, 12, 13, 14}
    assert all(r.exact for r in corpus_pipeline.STAGES[-1][1](spark, rows, docs).collect())


def test_pipeline_keeps_the_text_of_a_row_delivered_twice(spark, docs):
    table = spark.read.parquet(f"{docs}/documents.parquet")
    rows = table.union(table.where("doc_id = 50"))
    text = table.where("doc_id = 50").first().text
    assert len(text) > 400
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = corpus_pipeline.checkpointed(stage(spark, rows, docs), "test")
    assert {r.text for r in rows.where("doc_id = 50").collect()} == {text}
    assert all(r.exact for r in corpus_pipeline.STAGES[-1][1](spark, rows, docs).collect())


def test_good_documents_are_those_with_a_good_verdict(spark, docs):
    table = spark.read.parquet(f"{docs}/documents.parquet")
    verdicts = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(spark, docs).collect()}
    good = quality_rules.good_documents(table)
    assert good.columns == table.columns
    assert sorted(map(tuple, good.collect()), key=str) == sorted((tuple(r) for r in table.collect() if verdicts[r.doc_id]), key=str)


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    pick = random.Random(3)
    text = lambda: " ".join("".join(pick.choices("aeioust", k=5)) for _ in range(40))
    same, twice, unnamed = text(), text(), text()
    rows = [(1, same), (2, same), (3, twice), (3, twice), (4, None), (None, unnamed), (None, unnamed), (5, same), *[(i, text()) for i in range(10, 200)]]
    left = near_duplicates.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, left.collect()), key=str) == sorted({r for r in rows if r[0] not in (2, 5)}, key=str)
