"""Vector search, classifier, URL lists and chat lines on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from inkwell.llm.chat_format import chat_lines
from inkwell.llm.quality_classifier import classified
from inkwell.llm.url_filter import judged_captures
from inkwell.llm.vector_search import nearest, scaled


def test_nearest_equals_all_products(spark):
    pick = random.Random(4)
    rows = [(i, [pick.choice([-1.5, 0.0, 0.25, 1.0]) for _ in range(40)]) for i in range(300)]
    rows += [(900, None), (920, [None] * 40), (940, [float("nan")] * 40), (960, [float("inf")] + [0.0] * 39)]
    found = nearest(scaled(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), F.col("vec_id") % 20 == 0, k=7).collect()
    whole = {i: [int(64 * x) for x in v] for i, v in rows[:300]}
    expected = set()
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected


def test_nearest_with_components_of_any_size(spark):
    pick = random.Random(7)
    sizes = [1.0, 2.0**15, 2.0**21, 2.0**40, 3e38]
    rows = [(i, [pick.choice([-1.0, 0.5, 1.0]) * pick.choice(sizes[: 1 + i % 6]) for _ in range(5)]) for i in range(90)]
    rows += [(i + 90, v) for i, v in rows[:9]]  # equal vectors
    frame = spark.createDataFrame([(*r, 0, "own") for r in rows], "vec_id long, embedding array<float>, rank int, cells string")
    found = nearest(scaled(frame), F.col("vec_id") % 20 == 0, k=6).collect()
    whole = {r.vec_id: [int(64 * x) for x in r.embedding] for r in frame.collect()}
    held = lambda score: max(-(1 << 63), min((1 << 63) - 1, score))
    expected = set()
    for q in range(0, 99, 20):
        scores = sorted((-held(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)[:6]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected
    assert nearest(scaled(frame.limit(0)), F.col("vec_id") % 20 == 0).collect() == []


def test_classifier_on_held_out_documents(spark):
    pick = random.Random(3)
    junk = lambda: " ".join(pick.choice(["buy", "now", "win"]) + "***" for _ in range(50))
    good = lambda: " ".join(pick.choice(["calm", "sea", "hill", "road"]) for _ in range(50))
    docs = [(i, junk() if i % 3 == 0 else good(), None, "en") for i in range(600)] + [(9999, None, None, None)]
    labels = [(i, int(i % 3 != 0)) for i in range(300)]
    scores = classified(spark.createDataFrame(docs, "doc_id long, text string, source string, lang string"),
                        spark.createDataFrame(labels, "doc_id long, quality int"), ("quality",)).collect()
    right = [(r.quality >= 0.5) == (r.doc_id % 3 != 0) for r in scores if 300 <= r.doc_id < 600]
    assert len(scores) == 601 and sum(right) / len(right) > 0.95


def test_one_view_teaches_the_other_words_without_labels(spark):
    pick = random.Random(5)
    text = lambda words: " ".join(pick.choice(words) for _ in range(30))
    known, new = {0: ["win", "cash"], 1: ["sea", "hill"]}, {0: ["prize", "bonus"], 1: ["wood", "lake"]}
    docs = [(i, text(known[i % 2]), f"site {i % 2}", "en") for i in range(400)]
    docs += [(i, text(new[i % 2]), f"site {i % 2}", "en") for i in range(400, 1200)]
    docs += [(i, text(new[i % 2]), "elsewhere", "en") for i in range(1200, 1260)]
    schema = "doc_id long, text string, source string, lang string"
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (5000, 0)], "doc_id long, quality int")
    scores = classified(spark.createDataFrame(docs, schema), labels, ("quality",)).collect()
    assert len(scores) == len(docs) and all((r.quality >= 0.5) == (r.doc_id % 2 == 1) for r in scores)


def test_classifier_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", None, None), (2, None, "s", "en"), (2, None, "s", "en")], "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [tuple(r) for r in classified(docs, none).orderBy("doc_id").collect()] == [(1, 0.5, 0.5), (2, 0.5, 0.5), (2, 0.5, 0.5)]
    assert classified(docs.limit(0), none).collect() == []


def test_captures_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    entries = [("Bad.example.com", day(5), "block"), ("bad.example.com", day(10), "allow"), ("bad.example.com", day(20), "block"),
               ("bad.example.com", day(20), "allow"), (None, day(1), "block")]
    captures = [(n, "https://www.bad.example.com/x", day(n)) for n in (4, 5, 9, 10, 19, 20, 30)] + [
        (40, "https://notbad.example.com/", day(6)), (41, None, day(6)), (42, "no url", day(6)), (43, "https://bad.example.com", None)]
    found = judged_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_on date"),
                            spark.createDataFrame(entries, "domain string, listed_on date, action string")).collect()
    assert len(found) == len(captures) and {r.page_id for r in found if r.blocked} == {5, 9, 20, 30}


def test_calls_are_linked_ordered_and_checked(spark):
    """The conversation and its tool calls are made up for the test."""
    call = lambda i, name, arguments: (i, name, arguments)
    messages = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", None, [call("b", "add", '{"y": {"$result": "a"}, "x": 1}'), call("a", "add", '{"x":1,"y":2}'),
                                   call("c", "add", '{"x":"one","y":2}'), call("d", "add", "not json"), call("e", "add", '{"x":1,"y":{"$result":"e"}}')], None),
        (1, 2, "tool", "3", None, "a"), (1, 3, "tool", "4", None, "a"), (1, 2, "tool", "5", None, "nobody"),
    ]
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
    parameters = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "tool string, parameter string, type string, required boolean")
    lines = chat_lines(spark.createDataFrame(messages, schema), parameters).collect()
    calls = {r.call_id: r for r in lines if r.kind == "call"}
    assert {i: (r.status, r.step) for i, r in calls.items()} == {
        "a": ("ok", 0), "b": ("no_result", 1), "c": ("bad_arguments", 0), "d": ("bad_arguments", 0), "e": ("unordered", None)}
    assert [json.loads(r.json)["content"] for r in lines if r.kind == "result"] == ["3"]
    assert '"arguments":{"x":1,"y":{"$result":"a"}}' in calls["b"].json
