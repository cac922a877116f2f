"""Round trips through archives, and chat logs against a plain prefix search."""

from __future__ import annotations

import hashlib

from tripcast.llm import chat, warc
from tripcast.settings import scratch_path


def test_archive_round_trip(spark):
    long = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 80
    pages = {1: long, 2: "short", 3: "short", 4: None, 5: long, 6: long + "x", 7: "", 9: long}
    frame = spark.createDataFrame([(k, f"http://a.example/{k}\r\nX: y", v, "z") for k, v in pages.items()], "page_id bigint, url string, html string, record_type string")
    path = scratch_path(spark, "archive-test")
    warc.write_archive(warc.resolve_payloads(frame), path)
    found = {int(r["page_id"]): r for r in warc.follow_revisits(warc.read_archive(spark, path, payloads=True)).collect()}
    assert {k: r["html"] for k, r in found.items()} == {k: v or "" for k, v in pages.items()}
    assert {k: r["refers_to"] for k, r in found.items() if r["record_type"] == "revisit"} == {1: "9", 5: "9"}
    for k, html in pages.items():
        data = (html or "").encode()
        assert (found[k]["payload_bytes"], found[k]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())


def test_archive_of_odd_tables(spark):
    schema = "page_id bigint, url string, html string"
    for rows in ([], [(None, None, "x" * 2000), (None, None, "x" * 2000)], [(1, "u", "y" * 2000), (1, "u", "y" * 2000), (None, "v", "y" * 2000)]):
        path = scratch_path(spark, "archive-test")
        warc.write_archive(warc.resolve_payloads(spark.createDataFrame(rows, schema)), path)
        found = warc.follow_revisits(warc.read_archive(spark, path)).collect()
        assert sorted(r["payload_bytes"] for r in found) == [2000] * len(rows)


def test_revisits_to_a_page_with_two_payloads(spark):
    rows = [(9, "u", "x" * 2000), (9, "u", "y" * 3000), (1, "v", "x" * 2000), (2, "w", "y" * 3000)]
    path = scratch_path(spark, "archive-test")
    warc.write_archive(warc.resolve_payloads(spark.createDataFrame(rows, "page_id bigint, url string, html string")), path)
    found = warc.follow_revisits(warc.read_archive(spark, path, payloads=True)).collect()
    assert sorted((int(r["page_id"]), r["html"]) for r in found) == sorted((k, html) for k, _, html in rows)
    assert {r["page_id"]: r["refers_to"] for r in found if r["record_type"] == "revisit"} == {"1": "9", "2": "9"}


# Chat turns made up for the test.
LOGS = {
    1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hello", "hi"], 5: ["hi", None], 6: ["hi"],
    7: ["hi", "hello", "bye", "<|end|>"], 8: [None], 9: [""],
}


def test_only_maximal_conversations_stay(spark):
    rows = [(k, n, "user" if n % 2 == 0 else None, t, 1) for k, turns in LOGS.items() for n, t in enumerate(turns)]
    frame = spark.createDataFrame(rows + rows[:3], "conv_id bigint, turn int, role string, text string, number int")
    found = chat.format_conversations(frame, turns_per_row=3).orderBy("conv_id", "part").collect()
    unlike = {k: v for k, v in LOGS.items() if not any(o[: len(v)] == v and (len(o) > len(v) or j < k) for j, o in LOGS.items() if j != k)}
    assert {r["conv_id"] for r in found} == set(unlike) == {4, 5, 7, 8, 9}
    seven = [r for r in found if r["conv_id"] == 7]
    assert [r["part"] for r in seven] == [0, 1] and seven[0]["turns"] == 4
    assert seven[0]["text"] == "<|user|>\nhi<|end|>\n<|unknown|>\nhello<|end|>\n<|user|>\nbye<|end|>\n"
    assert seven[1]["text"] == "<|unknown|>\n< |end|><|end|>\n"
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_a_missing_role_is_not_an_empty_one(spark):
    """Made-up turns: the shorter conversation has a role that the longer one lacks."""
    rows = [(1, 0, "", "hi"), (2, 0, None, "hi"), (2, 1, "user", "bye"), (3, 0, None, "hi")]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    assert {r["conv_id"] for r in found.collect()} == {1, 2}
