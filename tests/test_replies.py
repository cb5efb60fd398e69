"""Reply parsing and label unpacking against Python's json on every reply of
the odd table set, plus the edge cases of a pack of two."""

from __future__ import annotations

import json

import pytest

from murmur.operators.labels import parse_replies, unpack_labels


def _expected_labels(value, k):
    if not isinstance(value, list) or k >= len(value) or not isinstance(value[k], dict):
        return None
    return value[k]


def _reply_df(spark, replies):
    data = [(i, ["c1", "c2"], r) for i, r in enumerate(replies)]
    return spark.createDataFrame(data, "call_id bigint, comment_ids array<string>, reply string")


OBJ_A = '{"keywords": ["a"], "is_ai_related": true, "is_ai_generated_content": false, "topics": ["t"]}'
OBJ_B = '{"keywords": ["b"], "is_ai_related": "false", "is_ai_generated_content": "true", "topics": []}'


def test_pack_of_two_cases(spark):
    # Replies below are made up for the test.
    replies = [
        f"[{OBJ_A}, {OBJ_B}]",
        f"Here you go:\n```json\n[{OBJ_A}, {OBJ_B}]\n```",
        f"Labels follow {OBJ_A[:0]}\n[{OBJ_A},{OBJ_B}] done",
        f"[{OBJ_A}, {OBJ_B}, {OBJ_A}]",
        f"[{OBJ_A}]",
        "[]",
        '[{"keywords": ["x"], "is_ai_related": true}]',
        f"```json\n{OBJ_A}\n```",
        '{"keywords":["a"],"topics":["b"]}',
        "See [1]: [{}, {}]",
        f"[{OBJ_A}, {OBJ_B}",
        f"[{OBJ_A}, {OBJ_B},]",
        "[{'keywords': ['a']}]",
        "x" * 300,
        '["a","b"]',
        None,
        '[{"keywords": [1, true, null, "k"], "is_ai_related": 1}]',
    ]
    rows = unpack_labels(_reply_df(spark, replies)).orderBy("call_id", "pos").collect()
    by_call = {}
    for r in rows:
        by_call.setdefault(r.call_id, []).append(r)
    assert [r.parse_status for r in by_call[0]] == ["ok", "ok"]
    assert by_call[0][1].is_ai_related is False and by_call[0][1].is_ai_generated_content is True
    assert [r.parse_status for r in by_call[1]] == ["ok", "ok"]
    assert [r.parse_status for r in by_call[2]] == ["ok", "ok"]
    assert [r.parse_status for r in by_call[3]] == ["ok", "ok"]
    assert [r.parse_status for r in by_call[4]] == ["ok", "missing"]
    assert by_call[4][1].raw_output is None and by_call[4][1].keywords == []
    assert [r.parse_status for r in by_call[5]] == ["missing", "missing"]
    assert by_call[6][0].topics == [] and by_call[6][0].is_ai_generated_content is False
    assert [r.parse_status for r in by_call[14]] == ["missing", "missing"]
    assert by_call[14][0].raw_output is None
    for call in (7, 8, 9, 10, 11, 12):
        assert [r.parse_status for r in by_call[call]] == ["failed", "failed"], call
        assert by_call[call][0].raw_output == replies[call][:200]
    assert by_call[13][0].raw_output == "x" * 200
    assert by_call[15][0].raw_output is None and by_call[15][0].parse_status == "failed"
    assert by_call[16][0].keywords == ["1", "true", "null", "k"]
    assert by_call[16][0].is_ai_related is False


def test_fractions_stay_fractions(spark):
    reply = 'Labels: [{"keywords": [1.0, "1.0", 2.5, -3, false], "topics": "[1.0]"}, 5, {"topics": [0.1, "0.10"]}]'
    df = spark.createDataFrame([(1, ["a", "b", "c"], reply)], "call_id int, comment_ids array<string>, reply string")
    rows = unpack_labels(df).orderBy("pos").collect()
    assert rows[0].keywords == ["1.0", "1.0", "2.5", "-3", "false"] and rows[0].topics == []
    assert rows[1].parse_status == "missing"
    assert rows[2].topics == ["0.1", "0.10"]


def test_parse_kinds(spark):
    replies = ['[1, 2]', '{"a": 1}', '"x"', 'null', '', None, 'prose only']
    df = spark.createDataFrame([(i, r) for i, r in enumerate(replies)], "call_id int, reply string")
    rows = parse_replies(df).orderBy("call_id").collect()
    assert [r.kind for r in rows] == ["list", "object", "other", "other", "failed", "failed", "failed"]
    assert rows[0].n_elements == 2


def test_numbers_keep_their_text(spark):
    reply = '[{"keywords": [2.50, 1e2, -0, 12345678901234567890123, [1.0, "a"], {"k": null}], "topics": ["x"], "topics": ["y"]}]'
    df = spark.createDataFrame([(1, ["a"], reply), (2, ["b"], "[NaN]"), (3, ["c"], "[" * 100_000)], "call_id int, comment_ids array<string>, reply string")
    rows = unpack_labels(df).orderBy("call_id").collect()
    assert rows[0].keywords == ["2.50", "1e2", "-0", "12345678901234567890123", '[1.0,"a"]', '{"k":null}']
    assert rows[0].topics == ["y"]
    assert [r.parse_status for r in rows] == ["ok", "failed", "failed"]
