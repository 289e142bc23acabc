"""Tests for raw message validation. All payloads, including malformed ones, are synthetic."""

from __future__ import annotations

from storyweave.operators.feed import parse_feed
from tests.support import at, frame, rows

PAYLOADS_BY_KIND = {
    "blank": [None, "", "   "],
    "post": [
        '{"post_id":1}',
        ' {"text":null,"post_id":-9223372036854775808,"reposted":{},"extra":[1]} ',
        '{"post_id":2,"delete":{"post_id":"x"}}',
        '{"post_id":1,"text":"a","user":{"x":1,"x":2}}',
        '{"post_id":1,"reposted":{"z":1,"z":2,"text":"{}"},"user":{"text":1,"text":2}}',
    ],
    "delete": [
        '{"delete":{"post_id":3}}',
        '{"delete":{"post_id":3},"post_id":"x"}',
        '{"delete":{"post_id":1},"z":1,"z":2}',
    ],
    "other": ["{}", '{"limit":{"missed":7}}', '{"Post_id":1}', '{"delete":5,"lang":7}'],
    "bad": [
        "\t",
        "null",
        "420",
        '[{"post_id":1}]',
        '"{}"',
        '{"post_id":1',
        '{"post_id":1} trailing',
        '{"post_id":1}{"post_id":2}',
        '{"post_id":1},{"post_id":2}',
        '{"post_id":1}]',
        '{"post_id":1}}',
        "{'post_id':1}",
        '{"post_id":1,"z":NaN}',
        '{"post_id":1,"z":"a\tb"}',
        """{"post_id":1,"z":'a'}""",
        '{"post_id":1.0}',
        '{"post_id":1e3}',
        '{"post_id":"1"}',
        '{"post_id":9223372036854775808}',
        '{"text":"no id"}',
        '{"post_id":1,"text":5}',
        '{"post_id":1,"lang":["en"]}',
        '{"post_id":1,"is_repost":"true"}',
        '{"post_id":1,"is_reposted":0}',
        '{"post_id":1,"reposted":"text"}',
        '{"post_id":1,"reposted":{"text":{}}}',
    ],
}


def parse_payloads(spark, payloads):
    return parse_feed(
        frame(
            spark,
            "post_feed",
            [(n, at(0), payload) for n, payload in enumerate(payloads)],
        )
    )


def test_classifies_payloads_by_kind(spark):
    expected = {
        payload: kind
        for kind, payloads in PAYLOADS_BY_KIND.items()
        for payload in payloads
    }
    assert (
        dict(rows(parse_payloads(spark, expected).select("payload", "kind")))
        == expected
    )


def test_content_fields_are_populated_only_for_posts(spark):
    fields = r'"text":"a\n\u00e9\ud83d\ude00","lang":"en ","is_repost":true,"reposted":{"text":""}'
    payloads = [
        f'{{"post_id":7,{fields}}}',
        f'{{"delete":{{"post_id":8}},{fields}}}',
        f"{{{fields}}}",
    ]
    assert rows(parse_payloads(spark, payloads).drop("received_at", "payload")) == [
        (0, "post", 7, "a\né😀", "en ", True, None, ""),
        (1, "delete", 8, None, None, None, None, None),
        (2, "bad", None, None, None, None, None, None),
    ]


def test_ignores_duplicate_unknown_fields(spark):
    payloads = [
        payload
        for group in PAYLOADS_BY_KIND.values()
        for payload in group
        if payload and payload.startswith('{"')
    ]
    payloads.append(
        r'{"post_id":7,"text":"5","lang":"\"\u00e9\n","is_repost":false,"reposted":null}'
    )
    padded = ['{"pad":[{"a":1,"a":2}],"pad":0,' + payload[1:] for payload in payloads]
    assert rows(parse_payloads(spark, padded).drop("payload")) == rows(
        parse_payloads(spark, payloads).drop("payload")
    )
