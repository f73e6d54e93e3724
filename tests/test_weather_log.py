"""Tests for decoding weather responses. The malformed payloads are synthetic."""

import json
import math
import random

from curbscore.sources.weather_log import decode_responses, get_rejected_responses
from tests.support import make_input_table, make_response, collect_rows

VALID_PAYLOAD = '{"coord":{"lat":1.5},"weather":[{"id":2}],"main":{"temp":21.5},"rain":{"1h":3},"n":"a"}'


def decode_in_python(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_number(body, outer_key, inner_key):
        value = (
            body[outer_key].get(inner_key)
            if isinstance(body.get(outer_key), dict)
            else None
        )
        return (
            float(value)
            if type(value) in (int, float) and math.isfinite(value)
            else None
        )

    if not payload:
        return None, None, "empty"
    try:
        body = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return None, None, "not_object"
    if get_number(body, "main", "temp") is None:
        return None, None, "no_temperature" if "main" in body else "no_main"
    return get_number(body, "main", "temp"), get_number(body, "rain", "1h") or 0.0, None


def decode(spark, payloads, **options):
    rows = [
        make_response(index, "a", 0, payload) for index, payload in enumerate(payloads)
    ]
    return decode_responses(
        spark.createDataFrame(make_input_table("weather_payloads", rows)), **options
    )


def assert_decodes_like_python(spark, payloads):
    for with_place in (False, True):
        decoded_df = decode(spark, payloads, with_place=with_place)
        rows = collect_rows(
            decoded_df.select("payload", "temperature", "rainfall_mm", "reason")
        )
        assert len(rows) == len(payloads)
        for payload, *actual in rows:
            assert tuple(actual) == decode_in_python(payload), payload


def test_payload_cannot_spoof_json_wrapper(spark):
    payloads = [
        '{"main":{"temp":25}}],"items":[{"main":{"temp":99}}',
        '{"main":{"temp":25}},{"end_of_payload":true}]} junk',
        '{"main":{"temp":25},"end_of_payload":"x","fault":"y"}',
    ]
    assert_decodes_like_python(spark, payloads)


def test_handles_every_json_type_in_every_field(spark):
    values = [
        '"7"',
        '""',
        '"NaN"',
        "NaN",
        "7",
        "-7.5e1",
        "1e999",
        "9" * 30,
        "null",
        "true",
    ]
    values += [
        "[]",
        "[7]",
        "{}",
        '{"temp":7,"1h":7}',
        '[{"temp":7}]',
        r'"{\"temp\":7}"',
    ]
    templates = [
        "?",
        '{"main":?}',
        '{"main":{"temp":?}}',
        '{"rain":?,"main":{"temp":1}}',
        '{"rain":{"1h":?},"main":{"temp":1}}',
        '{"coord":?,"id":?,"name":?,"main":{"temp":1},"other":?}',
    ]
    assert_decodes_like_python(
        spark, [t.replace("?", value) for t in templates for value in values]
    )


def test_accepts_only_single_complete_json_object(spark):
    suffixes = ["", " \n", "x", "}", "]", "]}", ",", ",{}", '],"x":[1', VALID_PAYLOAD]
    edge_cases = [
        None,
        " ",
        VALID_PAYLOAD.replace('"', "'"),
        '{"a":1,"a":2,"\\u006dain":{"temp":1,"temp":2}}',
    ]
    truncated = [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))]
    assert_decodes_like_python(
        spark,
        [*(VALID_PAYLOAD + suffix for suffix in suffixes), *edge_cases, *truncated],
    )


def test_handles_randomly_corrupted_payloads(spark):
    rng = random.Random(1)

    def make_corrupted_payload():
        index = rng.randrange(len(VALID_PAYLOAD))
        return (
            VALID_PAYLOAD[:index]
            + rng.choice('{}[]",:\\ -0e.x\t')
            + VALID_PAYLOAD[index + rng.randrange(3) :]
        )

    assert_decodes_like_python(spark, [make_corrupted_payload() for _ in range(4000)])


def test_status_code_accepts_only_string_or_integer(spark):
    expected_codes = {
        "429": "429",
        '"429"': "429",
        '"4.5"': "4.5",
        "4.5": None,
        "true": None,
        "[1]": None,
    }
    rejected_df = get_rejected_responses(
        decode(spark, [f'{{"cod":{code}}}' for code in expected_codes])
    )
    assert [row.code for row in rejected_df.orderBy("response_id").collect()] == list(
        expected_codes.values()
    )
