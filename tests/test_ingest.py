"""Tests for payload parsing and live ingestion. The invalid payload bodies are synthetic."""

import json
import math
import random
import re

import pytest
from roomcast.operators.payloads import normalize_payloads
from roomcast.sources.warehouse import DEAD_LETTERS, HISTORY, REGISTRY
from tests.building import at, make_df, payload, values


@pytest.fixture
def parse(spark):
    def parse_bodies(bodies, *columns):
        normalized_df = normalize_payloads(
            make_df(spark, "payloads", [payload(b) for b in bodies])
        )
        rows = values(normalized_df, "payload_id", *columns)
        return {
            body: row[1] if len(row) == 2 else row[1:]
            for body, row in zip(bodies, rows)
        }

    return parse_bodies


def test_payload_must_be_a_single_strict_json_object(parse):
    valid = '{"device_id":"a","value":1}'
    malformed = [
        None,
        "",
        " ",
        "nan",
        "null",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
    ]
    malformed += [
        f"{valid},1",
        f"{valid}]",
        valid.replace('"', "'"),
        valid.replace("1", "NaN"),
    ]
    malformed += [valid.replace("1", "01"), valid.replace("}", ",}"), valid + "//"]
    expected = dict.fromkeys(malformed, "malformed_json") | {
        f"\r\n {valid}\t": None,
        "{}": "missing_device_id",
        '{"Device_ID":"a","value":1}': "missing_device_id",
        '{"device_id":"a","value":"24.5"}': "invalid_temperature",
        '{"device_id":"a","value":1e999}': "invalid_temperature",
    }
    assert parse(expected, "error_type") == expected


def test_device_id_is_the_first_non_empty_string_or_non_zero_integer(parse):
    ids = {
        '" a "': " a ",
        '"0"': "0",
        "7": "7",
        "-7": "-7",
        "1" + "0" * 24: "1" + "0" * 24,
    }
    ids |= dict.fromkeys(['""', "0", "null", "true", "1.5", "[1]", "{}"], "board")
    expected = {
        f'{{"device_id":{v},"hardware":{{"device_id":"board"}}}}': d
        for v, d in ids.items()
    }
    assert parse(expected, "device_id") == expected


def test_nested_temperatures_accept_numeric_strings(parse):
    cases = {"1e2": 100.0, ".5": 0.5, "27.": 27.0, "\t+24.5\n": 24.5, "0": 0.0}
    cases |= {"0x1A": 26.0, "0o17": 15.0, "0B11": 3.0, "0x1" + "0" * 20: 16.0**20}
    cases |= dict.fromkeys(
        ["", " ", "NaN", "Infinity", "1d", "24,5", "-0x1A", "0x1p3", "9e999"]
    )
    expected = {
        json.dumps({"telemetry": {"temp_interior_c": k}}): v for k, v in cases.items()
    }
    assert parse(expected, "temp_interior_c") == expected


def test_sample_counts_must_be_json_numbers_representable_as_int64(parse):
    counts = {"3": 3, "3.0": 3, "3e2": 300, "9223372036854775807": 2**63 - 1}
    counts |= dict.fromkeys(
        ["3.5", '"3"', "true", "9223372036854775808", "1e30", "1e999"]
    )
    expected = {
        f'{{"telemetry":{{"samples_averaged":{k}}}}}': v for k, v in counts.items()
    }
    assert parse(expected, "samples_averaged") == expected


def reference_parse_reading(body):
    """Parse a payload body in plain Python into (device ID, temperature), or None if malformed."""
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None

    def get_nested(section, key):
        return (
            document[section].get(key)
            if isinstance(document.get(section), dict)
            else None
        )

    candidate_ids = [document.get("device_id"), get_nested("hardware", "device_id")]
    nested_temp = get_nested("telemetry", "temp_interior_c")
    if isinstance(nested_temp, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)", nested_temp.strip()
    ):
        nested_temp = float(nested_temp)
    candidate_temps = [
        n for n in (document.get("value"), nested_temp) if type(n) in (int, float)
    ]
    return (
        next((str(i) for i in candidate_ids if type(i) in (str, int) and i), None),
        next((n for n in candidate_temps if math.isfinite(n)), None),
    )


def test_fuzzed_payloads_match_the_python_reference_parser(parse):
    rng = random.Random(7)
    leaf_values = [
        '"a"',
        '""',
        '" 21.5 "',
        "0",
        "12",
        "-3.25",
        "null",
        "true",
        "[1]",
        "{}",
        '"\\u00f1"',
    ]

    def generate_json(keys):
        sections = {
            "hardware": ["device_id", "x"],
            "telemetry": ["temp_interior_c", "value"],
        }
        members = (
            (
                key,
                (
                    generate_json(sections[key])
                    if key in sections and rng.random() < 0.8
                    else None
                ),
            )
            for key in rng.choices(keys, k=rng.randint(0, 5))
        )
        return (
            "{"
            + ",".join(
                f'"{key}":{text or rng.choice(leaf_values)}' for key, text in members
            )
            + "}"
        )

    def corrupt(body):
        index = rng.randrange(len(body) + 1)
        return (
            body[:index] + rng.choice('{}[],:" x') + body[index + rng.randint(0, 1) :]
        )

    bodies = [
        generate_json(["device_id", "value", "hardware", "telemetry"])
        for _ in range(1500)
    ]
    bodies = list(dict.fromkeys(bodies + [corrupt(body) for body in bodies]))
    parsed = parse(bodies, "error_type", "device_id", "temp_interior_c")
    for body, (error, *fields) in parsed.items():
        assert (
            None if error == "malformed_json" else tuple(fields)
        ) == reference_parse_reading(body), body
