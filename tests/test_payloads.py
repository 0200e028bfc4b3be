"""Tests that Spark parses response bodies like Python's JSON parser. All bodies are synthetic, many malformed."""

import json
import math
import random
import re
from datetime import date

import pytest

from quartermill.operators import replies
from quartermill.plans.replies import audit_profile_fields
from quartermill.schemas import METRIC_COLUMNS, METRIC_KEYS, RESPONSES_SCHEMA
from tests.support.awkward_tables import (
    MALFORMED_BODIES,
    EDGE_CASE_METRIC_BODIES,
    EDGE_CASE_PROFILE_BODIES,
)
from tests.support.comparison import collect_sorted_tuples
from tests.support.made_up import (
    make_timestamp,
    make_dataframe,
    make_metric_body,
    write_tables,
)

JSON_VALUES = [
    "null",
    "true",
    "0",
    "-7",
    "1.5",
    "1E-5",
    "1e400",
    "12345678901234567890123",
    "NaN",
    "-Infinity",
    "[]",
    "{}",
]
JSON_STRINGS = [
    '""',
    '"N/A"',
    '"1.5"',
    '"NaN"',
    '"2024"',
    '"[1]"',
    '"\\u00e9\\n"',
    '"2024-02-30"',
    '"2024-03-31\\n"',
]
DATE_FORMAT_VARIANTS = ['"2024-03-01"', '"2024-3-01"', '"2024-03-1"', '"2024-3-1"']
DATES = [*DATE_FORMAT_VARIANTS, '"2024-12-31"', '"0001-01-01"', '"2024\\u002d06-30"']

# Invalid bodies that a lenient parser would accept as a single JSON object, plus valid bodies that resemble them.
_VALID_BODY = (
    '{"name":"X","series":{"quarterly":{"eps":[{"period":"2024-03-31","v":1}]}}}'
)
ADVERSARIAL_BODIES = [
    *(
        _VALID_BODY + suffix
        for suffix in (
            '],"more":[{"a":1}',
            ',"more":{}',
            ",1]",
            "}",
            " }",
            ',"body_seal":1}',
            " \r\n\t",
        )
    ),
    *(
        _VALID_BODY.replace(":1}", f":{value}}}")
        for value in ("+INF", "-INF", "INF", "+Infinity")
    ),
    *(
        _VALID_BODY.replace(":1}", f":{value}}}")
        for value in ('"-INF"', '"\\" +Infinity"')
    ),
    *(
        _VALID_BODY[:-1] + suffix
        for suffix in (
            "",
            ",}",
            ',"body_seal":1}',
            ',"mismatch":"x"}',
            ',"body_seal":1} {}',
        )
    ),
    *(f"[{_VALID_BODY}", f"\n {_VALID_BODY}", "{ }"),
]


def _generate_json_object(rng: random.Random, field_generators: dict) -> str:
    """Generate a JSON object string whose fields are occasionally missing, duplicated or of the wrong type."""
    keys = [
        key
        for key in field_generators
        for _ in range(rng.choices([0, 1, 2], [1, 20, 1])[0])
    ]
    rng.shuffle(keys)
    values = (
        (
            field_generators[key]()
            if rng.random() > 0.04
            else rng.choice(JSON_VALUES + JSON_STRINGS)
        )
        for key in keys
    )
    return (
        "{"
        + rng.choice([",", " ,\n"]).join(
            f'"{key}":{value}' for key, value in zip(keys, values)
        )
        + "}"
    )


def _maybe_corrupt(rng: random.Random, body: str) -> str:
    offset = rng.randrange(len(body))
    variants = [
        body[:offset],
        body[:offset] + body[offset + 1 :],
        body + body,
        body + "]",
        f"{body},1",
        body.replace('"', "'"),
    ]
    return rng.choice(variants) if rng.random() < 0.15 else body


def _generate_metric_bodies() -> list[str | None]:
    rng = random.Random(1)

    def generate_point() -> str:
        if rng.random() < 0.01:
            return rng.choice(JSON_VALUES + JSON_STRINGS)
        return _generate_json_object(
            rng,
            {
                "period": lambda: rng.choice(DATES),
                "v": lambda: repr(rng.uniform(-9, 9)),
            },
        )

    def generate_metrics() -> str:
        keys = [*METRIC_KEYS.values(), "EPS"]
        return _generate_json_object(
            rng,
            dict.fromkeys(
                keys,
                lambda: f"[{','.join(generate_point() for _ in range(rng.randrange(4)))}]",
            ),
        )

    def generate_series() -> str:
        return _generate_json_object(
            rng, {"annual": generate_metrics, "quarterly": generate_metrics}
        )

    bodies = (
        _generate_json_object(rng, {"series": generate_series}) for _ in range(2000)
    )
    return [
        *(_maybe_corrupt(rng, body) for body in bodies),
        *EDGE_CASE_METRIC_BODIES,
        *MALFORMED_BODIES,
        *ADVERSARIAL_BODIES,
    ]


def _generate_profile_bodies() -> list[str | None]:
    rng = random.Random(2)
    field_generators = dict.fromkeys(
        ["name", "industry", "marketCapitalization", "NAME"],
        lambda: rng.choice(JSON_VALUES + JSON_STRINGS),
    )
    bodies = (
        _maybe_corrupt(rng, _generate_json_object(rng, field_generators))
        for _ in range(1000)
    )
    return [*bodies, *EDGE_CASE_PROFILE_BODIES, *MALFORMED_BODIES, *ADVERSARIAL_BODIES]


METRIC_BODIES = _generate_metric_bodies()
PROFILE_BODIES = _generate_profile_bodies()


def _make_responses_df(spark, bodies):
    return make_dataframe(
        spark,
        RESPONSES_SCHEMA,
        [
            (index, "A", make_timestamp(), 200, body)
            for index, body in enumerate(bodies)
        ],
    )


def _parse_json(body: str | None) -> object:
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def _parse_string(value: object) -> str | None:
    return value if isinstance(value, str) else None


def _parse_number(value: object) -> float | None:
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def _parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def _get_rejection_reason(body: str | None) -> str | None:
    node = _parse_json(body)
    for key, reason in (
        ("series", "malformed"),
        ("quarterly", "no_series"),
        (None, "no_quarterly"),
    ):
        if not isinstance(node, dict):
            return reason
        node = node.get(key) if key else node
    return (
        None
        if all(isinstance(points, list) for points in node.values())
        else "bad_metric"
    )


def _extract_valid_points():
    """Yield the response ID of each valid body and its (period text, value) pairs, keyed by metric."""
    for index, body in enumerate(METRIC_BODIES):
        if _get_rejection_reason(body) is None:
            metrics = _parse_json(body)["series"]["quarterly"]
            points_by_metric = {
                key: [
                    point if isinstance(point, dict) else {} for point in metrics[key]
                ]
                for key in metrics
            }
            yield index, {
                key: [
                    (_parse_string(p.get("period")), _parse_number(p.get("v")))
                    for p in points_by_metric[key]
                ]
                for key in metrics
            }


@pytest.mark.parametrize(
    "decode", [replies.decode_outlines, replies.decode_points, replies.decode_offers]
)
def test_rejection_reasons_match_python_parser(spark, decode):
    expected = list(enumerate(map(_get_rejection_reason, METRIC_BODIES)))
    assert {reason for _, reason in expected} == {
        None,
        "malformed",
        "no_series",
        "no_quarterly",
        "bad_metric",
    }
    assert (
        collect_sorted_tuples(
            decode(_make_responses_df(spark, METRIC_BODIES)), "response_id", "reason"
        )
        == expected
    )


def test_metric_points_match_python_parser(spark):
    expected = {
        (index, key, position, text, _parse_date(text), v)
        for index, metrics in _extract_valid_points()
        for key, points in metrics.items()
        for position, (text, v) in enumerate(points)
    }
    actual_df = replies.explode_metric_points(
        replies.decode_points(_make_responses_df(spark, METRIC_BODIES))
    )
    assert (
        set(collect_sorted_tuples(actual_df.drop("symbol", "fetched_at"))) == expected
    )


def test_candidates_and_invalid_periods_match_python_parser(spark):
    candidates, invalid_periods = {}, set()
    for index, metrics in _extract_valid_points():
        first_values = [
            dict(reversed(metrics.get(METRIC_KEYS[name], [])))
            for name in METRIC_COLUMNS
        ]
        eps_points = metrics.get("eps", [])
        invalid_periods |= {
            (index, position, text, v)
            for position, (text, v) in enumerate(eps_points)
            if not _parse_date(text)
        }
        for text in sorted(filter(_parse_date, dict(eps_points)), reverse=True):
            candidates[index, _parse_date(text)] = tuple(
                values.get(text) for values in first_values
            )
    decoded_df = replies.decode_offers(_make_responses_df(spark, METRIC_BODIES))
    actual = collect_sorted_tuples(
        replies.extract_candidates(decoded_df), "response_id", "period", *METRIC_COLUMNS
    )
    assert actual == [key + candidates[key] for key in sorted(candidates)]
    assert (
        set(
            collect_sorted_tuples(
                replies.bad_periods(decoded_df).drop("symbol", "reason")
            )
        )
        == invalid_periods
    )


def test_profiles_match_python_parser(spark):
    expected = [
        (
            index,
            _parse_string(profile["name"]),
            _parse_string(profile.get("industry")),
            _parse_number(profile.get("marketCapitalization")),
        )
        for index, profile in enumerate(map(_parse_json, PROFILE_BODIES))
        if isinstance(profile, dict) and "name" in profile
    ]
    actual_df = replies.extract_profiles(
        replies.decode_profiles(_make_responses_df(spark, PROFILE_BODIES))
    )
    assert (
        collect_sorted_tuples(actual_df, "response_id", "name", "sector", "market_cap")
        == expected
    )


@pytest.mark.parametrize("key", ["NAME", "name", "it's `odd`"])
def test_industry_key_accepts_any_field_name(spark, key):
    bodies = [*PROFILE_BODIES[:200], json.dumps({"name": "X", key: "Tools"})]
    valid_profiles = [
        profile
        for profile in map(_parse_json, bodies)
        if isinstance(profile, dict) and "name" in profile
    ]
    actual = collect_sorted_tuples(
        replies.extract_profiles(
            replies.decode_profiles(_make_responses_df(spark, bodies), key)
        ),
        "response_id",
        "sector",
    )
    assert [sector for _, sector in actual] == [
        _parse_string(profile.get(key)) for profile in valid_profiles
    ]


def test_audit_counts_fields_by_type_and_warns_on_missing_field(
    spark, tmp_path, caplog
):
    def get_type_code(value: object) -> int:
        return (
            0
            if value is None
            else (
                1
                if isinstance(value, str)
                else 2 if _parse_number(value) is not None else 3
            )
        )

    rows = [
        (index, "A", make_timestamp(index), 200, body)
        for index, body in enumerate(PROFILE_BODIES)
    ]
    profiles = {
        make_timestamp(index): _parse_json(body)
        for index, *_, body in rows
        if isinstance(_parse_json(body), dict)
    }
    loaded_fields = {"name", "marketCapitalization", "branch"}
    expected = []
    for field in sorted(loaded_fields.union(*profiles.values())):
        type_codes = {
            fetched_at: get_type_code(fields[field])
            for fetched_at, fields in profiles.items()
            if field in fields
        }
        counts = len(profiles) - len(type_codes), *map(
            list(type_codes.values()).count, range(4)
        )
        expected.append(
            (
                field,
                field in loaded_fields,
                *counts,
                min(type_codes, default=None),
                max(type_codes, default=None),
            )
        )
    data_dir = write_tables(
        tmp_path,
        profile_responses=[
            *rows,
            *rows[:50],
            (-1, "A", make_timestamp(), 500, '{"branch":1}'),
        ],
    )
    assert (
        collect_sorted_tuples(
            audit_profile_fields(spark, data_dir, industry_key="branch")
        )
        == expected
    )
    assert "'branch', which no reply has" in caplog.text


def test_large_response_is_not_truncated(spark):
    points = [(date.fromordinal(650_000 + day), day) for day in range(60_000)]
    body = make_metric_body(eps=points + points[:1], netMargin=points[::-1])
    candidates_df = replies.extract_candidates(
        replies.decode_offers(_make_responses_df(spark, [body]))
    )
    assert candidates_df.filter("eps = net_margin").count() == len(points)
