"""Parse response bodies with Spark's JSON reader.

A body is valid only if it is exactly one JSON object. Unquoted NaN and Infinity are accepted, duplicate keys resolve to
the last value, and values are never coerced: ``"1.5"`` is not a number and ``2024`` is not a string.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from quartermill.functions.expressions import let, struct_of, text
from quartermill.functions.numbers import finite
from quartermill.schemas import MARKET_CAP_KEY, NAME_KEY

_OPTIONS = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'mismatch')"

# Matches a number, NaN, boolean, array or object that was coerced into a string field.
_NON_STRING_PATTERN = r'^(?![0-9]{4}-)(?:[\[{"]|[-+.\w]+$)'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


class _ParseSpec(NamedTuple):
    """The schema of a metric's data points and the transformation to apply to the parsed metrics map."""

    point_type: str
    result: Callable[[str], str]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys when parsing variants in this session. Spark has no per-call option for this."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def top_level_fields(body: str) -> str:
    """Parse the body into a map of top-level keys to variants, or null if it is not a JSON object."""
    return f"try_cast({_parse_single_variant(body)} AS map<string, variant>)"


def json_type(value: str) -> str:
    """Classify a variant as a JSON ``null``, a ``string``, a finite ``number`` or ``other``."""
    return f"""CASE WHEN schema_of_variant({value}) = 'VOID' THEN 'null'
                    WHEN {_variant_to_string(value)} IS NOT NULL THEN 'string'
                    WHEN {finite(_variant_to_double(value))} IS NOT NULL THEN 'number'
                    ELSE 'other' END"""


def parse_profile(body: str, industry_key: str) -> str:
    """Parse a profile into a struct of ``problem`` (null if valid), ``name``, ``industry`` and ``market_cap``."""
    name, industry, market_cap = (
        f"profile[{text(key)}]" for key in (NAME_KEY, industry_key, MARKET_CAP_KEY)
    )
    profile_struct = struct_of(
        problem=f"CASE WHEN profile IS NULL THEN 'malformed' WHEN {name} IS NULL THEN 'no_name' END",
        name=_variant_to_string(name),
        industry=_variant_to_string(industry),
        market_cap=let("cap", _variant_to_double(market_cap), finite("cap")),
    )
    return let("profile", top_level_fields(body), profile_struct)


def parse_series_keys(body: str, period_type: str) -> str:
    """Parse like ``parse_series``, but return only the array of keys in ``metrics``, which is about twice as fast."""

    def get_keys(metrics: str) -> str:
        return f"map_keys({metrics})"

    return _parse_series_with_fallback(
        body,
        period_type,
        _ParseSpec("struct<>", get_keys),
        _ParseSpec("struct<>", get_keys),
        lambda metrics: "false",
    )


def parse_series(body: str, period_type: str, strict_key: str | None = None) -> str:
    """Parse ``series.<period_type>`` into a struct of ``problem`` (null for a valid response) and ``metrics``.

    ``metrics`` maps each key to its array of ``(period, v)`` points, or to null if the value is not an array.
    Non-string periods become null. With ``strict_key``, this is guaranteed only for that metric; in other metrics such
    a period may appear as its JSON text, which never parses as a date.
    """

    def has_coerced_period(metrics: str) -> str:
        points = (
            f"{metrics}['{strict_key}']"
            if strict_key
            else f"flatten(map_values({metrics}))"
        )
        return f"exists({points}, point -> point.period RLIKE r'{_NON_STRING_PATTERN}')"

    def cast_variant_points(metrics: str) -> str:
        point = struct_of(
            period=_variant_to_string("point.period"), v=_variant_to_double("point.v")
        )
        return f"transform_values({metrics}, (metric, points) -> transform(points, point -> {point}))"

    typed_spec = _ParseSpec("struct<period string, v double>", lambda metrics: metrics)
    fallback_spec = _ParseSpec("struct<period variant, v variant>", cast_variant_points)
    return _parse_series_with_fallback(
        body, period_type, typed_spec, fallback_spec, has_coerced_period
    )


def _parse_series_with_fallback(
    body: str,
    period_type: str,
    typed_spec: _ParseSpec,
    fallback_spec: _ParseSpec,
    may_be_coerced: Callable[[str], str],
) -> str:
    """Parse a metrics body in one typed pass if it matches the expected schema, as most do.

    The rest fall back to variant parsing, which preserves every value's JSON type but costs about three times as much.
    """
    metrics = f"reply.series.{period_type}"
    error_reason = f"""CASE WHEN reply IS NULL THEN 'malformed'
                       WHEN reply.series IS NULL THEN 'no_series'
                       WHEN {metrics} IS NULL THEN 'no_{period_type}'
                       WHEN exists(map_values({metrics}), points -> points IS NULL) THEN 'bad_metric' END"""

    def build_schema(spec: _ParseSpec) -> str:
        return f"series struct<{period_type} map<string, array<{spec.point_type}>>>"

    def build_result(spec: _ParseSpec) -> str:
        return struct_of(problem=error_reason, metrics=spec.result(metrics))

    needs_fallback = f"reply IS NULL OR size(array_distinct(map_keys({metrics}))) < size({metrics}) OR {may_be_coerced(metrics)}"
    fallback_result = let(
        "reply",
        f"try_cast({_parse_single_variant(body)} AS struct<{build_schema(fallback_spec)}>)",
        build_result(fallback_spec),
    )
    return let(
        "reply",
        _parse_single_object(body, build_schema(typed_spec)),
        f"if({needs_fallback}, {fallback_result}, {build_result(typed_spec)})",
    )


def _parse_single_object(body: str, schema: str) -> str:
    """Parse the body into a struct, or null unless it is exactly one non-empty JSON object that matches ``schema``.

    ``from_json`` ignores trailing content after the first value. To detect it, the body's own hash, which the body
    cannot contain, is inserted as a sentinel field before the last brace. The sentinel is parsed only if the object
    spans the entire body.
    """
    trimmed = (
        rf"binary(trim(TRAILING ' \t\r\n' FROM {_reject_nonstandard_infinity(body)}))"
    )
    without_closing_brace = let(
        "bytes",
        trimmed,
        "if(substring(bytes, -1) = binary('}'), left(bytes, length(bytes) - 1), NULL)",
    )
    with_sentinel = f"""concat(string({without_closing_brace}), ',"body_seal":', string(xxhash64({body})), '}}')"""
    parsed = f"from_json({with_sentinel}, '{schema}, body_seal bigint, mismatch string', {_OPTIONS})"
    return let(
        "parsed",
        parsed,
        f"if(parsed.body_seal = xxhash64({body}) AND parsed.mismatch IS NULL, parsed, NULL)",
    )


def _parse_single_variant(body: str) -> str:
    """Parse the body as a variant, or null unless it is exactly one JSON value.

    To detect trailing content, the body is wrapped in an array with its hash appended as a sentinel element.
    """
    with_sentinel = f"concat('[', {_reject_nonstandard_infinity(body)}, ',', string(xxhash64({body})), ']')"
    is_valid = (
        f"size(parsed) = 2 AND try_cast(get(parsed, 1) AS bigint) = xxhash64({body})"
    )
    return let(
        "parsed",
        f"from_json({with_sentinel}, 'array<variant>', {_OPTIONS})",
        f"if({is_valid}, parsed[0], NULL)",
    )


def _reject_nonstandard_infinity(body: str) -> str:
    """Return the body, or null if it has an unquoted ``+INF``, ``-INF`` or ``+Infinity``, which Spark would accept."""

    def has_nonstandard_infinity(content: str) -> str:
        return f"(contains({content}, 'INF') OR contains({content}, '+Inf'))"

    without_strings = f"regexp_replace({body}, r'{_JSON_STRING}', '')"
    return f"if({has_nonstandard_infinity(body)} AND {has_nonstandard_infinity(without_strings)}, NULL, {body})"


def _variant_to_string(value: str) -> str:
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def _variant_to_double(value: str) -> str:
    return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS double))"
