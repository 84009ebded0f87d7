"""Strict JSON parsing and value extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark parses a number losslessly only if it has no exponent and at most this many digits.
_MAX_DECIMAL_PRECISION = 38
_INEXACT_NUMBER_PATTERN = f"[0-9](?:[eE][-+0-9]|[0-9.]{{{_MAX_DECIMAL_PRECISION}}})"
# Matches a string, an unquoted token with any colon that makes it a key, or a single character.
_JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\s:,\[\]{}]++(?:\s*+:)?|.'
_JSON_NUMBER_PATTERN = (
    r"^(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([-+]?0*[0-9]{1,3}))?\z"
)


def with_parsed_document(
    df: DataFrame, json_col: str, exact_numbers: bool = True
) -> DataFrame:
    """Parse `json_col` into a `document` variant column, null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the second
    element only if there is no trailing content.

    Args:
        exact_numbers: Preserve full numeric precision. Numbers over 38 digits become strings.
    """
    sentinel = F.xxhash64(json_col)
    payload = _normalize_json_numbers(json_col) if exact_numbers else json_col
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "long") == sentinel
    return (
        df.withColumn("_sealed", F.try_parse_json(wrapped_json))
        .withColumn(
            "document",
            F.when(is_single_value, F.try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_sealed")
    )


def json_value(parent: Column | str, key: str) -> Column:
    """Extract `key` as a variant, or null if it is missing or the parent is not an object."""
    return F.try_variant_get(parent, f'$["{key}"]', "variant")


def json_text(parent: Column | str, key: str) -> Column:
    """Extract `key` as a string: numbers as plain decimals, arrays and objects as JSON."""
    return F.try_variant_get(parent, f'$["{key}"]', "string")


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null or number."""
    schema = F.schema_of_variant(value)
    type_by_prefix = {
        "OBJ": "object",
        "ARR": "array",
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
    }
    type_by_prefix |= dict.fromkeys(("BIG", "DEC", "DOU"), "number")
    type_lookup = F.map_from_arrays(
        F.lit(list(type_by_prefix)), F.lit(list(type_by_prefix.values()))
    )
    return F.try_element_at(type_lookup, schema.substr(1, 3))


def explode_children(df: DataFrame, container: Column) -> DataFrame:
    """Explode a variant array or object into one row per child, with `key` and `value` columns.

    `key` is null for array elements. Scalars and nulls produce no rows.
    """
    children_df = df.sparkSession.tvf.variant_explode(F.col("_container").outer())
    return (
        df.withColumn("_container", container)
        .lateralJoin(children_df)
        .drop("_container", "pos")
    )


def _normalize_json_numbers(json_col: str) -> Column:
    """Rewrite numbers that would parse as doubles in plain notation. Few documents have any."""

    def expand_number(token: Column) -> Column:
        return F.when(
            token.rlike(_JSON_NUMBER_PATTERN), _to_plain_decimal(token)
        ).otherwise(token)

    def quote_oversized_number(token: Column) -> Column:
        exceeds_precision = token.rlike(_JSON_NUMBER_PATTERN) & (
            F.length(F.translate(token, "-.", "")) > _MAX_DECIMAL_PRECISION
        )
        return F.when(
            exceeds_precision, F.concat(F.lit('"'), token, F.lit('"'))
        ).otherwise(token)

    tokens = F.regexp_extract_all(json_col, F.lit(_JSON_TOKEN_PATTERN), 0)
    normalized_json = F.array_join(
        F.transform(F.transform(tokens, expand_number), quote_oversized_number), ""
    )
    return F.when(
        F.col(json_col).rlike(_INEXACT_NUMBER_PATTERN), normalized_json
    ).otherwise(F.col(json_col))


def _to_plain_decimal(number: Column) -> Column:
    """Convert a JSON number to plain decimal notation and strip redundant zeros."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _JSON_NUMBER_PATTERN, n) for n in range(1, 5)
    )
    shift = F.zeroifnull(exponent.try_cast("int"))
    padding = F.repeat(F.lit("0"), F.abs(shift) + 1)
    point_offset = F.length(padding) + F.length(integer_part) + shift
    padded = F.overlay(
        F.concat(padding, integer_part, fraction, padding),
        F.lit("."),
        point_offset + 1,
        0,
    )
    return F.concat(
        sign, F.regexp_replace(F.rtrim(padded, F.lit("0")), r"^0+(?=[0-9])|\.$", "")
    )
