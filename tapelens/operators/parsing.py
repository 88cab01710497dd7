"""Strict parsing of untrusted JSON columns, without redundant re-parsing."""

from pyspark.sql import DataFrame

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'troubled')"
)


def with_json_object(
    df: DataFrame, json_col: str, schema_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null if not exactly one JSON object.

    A field of the wrong type becomes null without affecting other fields. Unquoted NaN and
    Infinity (with either sign) are accepted. Plain ``from_json`` is too lenient in two ways:

    * It ignores content after the first value, so it accepts ``{} and so on``. The input is
      therefore wrapped in an array, between two sentinel objects containing its hash. They are the
      first and third elements only if the input was exactly one value. Input that closes the array
      and opens another loses a sentinel and cannot forge it, as it cannot contain its own hash.
    * It recovers from malformed syntax inside a field just as it does from a type mismatch. The few
      records that needed recovery are re-parsed without the requested fields, where it cannot recover.

    Args:
        json_col: The column of JSON strings.
        schema_ddl: The fields to read, as DDL such as ``"symbol VARIANT, close DOUBLE"``.
    """
    sentinel = """concat('{"_mark":"', mark, '"}')"""
    wrapped = (
        f"""concat('{{"row":[', {sentinel}, ',', {json_col}, ',', {sentinel}, ']}}')"""
    )

    def parse_expr(fields: str) -> str:
        return f"from_json({wrapped}, 'row ARRAY<STRUCT<{fields}>>, troubled STRING', {_JSON_OPTIONS})"

    def has_sentinels(result: str) -> str:
        return (
            f"get({result}.row, 0)._mark = mark AND get({result}.row, 2)._mark = mark"
        )

    is_well_formed = f"exists(array({parse_expr('_mark STRING')}), plain -> {has_sentinels('plain')})"
    is_valid = (
        f"{has_sentinels('found')} AND (found.troubled IS NULL OR {is_well_formed})"
    )
    validated_expr = f"""transform(array(md5({json_col})), mark -> transform(
        array({parse_expr(f"{schema_ddl}, _mark STRING")}),
        found -> IF({is_valid}, get(found.row, 1), NULL))[0])"""
    # The generator blocks predicate pushdown. With a plain projection, filters would be pushed
    # down and each predicate would re-parse the JSON.
    return df.selectExpr("*", f"explode({validated_expr}) AS {output_col}")
