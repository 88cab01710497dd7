"""Strictly typed JSON parsing and serialization.

Spark coerces the number 7 to "7" when it is read as a string. Fields that must keep their JSON
type are therefore read as ``VARIANT`` and extracted here. A missing field is a SQL null, while
a JSON null is a variant value.
"""


def json_text(variant: str) -> str:
    """Return the value if it is a JSON string, otherwise null."""
    return f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN CAST({variant} AS STRING) END"


def json_boolean(variant: str) -> str:
    """Return the value if it is a JSON boolean, otherwise null."""
    return f"CASE WHEN schema_of_variant({variant}) = 'BOOLEAN' THEN CAST({variant} AS BOOLEAN) END"


def json_number(variant: str) -> str:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return f"""CASE WHEN schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'
        THEN nanvl(CAST({variant} AS DOUBLE), NULL) END"""


def json_member(variant: str, field_name: str) -> str:
    """Extract a field, returning null if it is missing or the variant is not an object."""
    return f"""try_variant_get({variant}, '$["{field_name}"]')"""


def as_json(value: str) -> str:
    """Serialize a struct or array to JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
