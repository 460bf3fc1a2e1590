"""Strict JSON read by Spark with the type of each value kept apart from its text.

A ``map<string,string>`` holds every value as text, so the string ``"true"`` and the boolean look the same
there. Where the type matters, the same JSON is also read with that type: Spark gives NULL for any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bopages.functions import arrays as A

# Strict JSON: no single quotes, no NaN/Infinity, no unquoted names, no leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}
TEXTS = "map<string,string>"


def strict(raw: Column, ddl: str) -> Column:
    """Strict JSON text as the given type; NULL if it is broken, and for single fields of another type."""
    return F.from_json(raw, ddl, STRICT_JSON)


def elements(array: Column) -> Column:
    """Elements of the text of a JSON array: (text, is_object) each."""
    typed = F.transform(strict(array, "array<variant>"), lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    # A variant can't hold an object that repeats a key; such arrays go by their elements' first character.
    def paired(texts: Column) -> Column:
        guessed = F.transform(texts, lambda t: F.coalesce(t.startswith("{"), F.lit(False)))
        return F.zip_with(
            texts, F.coalesce(typed, guessed), lambda t, o: F.struct(t.alias("text"), F.coalesce(o, F.lit(False)).alias("is_object"))
        )

    return A.once(strict(array, "array<string>"), paired)


def field_elements(raw: Column, name: str) -> Column:
    """As ``elements``, for the array under a key of an object; NULL if the key holds anything else."""
    is_array = strict(raw, f"struct<{name}:array<string>>")[name].isNotNull()
    return F.when(is_array, elements(F.try_element_at(strict(raw, TEXTS), F.lit(name))))
