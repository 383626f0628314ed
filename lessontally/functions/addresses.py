"""Parse and validate email address settings entered as JSON arrays or comma-separated strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lessontally.functions.text import strip

VALID = "valid"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def address_list(setting: Column) -> Column:
    """Parse an address setting into an array, or return null if the setting is null or empty.

    For a strict JSON array, string elements are unchanged and non-string elements become null.
    Any other input is parsed with ``split_comma_separated``.
    """
    items = F.when(_is_json_array(setting), _parse_json_strings(setting)).otherwise(
        split_comma_separated(setting)
    )
    return F.when(setting != "", items)


def split_comma_separated(setting: Column, drop_empty: bool = False) -> Column:
    """Split a setting on commas and trim whitespace from each item."""
    items = F.transform(F.split(setting, ","), strip)
    return F.array_remove(items, "") if drop_empty else items


def address_verdict(address: Column) -> Column:
    """Return ``valid`` if there is text before the last ``@`` and a dot after it, otherwise an error code."""
    domain = F.substring_index(address, "@", -1)
    return (
        F.when(address.isNull() | (address == ""), "empty")
        .when(~address.contains("@"), "no_at")
        .when(F.length(address) == F.length(domain) + 1, "no_local")
        .when(~domain.contains("."), "no_dot")
        .otherwise(VALID)
    )


def is_valid_address(address: Column) -> Column:
    """Check whether an email address is valid. The result is never null."""
    return address_verdict(address) == VALID


def _parse_json_array(text: Column) -> Column:
    return F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def _is_json_array(text: Column) -> Column:
    """Check whether the text is a single JSON array with no trailing content.

    Spark's parser ignores anything after the first value, so the text is parsed twice: wrapped in
    brackets and wrapped in braces. Trailing content can close one wrapper early, but not both.
    """
    wrapper_array = _parse_json_array(F.concat(F.lit("["), text, F.lit("]")))
    wrapper_keys = F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit("}")))
    return (
        text.rlike(r"\A[ \t\r\n]*\[")
        & (F.array_size(wrapper_array) == 1)
        & wrapper_keys.isNotNull()
    )


def _parse_json_strings(array_text: Column) -> Column:
    """Parse a JSON array, replacing non-string elements with null.

    Spark parses ``1`` and ``"1"`` to the same string. To distinguish them, parse a copy with a space
    inserted after every quote, so an element starts with a space if and only if it is a string.
    """
    padded_text = F.replace(array_text, F.lit('"'), F.lit('" '))
    return F.zip_with(
        _parse_json_array(array_text),
        _parse_json_array(padded_text),
        lambda element, padded_element: F.when(padded_element.startswith(" "), element),
    )
