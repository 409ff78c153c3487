"""Lenient decoding of topic records whose value is a UTF-8 JSON object.

Each value is parsed once, strictly. A field is then read as text and converted with
rules that turn bad input into NULL instead of failing the job: an integer field takes a
JSON integer or a string holding one, money takes a number rounded to two decimals, and
availability is the exact text ``True`` or ``False``. Of a repeated key the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: JSON kinds that a text field and an integer field take.
TEXT_KINDS = ("STRING",)
INTEGER_KINDS = ("BIGINT", "STRING")
#: Epoch milliseconds of the first and last instant between the years 1 and 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
TWO_DECIMALS_TEXT = r"^\s*[+-]?\d+(\.\d{1,2})?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value) -> Column:
    """The record value as text when it is valid UTF-8, else NULL."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parsed_object(text) -> Column:
    """The one JSON object that ``text`` holds, as the first element of a parsed list; else NULL.

    The parser stops after the first value, so the text is parsed as the first element of a list
    that ends in 0: anything behind the object would stand where that 0 has to be. Single
    quotes and raw control characters aren't accepted; repeated keys are where the session
    says so (see ``posada.session.DEFAULT_CONF``).
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(t.startswith("{") & t.endswith("}"), F.try_parse_json(F.concat(F.lit("["), t, F.lit(",0]"))))


def holds_object(parsed) -> Column:
    """True when ``parsed`` (see ``parsed_object``) is an object and nothing else (NULL gives False)."""
    second, third = F.try_variant_get(parsed, "$[1]", "int"), F.try_variant_get(parsed, "$[2]", "string")
    return F.coalesce((second == 0) & third.isNull(), F.lit(False))


def is_json_object(text) -> Column:
    """True when ``text`` holds exactly one JSON object (NULL input gives False)."""
    return holds_object(parsed_object(text))


def field_text(parsed, name: str, kinds: tuple[str, ...] = ()) -> Column:
    """Field ``name`` of a parsed object as text, NULL if absent or of a kind not among ``kinds`` (none: any)."""
    text = F.try_variant_get(parsed, f"$[0].{name}", "string")
    if kinds:
        text = F.when(F.schema_of_variant(F.try_variant_get(parsed, f"$[0].{name}", "variant")).isin(*kinds), text)
    return F.when(holds_object(parsed), text)


def instant_of_millis(millis) -> Column:
    """UTC instant of epoch milliseconds; NULL outside the years 1 to 9999."""
    return F.when(_col(millis).between(FIRST_MILLIS, LAST_MILLIS), F.timestamp_millis(_col(millis)))


def as_long(text) -> Column:
    """Integer held by the text (JSON integer or quoted integer), else NULL."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("bigint"))


def as_int(text) -> Column:
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), F.trim(t).try_cast("int"))


def as_money(text) -> Column:
    """Number held by the text rounded half-up to two decimals, else NULL."""
    return F.trim(_col(text)).try_cast("decimal(10,2)")


def as_money_two_decimals(text) -> Column:
    """Number with at most two decimals held by the text, else NULL."""
    t = _col(text)
    return F.when(t.rlike(TWO_DECIMALS_TEXT), F.trim(t).try_cast("decimal(10,2)"))


def as_flag(text) -> Column:
    """``True``/``False`` exactly as written by the catalogue export; anything else is NULL."""
    t = _col(text)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))
