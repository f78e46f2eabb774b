"""Column expressions that decode event payloads and convert their fields.

A payload is UTF-8 JSON text holding one object with six event fields.  It
is parsed once per message, on the executors, into a ``map<string,variant>``
with Spark's JSON reader.  The variant keeps each value's JSON type, so we
can tell a string ``"12"`` from a number ``12``, an absent key from a JSON
``null``, and ``true`` from ``"true"``.  The typed rules then turn each
field into the raw table's types, or name the reason the message is refused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.timefns import parse_local_iso

# The six event fields a payload carries, in the producer's order.
EVENT_FIELDS = ("transaction_id", "user_id", "amount", "currency", "status", "event_time")

# Strict JSON as the producer writes it: no single quotes, unquoted names or
# leading zeros.  NaN and Infinity tokens still parse, so that a non-finite
# amount is reported as a bad value rather than a broken payload.
JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "true",
}

# Value kinds derived from the variant type of a field.
ABSENT, NULL, STRING, BOOL, INT, FLOAT, OTHER = "absent", "null", "string", "bool", "int", "float", "other"

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_TEXT = r"^\s*[+-]?\d+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Pieces of JSON text.  Every loop over several pieces is possessive: the matcher then takes them one
# after the other, where it would otherwise recurse once for each and end the executor on a long payload.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR = "(?:" + _STRING + r'|[^\s,:\[\]{}"]++)'
_FLAT = r"[\[{](?:" + _SCALAR + r"|[\s,:]++)*+[\]}]"
_VALUE = "(?:" + _SCALAR + "|" + _FLAT + r"|[\[{](?:" + _SCALAR + r"|[\s,:]++|" + _FLAT + r")*+[\]}])"
_TOKEN = _STRING + r'|[\[\]{}:,]|\s++|[^\s,:\[\]{}"]++'

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
AMOUNT_LIMIT = 100000000  # NUMERIC(10,2): the absolute amount must stay below this


def payload_text(payload: Column) -> Column:
    """The payload as a string when it is valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(payload), payload.cast("string"))


def parse_object(text: Column) -> Column:
    """Top-level JSON object as ``map<string,variant>``; null for anything that is not exactly one object.

    Spark's reader stops after the first value, so the text is read as the
    first element of an array, which a known second element must close.  Text
    without a closing bracket cannot end the array itself; for other text the
    key is its own digest, which it cannot hold.
    """
    end = F.when(F.contains(text, F.lit("]")), F.sha2(text.cast("binary"), 256)).otherwise(F.lit("end"))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"'), end, F.lit('":1}]')), "array<map<string,variant>>", JSON_OPTIONS)
    whole = (F.size(parsed) == 2) & parsed[0].isNotNull() & F.map_contains_key(parsed[1], end)
    return F.when(whole, parsed[0])


def _key(name: str) -> str:
    """Pattern of a field's name in JSON text, where any character may be written as an escape."""
    return '"' + "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) + '"'


def member_text(text: str, name: str) -> Column:
    """The value of a top-level member exactly as the JSON text writes it; the last one if the name is repeated.

    The column ``text`` must hold one valid object with such a member.  One
    pass of a pattern finds it if no value is nested more than two deep;
    other texts are cut into tokens, and the member is found by counting
    brackets: it lies between a colon and the next comma or bracket outside of
    other values.
    """
    members = (
        r"^\s*+\{(?:\s*+(?:" + _key(name) + r"\s*+:\s*+(" + _VALUE + ")|" + _STRING + r"\s*+:\s*+" + _VALUE + r")\s*+,?+)*+\s*+\}\s*+$"
    )
    tokens = f"regexp_extract_all({text}, r'{_TOKEN}', 0)"
    ends = "s.depth = 1 and t in (',', '}')"
    return F.expr(f"""coalesce(nullif(regexp_extract({text}, r'{members}', 1), ''), aggregate(
        {tokens},
        named_struct('at', 1, 'depth', 0, 'named', false, 'open', 0, 'start', 0, 'size', 0),
        (s, t) -> named_struct(
            'at', s.at + 1,
            'depth', s.depth + case when t in ('{{', '[') then 1 when t in ('}}', ']') then -1 else 0 end,
            'named', if(s.depth = 1 and startswith(t, '"'), rlike(t, r'^{_key(name)}$'), s.named),
            'open', case when s.depth = 1 and t = ':' and s.named then s.at + 1 when {ends} then 0 else s.open end,
            'start', if({ends} and s.open > 0, s.open, s.start),
            'size', if({ends} and s.open > 0, s.at - s.open, s.size)
        ),
        s -> btrim(array_join(slice({tokens}, s.start, s.size), ''), ' \\t\\r\\n')
    ))""")


@dataclass(frozen=True)
class FieldValue:
    """Kind and text of one event field, plus the variant it came from."""

    kind: Column
    text: Column
    value: Column


def field_parts(obj: Column, name: str) -> dict[str, Column]:
    """Columns that are computed once per field: presence, variant value, variant type name and plain text."""
    place = F.array_position(F.reverse(F.map_keys(obj)), F.lit(name))  # of a repeated key, the last counts
    value = F.get(F.map_values(obj), (F.size(obj) - place).cast("int"))
    return {"present": place > 0, "value": value, "vtype": F.schema_of_variant(value), "as_text": value.cast("string")}


def field_value(
    text: str, name: str, present: Column, value: Column, vtype: Column, as_text: Column, as_written: bool = True
) -> FieldValue:
    """Classify a top-level field of a parsed payload and render it as text.

    Takes the name of the payload's text column and the columns of ``field_parts``.  Strings give their unescaped
    content, numbers, objects and arrays their JSON text as written, booleans
    ``true``/``false``.  Where only the value of a number counts, ``as_written=False`` saves the
    search for its text: a decimal number may then lack closing zeros.
    """
    kind = (
        F.when(~present, F.lit(ABSENT))
        .when(vtype == "VOID", F.lit(NULL))
        .when(vtype == "STRING", F.lit(STRING))
        .when(vtype == "BOOLEAN", F.lit(BOOL))
        .when(vtype.isin(*_INT_TYPES), F.lit(INT))
        .when(vtype.isin("DOUBLE", "FLOAT") | vtype.startswith("DECIMAL"), F.lit(FLOAT))
        .otherwise(F.lit(OTHER))
    )
    # Spark re-formats numbers and containers (1.50 becomes 1.5, -0 becomes 0), so their text is taken from the payload.
    written = value.isNotNull() & (kind.isin(FLOAT, OTHER) | ((kind == INT) & (as_text == "0")))
    if not as_written:
        written = value.isNotNull() & kind.isin(FLOAT, OTHER) & ~vtype.startswith("DECIMAL")
    rendered = (
        F.when(kind.isin(ABSENT, NULL), F.lit(None).cast("string")).when(written, member_text(text, name)).otherwise(as_text)
    )
    return FieldValue(kind=kind, text=rendered, value=value)


@dataclass(frozen=True)
class Converted:
    """A converted field: whether it has a bad type or breaks a limit, and its value, which counts if neither is so."""

    value: Column
    bad: Column
    out_of_range: Column


def _finite(value: Column) -> Column:
    return F.abs(value.try_cast("double")) < F.lit(float("inf"))  # NaN is above infinity


@dataclass(frozen=True)
class Number:
    """The number that a field holds, before its limits are checked, and whether the field has a bad type."""

    value: Column
    bad: Column


def read_integer(kind: Column, text: Column, value: Column) -> Number:
    """Integer conversion of an id field.

    JSON integers are taken as they are, other numbers are truncated toward
    zero, ``true``/``false`` give 1/0 and a string of an optional sign and
    digits gives that integer.  Anything else is a bad type.
    """
    dec = text.try_cast("decimal(38,18)")
    truncated = F.when(dec >= 0, F.floor(dec)).otherwise(F.ceil(dec)).cast("decimal(38,0)")
    num = (
        F.when(kind == INT, text.try_cast("decimal(38,0)"))
        .when(kind == FLOAT, truncated)
        .when(kind == BOOL, F.when(text == "true", F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,0)"))
        .when(kind == STRING, F.regexp_replace(text, r"\s", "").try_cast("decimal(38,0)"))
    )
    bad = (
        kind.isin(NULL, OTHER)
        | ((kind == FLOAT) & ~_finite(value))
        | ((kind == STRING) & ~text.rlike(_INT_TEXT))
    )
    return Number(value=num, bad=bad)


def to_integer(number: Number, lo: int, hi: int) -> Converted:
    """An id within its column's limits; values outside ``[lo, hi]`` break them."""
    out_of_range = ~number.bad & (number.value.isNull() | (number.value < F.lit(lo)) | (number.value > F.lit(hi)))
    return Converted(value=number.value.try_cast("bigint"), bad=number.bad, out_of_range=out_of_range)


def read_amount(kind: Column, text: Column, value: Column) -> Number:
    """Amount in cents: a JSON number, or a string holding one, rounded half away from zero.

    ``true`` gives 1.00.  Text that is not a number, NaN and infinity are bad types.
    """
    numeric = kind.isin(INT, FLOAT) | ((kind == STRING) & text.rlike(_NUMBER_TEXT))
    cents = (
        F.when(kind.isin(INT, FLOAT), text.try_cast("decimal(38,2)"))
        .when(kind == STRING, F.regexp_replace(text, r"\s", "").try_cast("decimal(38,2)"))
        .when(kind == BOOL, F.when(text == "true", F.lit(1)).otherwise(F.lit(0)).cast("decimal(38,2)"))
    )
    bad = ~(numeric | (kind == BOOL)) | ((kind == FLOAT) & ~_finite(value))
    return Number(value=cents, bad=bad)


def to_amount(number: Number) -> Converted:
    """An amount within its column's limits: absolute values from 100,000,000 on break them."""
    out_of_range = ~number.bad & (number.value.isNull() | (F.abs(number.value) >= F.lit(AMOUNT_LIMIT)))
    return Converted(value=number.value.try_cast("decimal(10,2)"), bad=number.bad, out_of_range=out_of_range)


def status_value(f: FieldValue) -> Column:
    """Status text; absent, null, empty, zero and false become ``UNKNOWN``."""
    falsy = (
        f.kind.isin(ABSENT, NULL)
        | ((f.kind == STRING) & (f.text == ""))
        | ((f.kind == BOOL) & (f.text == "false"))
        | (f.kind.isin(INT, FLOAT) & (f.value.try_cast("double") == 0))
    )
    return F.when(falsy, F.lit("UNKNOWN")).otherwise(f.text)


def currency_value(f: FieldValue) -> Column:
    """Currency text; an absent key gives ``EUR`` and a JSON null stays null."""
    return F.when(f.kind == ABSENT, F.lit("EUR")).otherwise(f.text)


def event_time_value(f: FieldValue) -> Column:
    """Event time parsed from ISO local text; null when it must be repaired."""
    return F.when(f.kind == STRING, parse_local_iso(f.text))
