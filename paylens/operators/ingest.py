"""Ingest: topic messages to typed raw transaction rows and rejects.

Every step is a column expression over the message table, so the whole
ingest is one narrow stage per input split: no shuffle, no Python.  The same
functions run on a static dump of the topic and on a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import payload as P
from paylens.functions.timefns import seconds_between
from paylens.schemas import MESSAGE_KEY, RAW_FIELDS

# Reject reasons, in the order they are tested; the first that applies wins.
MALFORMED, MISSING, BAD_TYPE, CONSTRAINT = "malformed", "missing", "bad_type", "constraint"
REJECT_REASONS = (MALFORMED, MISSING, BAD_TYPE, CONSTRAINT)

# Seconds of delay above which the loader flags an event late at ingest.
INGEST_LATE_SECONDS = 60

# Changes a decoded field before it is checked.
Correction = Callable[[P.FieldValue], P.FieldValue]


def _decoded(messages: DataFrame, keep: list[str], by_value: tuple[str, ...] = ()) -> DataFrame:
    """Parse each payload once and expose the six fields as kind/text/variant columns.

    The text of the fields ``by_value`` need not be as written if it is a number.
    """
    parsed = messages.select(
        *keep,
        P.payload_text(F.col("payload")).alias("_text"),
    ).select(*keep, "_text", P.parse_object(F.col("_text")).alias("_obj"))
    parts = []
    for name in P.EVENT_FIELDS:
        parts += [c.alias(f"_{part}_{name}") for part, c in P.field_parts(F.col("_obj"), name).items()]
    staged = parsed.select(*keep, "_text", "_obj", *parts)
    cols = []
    for name in P.EVENT_FIELDS:
        columns = [F.col(f"_{part}_{name}") for part in ("present", "value", "vtype", "as_text")]
        fv = P.field_value("_text", name, *columns, as_written=name not in by_value)
        cols += [fv.kind.alias(f"_k_{name}"), fv.text.alias(f"_t_{name}"), fv.value.alias(f"_v_{name}")]
    return staged.select(*keep, "_obj", *cols)


def _field(name: str) -> P.FieldValue:
    return P.FieldValue(kind=F.col(f"_k_{name}"), text=F.col(f"_t_{name}"), value=F.col(f"_v_{name}"))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Each payload's six event fields as text plus its top-level keys in document order.

    Absent keys and JSON nulls both give null fields, but only present keys
    are listed in ``keys``.  Payloads that are not valid UTF-8 or not one
    JSON object give nulls everywhere.
    """
    d = _decoded(messages, MESSAGE_KEY)
    return d.select(
        *MESSAGE_KEY,
        *[F.col(f"_t_{name}").alias(name) for name in P.EVENT_FIELDS],
        F.array_distinct(F.map_keys("_obj")).alias("keys"),
    )


def _corrected(decoded: DataFrame, corrections: Mapping[str, Correction]) -> DataFrame:
    """Decoded payloads with the corrections, which are given by field name, applied."""
    new = {}
    for name, correct in corrections.items():
        f = correct(_field(name))
        new |= {f"_k_{name}": f.kind, f"_t_{name}": f.text, f"_v_{name}": f.value}
    return decoded.withColumns(new) if new else decoded


def normalize_messages(
    messages: DataFrame, late_seconds: int = INGEST_LATE_SECONDS, corrections: Mapping[str, Correction] | None = None
) -> DataFrame:
    """Validate, repair and type every message; one row per message.

    Output: the message key, ``broker_time``, ``payload``, ``reason`` (null when accepted) and
    the eight raw columns (null when rejected).  ``processing_time`` is the
    broker's append time; an event time that is absent or not a real ISO
    local date-time is replaced by it, and such rows are never flagged late.
    The ingest flag compares the whole seconds of delay, modulo one day,
    with ``late_seconds``, as the original loader did.  ``corrections``
    change decoded fields before the checks.
    """
    by_value = tuple({"transaction_id", "user_id", "amount"} - set(corrections or {}))
    d = _corrected(_decoded(messages, [*MESSAGE_KEY, "broker_time", "payload"], by_value), corrections or {})
    ids = {name: P.read_integer(f.kind, f.text, f.value) for name in ("transaction_id", "user_id") for f in [_field(name)]}
    amount = _field("amount")
    numbers = ids | {"amount": P.read_amount(amount.kind, amount.text, amount.value)}
    # Each of these is used several times below.  As columns of their own they are computed once, in
    # methods that stay small enough for the virtual machine to compile.
    d = d.select(
        *MESSAGE_KEY,
        "broker_time",
        "payload",
        F.col("_obj").isNull().alias("_malformed"),
        *[F.col(f"_k_{name}") for name in numbers],
        *[n.value.alias(f"_n_{name}") for name, n in numbers.items()],
        *[n.bad.alias(f"_b_{name}") for name, n in numbers.items()],
        P.currency_value(_field("currency")).alias("_currency"),
        P.status_value(_field("status")).alias("_status"),
        P.event_time_value(_field("event_time")).alias("_parsed_time"),
    )
    read = {name: P.Number(F.col(f"_n_{name}"), F.col(f"_b_{name}")) for name in numbers}
    tid_c = P.to_integer(read["transaction_id"], P.INT64_MIN, P.INT64_MAX)
    uid_c = P.to_integer(read["user_id"], P.INT32_MIN, P.INT32_MAX)
    amt_c = P.to_amount(read["amount"])
    currency, status = F.col("_currency"), F.col("_status")

    user_absent = F.col("_k_user_id") == P.ABSENT
    reason = (
        F.when(F.col("_malformed"), F.lit(MALFORMED))
        .when(F.col("_k_transaction_id").isin(P.ABSENT, P.NULL) | F.col("_k_amount").isin(P.ABSENT, P.NULL), F.lit(MISSING))
        .when(tid_c.bad | (~user_absent & uid_c.bad) | amt_c.bad, F.lit(BAD_TYPE))
        .when(
            tid_c.out_of_range
            | (~user_absent & uid_c.out_of_range)
            | amt_c.out_of_range
            | (F.length(currency) > 3)
            | (F.length(status) > 20),
            F.lit(CONSTRAINT),
        )
    )
    staged = d.select(
        *MESSAGE_KEY,
        "payload",
        reason.alias("reason"),
        tid_c.value.alias("transaction_id"),
        F.when(user_absent, F.lit(-1)).otherwise(uid_c.value).try_cast("int").alias("user_id"),
        amt_c.value.alias("amount"),
        currency.alias("currency"),
        status.alias("status"),
        "_parsed_time",
        F.col("broker_time").alias("processing_time"),
    )
    delay = seconds_between(F.col("_parsed_time"), F.col("processing_time"))
    late = F.when(F.col("_parsed_time").isNull(), F.lit(False)).otherwise(
        F.pmod(F.floor(delay), F.lit(86400)) > late_seconds
    )
    accepted = F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(accepted, c)

    row = F.struct(
        F.col("reason").alias("reason"),
        keep(F.col("transaction_id")).alias("transaction_id"),
        keep(F.col("user_id")).alias("user_id"),
        keep(F.col("amount")).alias("amount"),
        keep(F.col("currency")).alias("currency"),
        keep(F.col("status")).alias("status"),
        keep(F.coalesce(F.col("_parsed_time"), F.col("processing_time"))).alias("event_time"),
        keep(F.col("processing_time")).alias("processing_time"),
        keep(late).alias("is_late_event"),
    )
    # The outcome leaves through a generator: Catalyst keeps filters on generated
    # columns (such as ``reason``) above it, instead of rewriting them into the
    # decoding expressions and evaluating the payload parse once per reference.
    # Filters on the message key still reach the scan.
    return staged.select(
        *MESSAGE_KEY, F.col("processing_time").alias("broker_time"), "payload", F.inline(F.array(row))
    )


def accepted_rows(normalized: DataFrame, with_key: bool = True) -> DataFrame:
    """Accepted messages as raw transaction rows (optionally keyed by topic, partition and offset)."""
    cols = [*MESSAGE_KEY, *RAW_FIELDS] if with_key else RAW_FIELDS
    return normalized.filter(F.col("reason").isNull()).select(*cols)


def rejected_messages(normalized: DataFrame) -> DataFrame:
    """Refused messages with their payload bytes and the first reason that applies."""
    return normalized.filter(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "payload", "reason")


def reject_reason_counts(normalized: DataFrame) -> DataFrame:
    """Number of refused messages per reason; reasons that never occur are absent."""
    return (
        normalized.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def ingest_counts(normalized: DataFrame) -> DataFrame:
    """One row: messages read, rows stored and messages rejected."""
    return normalized.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_stored"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
