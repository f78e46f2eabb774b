"""Second chances for refused messages: correct known producer faults and ingest the messages again.

A retry reads the quarantine, applies corrections to the decoded fields and
checks every message anew.  Those whose outcome changed become one more load
of the store, which is valid as a whole or not at all: its accepted rows join
the raw rows (and the clean table with its next refresh), and the quarantine
keeps the others with the reason that applies now.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions import payload as P
from paylens.operators.ingest import Correction, normalize_messages
from paylens.sources.store import RETRY, Store, committed_loads, last_loads, read_raw_rows, read_refused, write_load


def null_as_absent(field: P.FieldValue) -> P.FieldValue:
    """Treat a JSON null like a missing key."""
    return dataclasses.replace(field, kind=F.when(field.kind == P.NULL, F.lit(P.ABSENT)).otherwise(field.kind))


def replaced(old: str, new: str) -> Correction:
    """Replace a field's text where it is exactly ``old``."""
    return lambda field: dataclasses.replace(field, text=F.when(field.text == old, F.lit(new)).otherwise(field.text))


def cut_to(length: int) -> Correction:
    """Keep the first ``length`` characters of a field's text."""
    return lambda field: dataclasses.replace(field, text=F.substring(field.text, 1, length))


# Faults that producers are known to make.
KNOWN_FAULTS: dict[str, Correction] = {"user_id": null_as_absent, "currency": replaced("EURO", "EUR"), "status": cut_to(20)}


def retry_refused(spark: SparkSession, store: Store, corrections: Mapping[str, Correction]) -> dict[str, int]:
    """Ingest the quarantined messages again; returns how many were accepted and how many are refused for a new reason.

    A retry that failed is repeated under the same number and replaces what it had written.
    """
    refused = read_refused(spark, store)
    before = refused.select(*schemas.MESSAGE_KEY, F.col("reason").alias("_before"))
    checked = normalize_messages(refused, corrections=corrections)
    changed = checked.join(before.dropDuplicates(schemas.MESSAGE_KEY), schemas.MESSAGE_KEY).filter(~F.col("reason").eqNullSafe(F.col("_before")))
    number = last_loads(committed_loads(spark, store)).get(RETRY, 0) + 1
    counts = write_load(changed, store.load_path(f"{RETRY}-{number}"))
    return {"accepted": counts["rows_stored"], "new_reason": counts["rows_rejected"]}


def read_retried(spark: SparkSession, store: Store) -> DataFrame:
    """Raw rows of the messages that retries accepted."""
    loads = [x for x in committed_loads(spark, store) if x.source == RETRY]
    return read_raw_rows(spark, store, loads=loads)
