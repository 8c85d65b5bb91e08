"""Surrogate keys for fact rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*key: Column | str) -> Column:
    """A 64-bit id that depends on the natural key alone.

    xxhash64 over the key columns: the same key gets the same id in every run
    and on every executor, with no sequence to coordinate.  Ids are not
    sequential and are never used as the merge key.
    """
    return F.xxhash64(*key)
