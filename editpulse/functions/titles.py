"""Normalize titles so that matching ignores case, spacing and Unicode normalization form."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lower,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

from editpulse.schemas import STRING


@pandas_udf(STRING)
def _normalize_nfc(titles: pd.Series) -> pd.Series:
    return titles.str.normalize("NFC")


def normalize_title(title: Column) -> Column:
    """Convert to lowercase NFC, collapse runs of spaces and underscores to one space, and trim.

    Spark has no built-in Unicode normalization, so that step uses a pandas UDF. Titles with only
    code points below U+0300 are already in NFC and never leave the JVM.
    """
    may_need_nfc = title.rlike(r"[^\x{0000}-\x{02FF}]")
    nfc_title = coalesce(_normalize_nfc(when(may_need_nfc, title)), title)
    return trim(regexp_replace(lower(nfc_title), "[ _]+", " "))
