"""Team-name keys.

Spark SQL has no Unicode normalisation function, so the NFC step is a vectorised
pandas UDF. It is meant to run on distinct spellings, which Spark has already
de-duplicated with a partial aggregation, never on every feed row.

The UDFs are built when first used on the driver; the module itself only holds plain
functions, so Python workers can import it without a Spark session.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a team name: blank and tab.
NAME_BLANKS = " \t"


def nfc_trim_text(s: str) -> str:
    """The name in Unicode NFC with surrounding blanks and tabs removed."""
    return unicodedata.normalize("NFC", s).strip(NAME_BLANKS)


def nfc_fold_text(s: str) -> str:
    """The name in Unicode NFC, case-folded."""
    return unicodedata.normalize("NFC", s).casefold()


def _spelling_key_frame(names: pd.Series) -> pd.DataFrame:
    spelling = names.map(nfc_trim_text, na_action="ignore")
    return pd.DataFrame({"spelling": spelling, "key": spelling.map(str.casefold, na_action="ignore")})


def spelling_and_key(c: Column) -> Column:
    """Struct of ``spelling`` (NFC, blanks and tabs trimmed) and ``key`` (that spelling
    case-folded) in one Python pass."""
    return F.pandas_udf(_spelling_key_frame, "spelling string, key string")(c)


def _nfc_fold_series(names: pd.Series) -> pd.Series:
    return names.map(nfc_fold_text, na_action="ignore")


def nfc_fold(c: Column) -> Column:
    """Column form of ``nfc_fold_text`` (null stays null)."""
    return F.pandas_udf(_nfc_fold_series, "string")(c)
