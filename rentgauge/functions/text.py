"""Sentence and token splitting of review text, and text normal forms."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A sentence is a run of characters other than . ! ? followed by any run of them.
SENTENCE_PATTERN = r"[^.!?]+[.!?]*"
# A sentence counts only if it holds a Unicode letter or digit.
WORDLIKE_PATTERN = r"[\p{L}\p{N}]"
# Tokens are maximal runs of Unicode letters.
TOKEN_PATTERN = r"\p{L}+"
# Leading and trailing Unicode white space.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# Runs of Unicode white space.
SPACE_RUN_PATTERN = r"(?U)\s+"


def trim_space(c: Column) -> Column:
    """Strip Unicode white space (spaces, tabs, newlines, ...) from both ends."""
    return F.regexp_replace(c, EDGE_SPACE_PATTERN, "")


def squeeze_space(c: Column) -> Column:
    """Trim, and make every run of white space inside one space."""
    return F.regexp_replace(trim_space(c), SPACE_RUN_PATTERN, " ")


def fold_case(c: Column) -> Column:
    """Text in which case makes no difference, such as ``STRASSE`` and ``Straße``.

    Upper-casing first unites letters that lower-casing alone keeps apart; a dotless i counts as i.
    """
    # The step in between also keeps the optimizer from reducing lower(upper(c)) to lower(c).
    upper = F.replace(F.upper(c), F.lit("ẞ"), F.lit("SS"))
    return F.translate(F.lower(upper), "ς", "σ")


def sentences(text: Column) -> Column:
    """The trimmed sentences of a text that hold a letter or digit, in order.

    Null or empty text gives an empty array.
    """
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SENTENCE_PATTERN), 0)
    return F.filter(F.transform(raw, trim_space), lambda s: s.rlike(WORDLIKE_PATTERN))


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


_SPACE_RUN = re.compile(r"\s+")


def _normal_form(s: str | None) -> str | None:
    if s is None:
        return None
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFKC", s).casefold().strip())


@F.pandas_udf(T.StringType())
def normal_form(s: pd.Series) -> pd.Series:
    """NFKC, case-folded, trimmed, white-space runs made one space.

    Spark has no Unicode normalisation built in, so this one step runs in
    Arrow batches in Python.
    """
    return s.map(_normal_form)
