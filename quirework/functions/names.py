"""Normalized keys for matching variants of personal names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def _normalize_nfd(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: unicodedata.normalize("NFD", name), na_action="ignore"
    )


def name_key(name: Column) -> Column:
    """Build a match key from the name's sorted, lowercased, accent-stripped alphabetic tokens.

    For example, ``Ré, Ann`` becomes ``ann re``. Only the Unicode decomposition runs in Python, as
    Spark has no built-in function for it.
    """
    unaccented = regexp_replace(
        pandas_udf(_normalize_nfd, "string")(name), r"\p{M}", ""
    )
    tokens = regexp_extract_all(lower(unaccented), lit(r"\p{L}+"), 0)
    return array_join(sort_array(tokens), " ")
