"""Normalization of state, county and utility names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    initcap,
    lit,
    nullif,
    regexp_replace,
    trim,
    upper,
    when,
)

# The suffix that some sources add to a county's name.
COUNTY_SUFFIX_PATTERN = r"\s+County\z"
# ASCII words already in title case. Matching them is much cheaper than Unicode case conversion.
_TITLE_CASE_PATTERN = r"\A[A-Z][a-z.'-]*+(?: [A-Z][a-z.'-]*+){0,9}+\z"


def standard_state(name: Column) -> Column:
    """Trim and uppercase a state name."""
    return upper(trim(name))


def standard_county(name: Column) -> Column:
    """Trim, title-case and strip a trailing ``County``, unless that is the entire name."""
    is_normalized = name.rlike(_TITLE_CASE_PATTERN) & ~name.endswith("County")
    normalized = regexp_replace(initcap(trim(name)), COUNTY_SUFFIX_PATTERN, "")
    return when(is_normalized, name).otherwise(normalized)


def standard_utility(name: Column) -> Column:
    """Trim and uppercase a utility name. Null or blank names become lowercase ``unknown``."""
    return coalesce(nullif(upper(trim(name)), lit("")), lit("unknown"))


def is_blank(name: Column) -> Column:
    """Return whether a name is empty or all spaces. Null is not considered blank."""
    return trim(name).eqNullSafe("")
