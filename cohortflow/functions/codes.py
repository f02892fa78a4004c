"""Event categories and diagnosis-code roll-up."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event code prefixes: diagnoses, medications and laboratory tests.
CATEGORIES = ("DIAG", "DRUG", "LAB")


def has_prefix(code: Column, *prefixes: str) -> Column:
    """Check whether a code starts with any of the prefixes. Case- and whitespace-sensitive."""
    return reduce(operator.or_, (code.startswith(prefix) for prefix in prefixes))


def event_category(code: Column) -> Column:
    """Return the category that an event code starts with, or null for any other code."""
    return F.coalesce(
        *(F.when(code.startswith(category), category) for category in CATEGORIES)
    )


def icd9_root(code: Column) -> Column:
    """Return the root of an ICD-9 code, or null for a null or empty code.

    Codes starting with a letter other than ``V`` (external causes, e.g. ``E8123``) keep four
    characters and all others keep three. Nothing is trimmed or case-folded.
    """
    length = F.when(code.rlike(r"^[\p{L}&&[^V]]"), 4).otherwise(3)
    return F.when(code != "", F.left(code, length))
