"""Column expressions for research consent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RESEARCH_CONSENT = "sharewithresearchasofdate"


def has_consent(column: str = RESEARCH_CONSENT) -> Column:
    """Check whether a consent date is present. Never null, so ``~has_consent()`` is its complement.

    Any date counts as consent, including zero, negative and future dates. The empty string check
    covers dates that were read as strings.
    """
    return F.col(column).isNotNull() & (F.col(column).cast("string") != "")


def missing_consent_counts(column: str = RESEARCH_CONSENT) -> list[Column]:
    """Return aggregates that count null and empty consent dates. Both are null on empty input."""
    is_null = F.col(column).isNull()
    is_empty = F.col(column).cast("string").eqNullSafe("")
    return [
        F.sum(is_null.cast("long")).alias("null_share_with_research"),
        F.sum(is_empty.cast("long")).alias("empty_string_share_with_research"),
    ]
