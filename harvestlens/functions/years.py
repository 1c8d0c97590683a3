"""Features derived only from the crop year."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Start years of the dataset, the recent era and the post-policy-change era.
FIRST_YEAR = 1996
RECENT_START_YEAR = 2010
POLICY_START_YEAR = 2005


def decade(year: str) -> Column:
    return expr(f"try_cast(floor({year} / 10) * 10 AS INT)")


def era_flag(year: str, start_year: int) -> Column:
    """Return 1 if `year` is `start_year` or later, else 0."""
    return expr(f"int({year} >= {start_year})")
