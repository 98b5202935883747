"""Placeholder sets and text tests used by the analyses.

The feed marks missing values with placeholder strings beside SQL NULL, and
each question treats them differently, so the sets are kept apart and never
folded into NULL on load.  Every test below is also false for NULL input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Licence types (and licence states after upper-casing) that mean "no known
# licence"; also the placeholder VINs.
NO_LICENCE = ("UNLICENSED", "UNKNOWN", "OTHER", "NA", "NULL")
# Ethnicity and body-style labels that carry no category.
NO_CATEGORY = ("NA", "OTHER", "UNKNOWN", "OTHER  (EXPLAIN IN NARRATIVE)")
# Licence states that speeding_makes treats as unlicensed, compared exactly.
NO_LICENCE_STATE = ("NA", "UNLICENSED")
# Default placeholder list of the missing-value profile.
PLACEHOLDERS = ("NA", "UNKNOWN", "OTHER", "NULL", "UNLICENSED")

PASSENGER_CAR = r"PASSENGER\s*CAR"
AIRBAG_NOT_DEPLOYED = r"NOT\s*DEPLOYED"
INSURANCE_INCLUDE = (r"ON\s*INSURANCE", r"DRIVER'S\s+LICENSE\s+INSURANCE")
#: The same wordings where the words may also touch.
INSURANCE_INCLUDE_TOUCHING = (r"ON\s*INSURANCE", r"DRIVER'S\s*LICENSE\s*INSURANCE")
INSURANCE_EXCLUDE = ("FAIL", "NO", "EXCLUDED")


def c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def outside(column: str | Column, values: tuple[str, ...]) -> Column:
    """Non-NULL and not exactly one of ``values``."""
    col = c(column)
    return col.isNotNull() & ~col.isin(*values)


def is_passenger_car(body_style: str | Column = "VEH_BODY_STYL_ID") -> Column:
    """Body style contains PASSENGER, optional white space, CAR (case-sensitive)."""
    return F.coalesce(c(body_style).rlike(PASSENGER_CAR), F.lit(False))


def is_two_wheeler(body_style: str | Column = "VEH_BODY_STYL_ID") -> Column:
    """Upper-cased body style mentions MOTORCYCLE."""
    return F.coalesce(F.upper(c(body_style)).contains("MOTORCYCLE"), F.lit(False))


def airbag_not_deployed(airbag: str | Column = "PRSN_AIRBAG_ID") -> Column:
    """Airbag text contains NOT, optional white space, DEPLOYED (case-sensitive)."""
    return F.coalesce(c(airbag).rlike(AIRBAG_NOT_DEPLOYED), F.lit(False))


def is_fatal(deaths: str | Column = "DEATH_CNT") -> Column:
    return F.coalesce(c(deaths) >= 1, F.lit(False))


def is_speeding(charge: str | Column = "CHARGE") -> Column:
    """Lower-cased charge text contains ``speed``."""
    return F.coalesce(F.lower(c(charge)).contains("speed"), F.lit(False))


def is_insurance_charge(charge: str | Column = "CHARGE", wordings: tuple[str, ...] = INSURANCE_INCLUDE) -> Column:
    """Charge text that shows proof of insurance.

    Upper-cased text equals INSURANCE or contains ON-INSURANCE or
    DRIVER'S LICENSE INSURANCE, and contains none of FAIL, NO, EXCLUDED
    (NO also matches inside words such as UNKNOWN, on purpose).
    """
    text = F.upper(c(charge))
    include = text == "INSURANCE"
    for pattern in wordings:
        include = include | text.rlike(pattern)
    exclude = F.lit(False)
    for word in INSURANCE_EXCLUDE:
        exclude = exclude | text.contains(word)
    return F.coalesce(include & ~exclude, F.lit(False))


def is_property_damaged(note: str | Column = "DAMAGED_PROPERTY") -> Column:
    """A damage note that is present and does not contain NONE in any case."""
    return F.coalesce(~F.upper(c(note)).contains("NONE"), F.lit(False))


def is_licensed_driver_type(lic_type: str | Column = "DRVR_LIC_TYPE_ID") -> Column:
    return outside(lic_type, NO_LICENCE)


def is_hit_and_run(flag: str | Column = "VEH_HNR_FL") -> Column:
    """Hit-and-run flag exactly ``Y``, as the analyses read it."""
    return F.coalesce(c(flag) == "Y", F.lit(False))


def is_hit_and_run_loose(flag: str | Column = "VEH_HNR_FL") -> Column:
    """Hit-and-run flag ``Y`` after trimming and upper-casing."""
    return F.coalesce(F.upper(F.trim(c(flag))) == "Y", F.lit(False))
