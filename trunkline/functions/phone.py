"""Phone number parsing and classification under the North American Numbering Plan (NANP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

DOMESTIC = "domestic"
INTERNATIONAL = "international"

# Codes used by the switch and the dial plan.
UNKNOWN_NUMBER = "0"
HOME_DIAL_CODE = "1"
NATIONAL_ADDRESS_NATURE = "3"


def coalesce_phone_number(preferred_col: str, fallback_col: str) -> Column:
    """Return the first non-null, non-empty value of the two columns, or ``UNKNOWN_NUMBER``."""
    preferred = col(preferred_col)
    fallback = col(fallback_col)
    return (
        when(preferred != "", preferred)
        .when(fallback != "", fallback)
        .otherwise(UNKNOWN_NUMBER)
    )


def address_class(address_nature_col: str) -> Column:
    """Classify national addresses as ``domestic`` and all others, including null, as ``international``."""
    return when(col(address_nature_col) == NATIONAL_ADDRESS_NATURE, DOMESTIC).otherwise(
        INTERNATIONAL
    )


def dial_code_class(dial_code_col: str) -> Column:
    """Classify a dial code as domestic or international; return null for codes such as ``028`` or ``+28``."""
    code = col(dial_code_col)
    return when(code == HOME_DIAL_CODE, DOMESTIC).when(
        code > HOME_DIAL_CODE, INTERNATIONAL
    )


def area_and_exchange(number: str) -> Column:
    """Extract the six-digit NPA-NXX prefix from a national number with an optional leading 1."""
    phone = col(number)
    length = F.length(phone)
    has_leading_one = phone.startswith(HOME_DIAL_CODE)
    return (
        when((length == 11) & has_leading_one, phone.substr(2, 6))
        .when((length == 10) & ~has_leading_one, phone.substr(1, 6))
        .otherwise(UNKNOWN_NUMBER)
    )


def legacy_area_and_exchange(number: str) -> Column:
    """Extract the NPA-NXX prefix as historical loads did, without handling a leading 1."""
    phone = col(number)
    return when(F.length(phone) == 10, phone.substr(1, 6)).otherwise(UNKNOWN_NUMBER)


def national_number(number: str) -> Column:
    """Normalize a national number to ten digits by dropping the optional leading 1; return null if invalid."""
    phone = col(number)
    return when(phone.rlike(r"\A1?[0-9]{10}\z"), phone.substr(-10, 10))
