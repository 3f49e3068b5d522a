"""Patient-record field checks as column expressions: phone, birth date and sex."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def phone_digits(c: Column) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def is_valid_phone(c: Column) -> Column:
    """10 digits, or 11 digits starting with 1 (other characters ignored)."""
    d = phone_digits(c)
    return F.coalesce((F.length(d) == 10) | ((F.length(d) == 11) & d.startswith("1")), F.lit(False))


def format_phone(c: Column) -> Column:
    """'(XXX) XXX-XXXX' for valid numbers, the text unchanged otherwise."""
    d = phone_digits(c)
    ten = F.when(F.length(d) == 11, F.substring(d, 2, 10)).otherwise(d)
    fmt = F.concat(F.lit("("), F.substring(ten, 1, 3), F.lit(") "), F.substring(ten, 4, 3), F.lit("-"), F.substring(ten, 7, 4))
    return F.when(is_valid_phone(c), fmt).otherwise(c)


def is_valid_birth_date(c: Column, as_of: str | dt.date | None = None) -> Column:
    """'MM/dd/yyyy' (1-2 digit month and day) forming a real date, year not after the
    as-of year and at most 120 years before it."""
    year = (dt.date.fromisoformat(as_of) if isinstance(as_of, str) else (as_of or dt.date.today())).year
    parsed = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy"))
    y = F.year(parsed)
    return F.coalesce(parsed.isNotNull() & (y <= year) & (F.lit(year) - y <= 120), F.lit(False))


def normalise_sex(c: Column) -> Column:
    """m/male -> Male, f/female -> Female, others title-cased, empty for null."""
    low = F.lower(c)
    return (F.when(c.isNull() | (c == ""), F.lit(""))
            .when(low.isin("male", "m"), "Male").when(low.isin("female", "f"), "Female")
            .otherwise(F.initcap(c)))


def is_valid_sex(c: Column) -> Column:
    return F.coalesce(F.lower(c).isin("male", "m", "female", "f", "other"), F.lit(False))
