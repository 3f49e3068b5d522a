"""Column expressions shared by several query families.

All of them are compositions of built-in Spark functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_item(arr: Column | str) -> Column:
    """First element of an array, NULL for NULL or empty arrays (no ANSI error)."""
    return F.try_element_at(col_(arr), F.lit(1))


def map_value(m: Column | str, key: str) -> Column:
    """Value of a map key, NULL when the map or the key is absent."""
    return F.try_element_at(col_(m), F.lit(key))


def drop_lower_chr(c: Column | str) -> Column:
    """Delete every lower-case 'chr' from a contig name ('chr7' -> '7', 'CHR7' kept)."""
    return F.regexp_replace(col_(c), "chr", "")


def chrom_key(c: Column | str, merge_mito: bool = False) -> Column:
    """Leading 'chr' removed ignoring case, upper-cased; optionally 'MT' read as 'M'."""
    out = F.upper(F.regexp_replace(col_(c), "(?i)^chr", ""))
    if merge_mito:
        out = F.when(out == "MT", F.lit("M")).otherwise(out)
    return out


def text_before(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when absent; NULL stays NULL)."""
    return F.substring_index(col_(c), sep, 1)


def as_double(c: Column | str) -> Column:
    """Text parsed as a double, NULL when it is not numeric."""
    return F.expr(f"try_cast({_sql(c)} as double)")


def as_int(c: Column | str) -> Column:
    return F.expr(f"try_cast({_sql(c)} as int)")


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def parse_mdy(c: Column | str) -> Column:
    """'M/d/yyyy' text (1-2 digit month and day, 4-digit year) forming a real date."""
    c = col_(c)
    return F.when(
        c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "M/d/yyyy")
    )


def parse_ymd_compact(c: Column | str) -> Column:
    """'yyyyMMdd' text of exactly 8 digits forming a real date."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def strip_leading_zeros(c: Column | str, empty_as: str = "1") -> Column:
    """Remove leading zeros; an empty remainder becomes ``empty_as``."""
    s = F.regexp_replace(col_(c), "^0+", "")
    return F.when(s == "", F.lit(empty_as)).otherwise(s)


def ordered_first_match(value: Column, rules: list[tuple[list[str], str]], default) -> Column:
    """First rule whose keyword is contained in ``value`` wins; ``default`` otherwise."""
    out = None
    for keywords, label in rules:
        cond = None
        for kw in keywords:
            hit = value.contains(kw)
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))
