"""Company names as people type them, matched to listed companies.

Names are compared without case, punctuation and legal forms. Two names within two typing
errors of each other become equal when up to two letters of each are left out, so candidates
come from an equi-join on such shortened names and no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legal forms at the end of a name, in lower case without dots.
LEGAL_FORMS = [
    "ab", "ag", "bv", "co", "company", "corp", "corporation", "gmbh", "inc", "incorporated", "limited", "llc", "llp", "lp",
    "ltd", "nv", "oyj", "plc", "sa", "se", "spa",
]


def plain_name(name: Column) -> Column:
    """Lower-case words of a name without its legal forms; a name of legal forms alone stays."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(name), r"[.']", ""), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, rf"(?<=.)( ({'|'.join(LEGAL_FORMS)}))+$", "")


def _shortened(name: Column) -> Column:
    """The name and all that remains of it when one or two letters are left out."""
    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 1, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))

    once = F.array_distinct(without_one(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, without_one))))


def match_companies(typed: DataFrame, listed: DataFrame, errors: int = 2) -> DataFrame:
    """Each typed name (``name``) with the listed company (``company_id``, ``company``) that it
    fits best: fewest typing errors, up to ``errors`` (2 at most), then the smallest id. Names that
    fit none, are empty or null have no company. Names with up to four letters allow one error less,
    since otherwise nearly everything would fit them."""
    if not 0 <= errors <= 2:
        raise ValueError("errors must be 0, 1 or 2")
    asked = typed.select("name").distinct().withColumn("plain", plain_name(F.col("name")))
    plain = asked.select("plain").where("plain <> ''").distinct()
    # Companies that share a plain name count as the one with the smallest id.
    known = listed.select("company_id", "company", plain_name(F.col("company")).alias("known")).where("known <> ''")
    known = known.groupBy("known").agg(F.min_by(F.struct("company_id", "company"), "company_id").alias("found"))
    pairs = plain.withColumn("short", F.explode(_shortened(F.col("plain")))).join(
        known.select("known", F.explode(_shortened(F.col("known"))).alias("short")), "short").select("plain", "known").distinct()
    allowed = F.when(F.length("plain") <= 4, max(errors - 1, 0)).otherwise(errors)
    pairs = pairs.withColumn("typing_errors", F.levenshtein("plain", "known")).where(F.col("typing_errors") <= allowed)
    best = pairs.join(known, "known").groupBy("plain").agg(
        F.min(F.struct("typing_errors", "found.company_id", "found.company")).alias("best"))
    return asked.join(best, "plain", "left").select("name", "best.company_id", "best.company", "best.typing_errors")
