"""Scientific articles as XML: the declared layout and its flat columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IDS = "struct<ArticleId: array<struct<_IdType: string, _VALUE: string>>>"
ARTICLE = f"""
MedlineCitation struct<
  PMID: struct<_VALUE: string, _Version: int>,
  Article: struct<
    Journal: struct<Title: string, JournalIssue: struct<PubDate: struct<Year: string>>>,
    ArticleTitle: string,
    Abstract: struct<AbstractText: array<string>>,
    AuthorList: struct<Author: array<struct<LastName: string, ForeName: string>>>>>,
PubmedData struct<ArticleIdList: {_IDS}, ReferenceList: struct<Reference: array<struct<ArticleIdList: {_IDS}>>>>
"""
# Inline markup that titles and abstracts may hold.
_MARKUP = r"</?(?:i|b|u|em|strong|sub|sup|mml:\w+)(?:\s[^>]*)?/?>"


def _plain(text: Column) -> Column:
    """Text without inline markup; null if nothing is left."""
    text = F.trim(F.regexp_replace(text, _MARKUP, ""))
    return F.when(text != "", text)


def article_columns() -> list[Column]:
    """pmid, title, abstract, authors, journal, year, doi, pmc and references of rows in the
    layout ``ARTICLE``. Identifiers are the article's own, not those of its references."""
    cited, data = F.col("MedlineCitation.Article"), F.col("PubmedData")

    def identifier(ids: Column, kind: str) -> Column:
        return F.get(F.filter(ids, lambda i: i["_IdType"] == kind), F.lit(0))["_VALUE"]

    own = data["ArticleIdList"]["ArticleId"]
    none = F.array().cast("array<string>")
    authors = F.filter(cited["AuthorList"]["Author"], lambda a: a["LastName"].isNotNull())
    references = F.transform(data["ReferenceList"]["Reference"], lambda r: identifier(r["ArticleIdList"]["ArticleId"], "pubmed"))
    abstract = F.array_join(F.array_compact(F.transform(cited["Abstract"]["AbstractText"], _plain)), " ")
    return [
        F.col("MedlineCitation.PMID._VALUE").alias("pmid"), _plain(cited["ArticleTitle"]).alias("title"),
        F.when(abstract != "", abstract).alias("abstract"),
        F.coalesce(F.transform(authors, lambda a: F.concat_ws(" ", a["ForeName"], a["LastName"])), none).alias("authors"),
        cited["Journal"]["Title"].alias("journal"), cited["Journal"]["JournalIssue"]["PubDate"]["Year"].alias("year"),
        identifier(own, "doi").alias("doi"), identifier(own, "pmc").alias("pmc"), F.coalesce(F.array_compact(references), none).alias("references"),
    ]
