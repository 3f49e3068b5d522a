"""Text collections: documents, crawled pages, conversations and embeddings.

Everything here is a per-row projection with built-in string, regex and higher-order
array functions (chunking, parsing, link extraction, identifier checks, keyword
categories) or a small bounded window (last turns of a conversation). Exact vector
search scores every embedding against a one-row query broadcast to all tasks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.functions.html import main_text
from cohort_spark.functions.validators import format_phone, is_valid_birth_date, is_valid_phone, normalise_sex
from cohort_spark.operators.ann import ann_top_k
from cohort_spark.operators.ranking import global_rank
from cohort_spark.sources import read_table
from cohort_spark.sources.tables import PROJECT_TABLES

log = logging.getLogger(__name__)

# Whitespace as in Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WS = r"[ \t\n\x0B\f\r]+"
CHUNK_TOKENS = 300
CHUNK_STEP = 240
DEFAULT_QUERY = "the of"
DEFAULT_DOMAIN = "example.org"
TAG_LINE = r"(?s)^([^,]+),([^,]+),(.+)$"
URL_PATTERN = (r"^https?://[a-zA-Z0-9]([a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
               r"(\.[a-zA-Z0-9]([a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*(/[^\s]*)?$")
# Body-system groups tested in order; each keyword must appear as a whole word or phrase.
CONDITION_GROUPS = [
    ("eye_ear", ["eye", "ear", "vision", "hearing"]),
    ("lung", ["lung", "respiratory", "breathing", "asthma", "copd"]),
    ("heart", ["heart", "cardiac", "blood pressure", "cholesterol"]),
    ("kidney_urinary", ["kidney", "urinary", "bladder"]),
    ("bone_joint", ["bone", "joint", "arthritis", "osteoporosis"]),
    ("gastrointestinal", ["stomach", "digestive", "gi", "gastrointestinal"]),
    ("gland", ["thyroid", "diabetes", "gland"]),
    ("nervous_system", ["brain", "nervous", "mental", "depression", "anxiety"]),
]


def schema_catalog(spark: SparkSession, data_dir: str, tables=tuple(PROJECT_TABLES)) -> DataFrame:
    """One row per top-level column of each table as read: position, type, comment."""
    rows = []
    for t in tables:
        for i, f in enumerate(read_table(spark, data_dir, t).schema.fields, start=1):
            rows.append((t, f.name, i, f.dataType.simpleString(), f.metadata.get("comment")))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, comment string")


def conversation_last_turns(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The last k turns of every conversation, oldest first (short-term memory)."""
    c = read_table(spark, data_dir, "conversations")
    w = Window.partitionBy("conv_id").orderBy(
        F.col("turn").desc(), F.col("role").asc_nulls_last(), F.col("text").asc_nulls_last()
    )
    last = c.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    kept = F.count(F.lit(1)).over(Window.partitionBy("conv_id"))
    return last.select("conv_id", (kept - F.col("_rn") + 1).cast("int").alias("seq"), "turn", "role", "text")


def tokens(text: Column) -> Column:
    """Maximal runs of non-whitespace characters (empty array for null text)."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WS), lambda x: x != "")


def document_chunks(spark: SparkSession, data_dir: str, size: int = CHUNK_TOKENS, step: int = CHUNK_STEP) -> DataFrame:
    """Every document split into overlapping chunks of whitespace tokens."""
    d = read_table(spark, data_dir, "documents").select("doc_id", tokens(F.col("text")).alias("_tok"))
    d = d.withColumn("_n", F.size("_tok")).where(F.col("_n") > 0)
    n_chunks = F.greatest(F.lit(1), F.ceil((F.col("_n") - size) / step).cast("int") + 1)
    c = d.select("doc_id", "_tok", "_n", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("_i"))
    first = F.col("_i") * step + 1
    last = F.least(first + size - 1, F.col("_n"))
    return c.select(
        "doc_id", (F.col("_i") + 1).cast("int").alias("chunk_index"), first.cast("int").alias("first_token"),
        last.cast("int").alias("last_token"),
        F.array_join(F.slice("_tok", first, last - first + 1), " ").alias("text"),
    )


def document_text_search(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Documents containing any query term, with phrase, all-terms and term-count flags."""
    terms = list(dict.fromkeys(w.lower() for w in (query or "").split()))
    d = read_table(spark, data_dir, "documents").select("doc_id", F.lower("text").alias("_t"))
    if not terms:
        return d.where(F.lit(False)).select("doc_id", F.lit(True).alias("phrase_match"), F.lit(True).alias("all_terms"),
                                            F.lit(0).alias("terms_matched"))
    hits = [F.coalesce(F.col("_t").contains(t), F.lit(False)) for t in terms]
    n = sum((h.cast("int") for h in hits), F.lit(0))
    d = d.select("doc_id", "_t", n.alias("terms_matched")).where(F.col("terms_matched") > 0)
    return d.select(
        "doc_id", F.col("_t").contains(" ".join(terms)).alias("phrase_match"),
        (F.col("terms_matched") == len(terms)).alias("all_terms"), F.col("terms_matched").cast("int"),
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    d = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    return d.select("doc_id", F.posexplode(F.split("text", "\n")).alias("_pos", "line")).withColumn(
        "line_number", (F.col("_pos") + 1).cast("int")
    )


def tag_catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed 'taxonomy,tag,description' lines of every document."""
    ok = _lines(spark, data_dir).where(F.col("line").rlike(TAG_LINE))
    return ok.select(
        "doc_id", "line_number",
        *[F.regexp_extract("line", TAG_LINE, i).alias(n) for i, n in ((1, "taxonomy"), (2, "tag"), (3, "description"))],
    )


def tag_catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected catalogue lines per document (count), for the parse log."""
    bad = _lines(spark, data_dir).where(~F.col("line").rlike(TAG_LINE))
    return bad.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rejected_lines"))


def log_tag_rejects(spark: SparkSession, data_dir: str) -> int:
    """Log the number of documents with rejected lines and the total; returns the total."""
    r = tag_catalog_rejects(spark, data_dir).agg(F.count(F.lit(1)).alias("docs"), F.sum("rejected_lines").alias("lines")).collect()[0]
    log.info("tag catalogue: %s rejected lines in %s documents", r["lines"] or 0, r["docs"])
    return int(r["lines"] or 0)


def host_of(url: Column) -> Column:
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def pages_for_domain(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN, n: int = 3) -> DataFrame:
    """At most n pages of one site (host equal to the domain or a sub-domain of it)."""
    domain = domain.lower()
    p = read_table(spark, data_dir, "pages").select("page_id", "url", host_of(F.col("url")).alias("host"))
    p = p.where((F.col("host") == domain) | F.col("host").endswith("." + domain))
    return p.orderBy("page_id").limit(n)


HREF = r"""(?i)(?<![\w-])href\s*=\s*("[^"]*"|'[^']*')"""


def page_pdf_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """First link to a PDF per page, made absolute against the page URL."""
    return first_pdf_links(read_table(spark, data_dir, "pages"))


def first_pdf_links(p: DataFrame) -> DataFrame:
    """(page_id, pdf_url) for pages (page_id, url, html) that link to a PDF."""
    links = F.transform(F.regexp_extract_all("html", F.lit(HREF), 1), lambda x: F.substring(x, 2, F.length(x) - 2))
    pdf = F.try_element_at(F.filter(links, lambda x: F.lower(x).endswith(".pdf")), F.lit(1))
    p = p.select("page_id", "url", pdf.alias("_v")).where(F.col("_v").isNotNull())
    v, url = F.col("_v"), F.col("url")
    scheme = F.try_parse_url(url, F.lit("PROTOCOL"))
    absolute = (
        F.when(v.startswith("http://") | v.startswith("https://"), v)
        .when(v.startswith("//"), F.concat(scheme, F.lit(":"), v))
        .when(v.startswith("/"), F.concat(scheme, F.lit("://"), F.try_parse_url(url, F.lit("HOST")), v))
        .otherwise(F.concat(F.regexp_extract(url, r"^(.*/)", 1), v))
    )
    return p.select("page_id", absolute.alias("pdf_url"))


def url_identifier_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web-address validity and identifier patterns of each page URL's last segment."""
    p = read_table(spark, data_dir, "pages")
    seg = F.regexp_extract(F.regexp_replace("url", r"[?#].*$", ""), r"([^/]*)$", 1)
    seg = F.when(F.col("url").isNotNull(), seg)
    return p.select(
        "page_id",
        F.col("url").rlike(URL_PATTERN[:-1] + r"\z").alias("url_valid"),
        seg.alias("last_segment"),
        seg.rlike(r"^PMC[0-9]+\z").alias("is_repository_id"),
        seg.rlike(r"^[A-Z0-9]{6,10}\z").alias("is_accession"),
    )


def _word_pattern(words: list[str]) -> str:
    return r"(^|[^\p{L}\p{N}_])(" + "|".join(words) + r")([^\p{L}\p{N}_]|$)"


def condition_category_of(text: Column) -> Column:
    """Body-system category of a text: first group with a whole-word keyword."""
    low = F.lower(text)
    out = None
    for name, words in CONDITION_GROUPS:
        cond = low.rlike(_word_pattern(words))
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out.otherwise("other")


def condition_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation turns assigned to a body-system category."""
    c = read_table(spark, data_dir, "conversations").where(F.col("text").isNotNull())
    return c.select("conv_id", "turn", condition_category_of(F.col("text")).alias("category"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity of two double arrays; 0 when either norm is 0."""
    na, nb = F.sqrt(_dot(a, a)), F.sqrt(_dot(b, b))
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(_dot(a, b) / (na * nb))


def semantic_top_k(spark: SparkSession, data_dir: str, query=None, k: int = 5) -> DataFrame:
    """The k embeddings most cosine-similar to a query vector (default: the embedding of
    the smallest vec_id), ties by vec_id."""
    e = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("_e")
    )
    if query is None:
        q = e.where(F.col("_e").isNotNull()).orderBy("vec_id").limit(1).select(F.col("_e").alias("_q"))
    else:
        q = spark.createDataFrame([([float(x) for x in query],)], "_q array<double>")
    j = e.where(F.col("_e").isNotNull()).crossJoin(F.broadcast(q)).where(F.size("_e") == F.size("_q"))
    s = j.select("vec_id", "label", cosine(F.col("_e"), F.col("_q")).alias("similarity"))
    order = [F.col("similarity").desc(), F.col("vec_id").asc()]
    top = s.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "vec_id", "label", "similarity")


def semantic_top_k_approx(spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.95) -> DataFrame:
    """Approximate k nearest neighbours (cosine) of every embedding among the others.

    Similarities of returned pairs are exact; the search is tuned on the data itself to find
    at least 90% of the true neighbours (see ``operators.ann``)."""
    e = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    return ann_top_k(e, k=k, recall=recall)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable main text of every page: p and h1-h6 text inside main, else article,
    else body, leaving out scripts, styles, navigation, headers, footers, asides and
    frames."""
    p = read_table(spark, data_dir, "pages")
    t = p.select("page_id", "url", main_text(F.col("html")).alias("main_text"))
    return t.withColumn("n_chars", F.length("main_text"))


SECTION_HEADERS = "abstract|background|introduction|methods|results|discussion|conclusions?"


def document_sections(spark: SparkSession, data_dir: str, max_chars: int = 1000) -> DataFrame:
    """(doc_id, position, section, text): the named sections of every document.

    A header is a line with a section's name alone, or the name and a colon before text. A
    section ends at the next header. Texts are cut to ``max_chars`` at a word's end, or
    right there if they have no white space so far. What comes before the first header, or a
    document without any, has a null section."""
    d = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    header = rf"(?im)^[ \t]*({SECTION_HEADERS})[ \t]*(?::|\r?$)"
    # Two control signs mark where a header begins and ends.
    marked = F.regexp_replace(F.translate("text", "\x01\x02", "  "), header, "\x01$1\x02")
    parts = d.select("doc_id", F.posexplode(F.split(marked, "\x01")).alias("position", "part"))
    named = F.col("position") > 0
    body = F.when(named, F.regexp_replace("part", "(?s)^[^\x02]*\x02", "")).otherwise(F.col("part"))
    body = F.regexp_replace(body, r"^\s+|\s+$", "")
    short = F.when(F.length(body) > max_chars, F.regexp_extract(body, rf"(?s)^(?:.{{1,{max_chars}}}(?=\s)|.{{{max_chars}}})", 0)).otherwise(body)
    return parts.select("doc_id", "position", F.when(named, F.lower(F.substring_index("part", "\x02", 1))).alias("section"),
                        short.alias("text")).where("section is not null or text != ''")


# What patients write, as patterns with the answer in group 1.
ANSWERS = {
    "patient_name": r"\b(?i:my name is|my name's|name:|this is|i am|i'm)\s+(\p{Lu}[\p{L}'’-]+(?:\s+\p{Lu}[\p{L}'’-]+){0,3})",
    "home_address": r"(?i)\b(\d+[a-z]?\s+(?:[\p{L}'.-]+\s+){1,4}?(?:street|st|road|rd|avenue|ave|lane|ln|drive|dr|boulevard|blvd|way|court|place|square)\b[^;!?\n]*)",
    "phone": r"(?<![\d/])(\+?\(?\d(?:[ ().-]*\d){9,12})(?![\d/])",
    "date_of_birth": r"(?<!\d)(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{2}-\d{2})(?!\d)",
    "sex": r"(?i)\b(female|male|woman|man)\b",
    "conditions": r"(?i)\b(?:i have|i've had|diagnosed with|suffer from|history of)\s+([^.;!?\n]+)",
    "medications": r"(?i)\b(?:i take|i'm taking|i am taking|i was prescribed|i use)\s+([^.;!?\n]+)",
}


def intake_slot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per conversation with user turns, filled from what the user wrote.

    Each slot has its own pattern, so one turn may fill several. Of single values the last
    answer holds; conditions and medications list all answers in order of turns."""
    c = read_table(spark, data_dir, "conversations").where((F.col("role") == "user") & F.col("text").isNotNull())
    found = c.select("conv_id", "turn", *[F.nullif(F.trim(F.regexp_extract("text", p, 1)), F.lit("")).alias(slot) for slot, p in ANSWERS.items()])
    sex = F.lower("sex")
    found = found.withColumn("sex", F.when(sex.isin("female", "woman"), "Female").when(sex.isNotNull(), "Male"))
    last = [F.max_by(slot, F.when(F.col(slot).isNotNull(), F.col("turn"))).alias(slot) for slot in list(ANSWERS)[:5]]
    lists = [F.array_sort(F.collect_set(F.when(F.col(slot).isNotNull(), F.struct("turn", slot)))).getField(slot).alias(slot)
             for slot in ("conditions", "medications")]
    return found.groupBy("conv_id").agg(*last, *lists)


REQUIRED_SLOTS = [("patient_name", "Patient Name"), ("home_address", "Home Address"), ("phone", "Phone Number"),
                  ("date_of_birth", "Date of Birth"), ("sex", "Sex")]


def intake_record_status(spark: SparkSession, data_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Per conversation's filled intake record: completeness flags, missing required
    fields, and checked phone, birth date and sex values."""
    s = intake_slot_values(spark, data_dir)

    def filled(c):
        return F.coalesce(F.col(c) != "", F.lit(False))

    missing = F.filter(F.array(*[F.when(~filled(c), F.lit(label)) for c, label in REQUIRED_SLOTS]), lambda x: x.isNotNull())
    return s.select(
        "conv_id",
        F.reduce(F.array(*[filled(c) for c, _ in REQUIRED_SLOTS]), F.lit(True), lambda a, b: a & b).alias("basic_info"),
        (F.size("conditions") > 0).alias("has_medical_history"),
        (F.size("medications") > 0).alias("has_medications"),
        missing.alias("missing_fields"),
        is_valid_phone(F.col("phone")).alias("phone_valid"),
        format_phone(F.col("phone")).alias("phone_formatted"),
        is_valid_birth_date(F.col("date_of_birth"), as_of).alias("birth_date_valid"),
        normalise_sex(F.col("sex")).alias("sex_normalised"),
    )


def citation_counts(articles: DataFrame, top: int | None = None) -> DataFrame:
    """Per article of the set: distinct in-set articles citing it, ranked by count then
    numeric id (both descending). ``articles`` has id (string) and references
    (array<string>); self, empty and non-digit references are skipped."""
    ids = articles.select(F.col("id").alias("cited")).where(F.col("cited").isNotNull()).distinct()
    refs = articles.select(F.col("id").alias("citing"), F.explode("references").alias("cited"))
    refs = refs.where(F.col("cited").rlike("^[0-9]+$") & (F.col("cited") != F.col("citing")))
    # (cited, citing) pairs are de-duplicated before counting, so a hot article is
    # counted from partial aggregates, never from one gathered group.
    pairs = refs.join(ids, "cited", "left_semi").select("cited", "citing").distinct()
    counts = pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("cited_by"))
    out = ids.join(counts, "cited", "left").select(
        F.col("cited").alias("article_id"), F.coalesce("cited_by", F.lit(0)).cast("long").alias("cited_by")
    )
    numeric = F.coalesce(F.expr("try_cast(article_id as bigint)"), F.lit(0))
    order = [F.col("cited_by").desc(), numeric.desc(), F.col("article_id").asc()]
    if top is not None:
        out = out.orderBy(*order).limit(top)
        return out.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return global_rank(out, order)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

CONVERSATION_LAST_TURNS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC, role ASC NULLS LAST, text ASC NULLS LAST) AS rn
           FROM conversations),
k AS (SELECT *, count(*) OVER (PARTITION BY conv_id) AS kept FROM r WHERE rn <= 5)
SELECT conv_id, CAST(kept - rn + 1 AS INTEGER) AS seq, turn, role, text FROM k
"""

DOCUMENT_CHUNKS_SQL = """
WITH t AS (SELECT doc_id, list_filter(regexp_split_to_array(coalesce(text, ''), '[ \\t\\n\\x0B\\f\\r]+'), lambda x: x <> '') AS tok FROM documents),
n AS (SELECT doc_id, tok, len(tok) AS n FROM t WHERE len(tok) > 0),
c AS (SELECT doc_id, tok, n, unnest(generate_series(0, greatest(1, CAST(ceil((n - 300) / 240) AS INTEGER) + 1) - 1)) AS i FROM n)
SELECT doc_id, CAST(i + 1 AS INTEGER) AS chunk_index, CAST(i * 240 + 1 AS INTEGER) AS first_token,
       CAST(least(i * 240 + 300, n) AS INTEGER) AS last_token,
       array_to_string(tok[i * 240 + 1 : least(i * 240 + 300, n)], ' ') AS text
FROM c
"""

DOCUMENT_TEXT_SEARCH_SQL = """
WITH d AS (SELECT doc_id, lower(text) AS t FROM documents),
m AS (SELECT doc_id, t, coalesce(contains(t, 'the'), false)::INT + coalesce(contains(t, 'of'), false)::INT AS terms_matched FROM d)
SELECT doc_id, contains(t, 'the of') AS phrase_match, terms_matched = 2 AS all_terms, CAST(terms_matched AS INTEGER) AS terms_matched
FROM m WHERE terms_matched > 0
"""

TAG_CATALOG_PARSE_SQL = """
WITH l AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_number
           FROM documents WHERE text IS NOT NULL)
SELECT doc_id, CAST(line_number AS INTEGER) AS line_number,
       regexp_extract(line, '(?s)^([^,]+),([^,]+),(.+)$', 1) AS taxonomy,
       regexp_extract(line, '(?s)^([^,]+),([^,]+),(.+)$', 2) AS tag,
       regexp_extract(line, '(?s)^([^,]+),([^,]+),(.+)$', 3) AS description
FROM l WHERE regexp_full_match(line, '(?s)([^,]+),([^,]+),(.+)')
"""

URL_IDENTIFIER_CHECKS_SQL = """
WITH s AS (SELECT page_id, url,
             CASE WHEN url IS NOT NULL THEN regexp_extract(regexp_replace(url, '[?#].*$', ''), '([^/]*)$', 1) END AS seg
           FROM pages)
SELECT page_id,
  regexp_full_match(url, 'https?://[a-zA-Z0-9]([a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?(\\.[a-zA-Z0-9]([a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*(/[^\\s]*)?') AS url_valid,
  seg AS last_segment, regexp_full_match(seg, 'PMC[0-9]+') AS is_repository_id,
  regexp_full_match(seg, '[A-Z0-9]{6,10}') AS is_accession
FROM s
"""

CONDITION_CATEGORY_SQL = "SELECT conv_id, turn, CASE " + " ".join(
    "WHEN regexp_matches(lower(text), '" + _word_pattern(words) + "') THEN '" + name + "'"
    for name, words in CONDITION_GROUPS
) + " ELSE 'other' END AS category FROM conversations WHERE text IS NOT NULL"

SEMANTIC_TOP_K_SQL = """
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings WHERE embedding IS NOT NULL),
q AS (SELECT v AS qv FROM e ORDER BY vec_id LIMIT 1),
s AS (SELECT vec_id, label,
        CASE WHEN sqrt(list_sum(list_transform(v, lambda x: x * x))) = 0 OR sqrt(list_sum(list_transform(qv, lambda x: x * x))) = 0 THEN 0.0
             ELSE list_sum(list_transform(list_zip(v, qv), lambda z: z[1] * z[2]))
                  / (sqrt(list_sum(list_transform(v, lambda x: x * x))) * sqrt(list_sum(list_transform(qv, lambda x: x * x)))) END AS similarity
      FROM e, q WHERE len(v) = len(qv))
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, vec_id) AS INTEGER) AS rank, vec_id, label, similarity
FROM s ORDER BY similarity DESC, vec_id LIMIT 5
"""

PAGES_FOR_DOMAIN_SQL = """
WITH h AS (SELECT page_id, url, lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^/?#:]*)', 2), '')) AS host
           FROM pages)
SELECT page_id, url, host FROM h WHERE host = 'example.org' OR ends_with(host, '.example.org')
ORDER BY page_id LIMIT 3
"""
