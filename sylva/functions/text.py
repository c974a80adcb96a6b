"""Column expressions for the record cleaning rules.

All rules are built-in Spark expressions so they run inside whole-stage
code generation; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degree rules, applied to the lower-cased raw degree text.  A doctoral
# pattern wins over a masters pattern.
PHD_PATTERN = r"\bph\.?d\.?\b|^doctoral$|doctor of philosophy"
MSC_PATTERN = r"\bm\.?sc?\b|^masters?$|master of science"

WS = r"\s"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the value is null or only white space."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def institution_code(file_name: Column) -> Column:
    """Institution code: the file name up to its first '-' or '_'."""
    return F.regexp_extract(file_name, r"^[^-_]*", 0)


def resolve_degree(raw: Column) -> Column:
    """'PhD', 'MSc' or null from a raw degree text, ignoring case."""
    low = F.lower(raw)
    return (
        F.when(low.rlike(PHD_PATTERN), F.lit("PhD"))
        .when(low.rlike(MSC_PATTERN), F.lit("MSc"))
        .otherwise(F.lit(None).cast("string"))
    )


def first_year(text: Column) -> Column:
    """The first run of four digits as an int, or null."""
    found = F.regexp_extract(text, r"[0-9]{4}", 0)
    return F.when(found != F.lit(""), found.cast("int"))


def record_year(pub_date: Column, authors: Column) -> Column:
    """Year from the publication date, falling back on the author text."""
    return F.coalesce(first_year(pub_date), first_year(authors))


def strip_date_prefix(authors: Column) -> Column:
    """Author text without a leading parenthesised prefix such as '(Fall 2023)'."""
    return F.regexp_replace(authors, rf"^{WS}*\([^)]*\){WS}*", "")


def firstname_lastname(author: Column) -> Column:
    """'Last, First M.' to 'First Last'; other forms pass through cleaned.

    The author text is cut at the first '|' (department tail) and the first
    ';' (supervisor tail), trimmed and stripped of trailing dots.
    """
    cut = F.substring_index(F.substring_index(author, "|", 1), ";", 1)
    base = strip_ws(F.regexp_replace(strip_ws(cut), r"\.+$", ""))
    before = F.substring_index(base, ",", 1)
    rest = strip_ws(base.substr(F.instr(base, ",") + 1, F.lit(1 << 30)))
    first_word = F.regexp_extract(rest, r"^\S*", 0)
    swapped = strip_ws(F.concat(first_word, F.lit(" "), before))
    return F.when(base.contains(","), swapped).otherwise(base)


def combine_text(title: Column, abstract: Column) -> Column:
    """Title and abstract joined by one space, nulls read as empty, trimmed."""
    return strip_ws(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(abstract, F.lit(""))))


def url_key(url: Column) -> Column:
    """A link without its query string: everything before the first '?'."""
    return F.substring_index(url, "?", 1)


def record_identity(doi: Column, url: Column, rec_id: Column) -> Column:
    """Thesis identity across re-harvests: DOI, else link, else record id."""
    norm_doi = F.lower(strip_ws(doi))
    return (
        F.when(doi.isNotNull() & (norm_doi != F.lit("")), F.concat(F.lit("doi:"), norm_doi))
        .when(url.isNotNull(), F.concat(F.lit("url:"), url_key(url)))
        .otherwise(F.concat(F.lit("rec:"), rec_id.cast("string")))
    )
