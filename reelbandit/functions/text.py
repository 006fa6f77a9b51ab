"""String expressions for titles, genres, ids and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNK"
NO_GENRES = "(no genres listed)"

# Occupation labels of the viewer table, indexed by code 0-20.
OCCUPATION_LABELS = [
    "other", "academic/educator", "artist", "clerical/admin", "college/grad student",
    "customer service", "doctor/health care", "executive/managerial", "farmer", "homemaker",
    "K-12 student", "lawyer", "programmer", "retired", "sales/marketing", "scientist",
    "self-employed", "technician/engineer", "tradesman/craftsman", "unemployed", "writer",
]

# The eighteen standard genre labels, in indicator-column order.
STANDARD_GENRES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Thriller", "War", "Western",
]


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def genre_list(genres: Column) -> Column:
    """Split pipe-separated genre text; trim parts, drop empty ones, keep order and repeats."""
    parts = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|"), strip)
    return F.filter(parts, lambda g: g != F.lit(""))


def title_year(title: Column) -> Column:
    """The four digits of the first ``(dddd)`` in the title as an int, else 0."""
    y = F.regexp_extract(F.coalesce(title, F.lit("")), r"\(([0-9]{4})\)", 1)
    return F.when(y == "", F.lit(0)).otherwise(y.cast("int")).cast("int")


def title_tokens(title: Column) -> Column:
    """Lower-cased words of a title: punctuation removed, split on white space."""
    cleaned = F.regexp_replace(F.lower(F.coalesce(title, F.lit(""))), r"(?U)[^\p{L}\p{Nd}_\s]", "")
    return F.filter(F.split(cleaned, r"(?U)\s+"), lambda t: t != F.lit(""))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs ``'a b'`` in order."""
    nxt = F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1)))
    pairs = F.zip_with(tokens, nxt, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.isNotNull())


def unigrams_then_bigrams(title: Column) -> Column:
    toks = title_tokens(title)
    return F.concat(toks, bigrams(toks))


def pad_or_truncate(arr: Column, n: int, pad) -> Column:
    """The first ``n`` elements, right-padded with ``pad`` to exactly ``n``."""
    return F.slice(F.concat(arr, F.array_repeat(F.lit(pad), n)), 1, n)


def zero_pad_id(c: Column, width: int = 7) -> Column:
    """Trim and left-pad a digit id with zeros; longer ids stay whole, null stays null."""
    s = F.trim(c)
    return F.when(s.isNull(), F.lit(None).cast("string")) \
        .when(F.length(s) >= width, s) \
        .otherwise(F.lpad(s, width, "0"))


def decode_code(code: Column, labels: list[str]) -> Column:
    """Replace integer codes by labels; unknown codes pass through as decimal text."""
    table = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(i), F.lit(lab))])
    return F.coalesce(F.try_element_at(table, code.cast("int")), code.cast("string"))
