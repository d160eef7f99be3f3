"""Word search over film titles and descriptions.

Text is lower-cased and split into maximal runs of letters; a film matches
when any token equals a search term.  Tokens are filtered with higher-order
array functions inside the scan stage, so no token table is materialised
and the search needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of any script; lower-casing happens before the split.
TOKEN_PATTERN = r"\p{L}+"


def tokens(text: Column) -> Column:
    """Maximal runs of letters of the lower-cased text; empty for NULL text."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def film_text(film: DataFrame) -> DataFrame:
    """The searchable projection of films: id, title and description."""
    return film.select("film_id", "title", "description")


def keyword_search(texts: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Films with at least one token equal to a term: the sorted distinct
    terms found and the number of matching tokens in title and description."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    all_tokens = F.concat(tokens(F.col("title")), tokens(F.col("description")))
    hits = F.filter(all_tokens, lambda t: F.array_contains(wanted, t))
    return (
        texts.select("film_id", "title", hits.alias("_hits"))
        .where(F.size("_hits") > 0)
        .select(
            "film_id",
            "title",
            F.array_sort(F.array_distinct("_hits")).alias("matched_terms"),
            F.size("_hits").cast("long").alias("hits"),
        )
    )
