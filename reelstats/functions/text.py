"""Text expressions for titles, genre lists and user tags.

All are built-in Spark expressions, so they run inside whole-stage codegen.
String positions and lengths count characters, not bytes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue's genre-list delimiter and the value a movie without genres carries.
GENRE_DELIMITER = "|"
NO_GENRES = "(no genres listed)"

# A release year is '(' + exactly four ASCII digits + ')', anywhere in the title.
YEAR_PATTERN = r"\(([0-9]{4})\)"

# Characters removed by strip_characters: braces and parentheses.
BRACKET_CHARACTERS = "{}()"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(text: Column | str, delimiter: str = GENRE_DELIMITER) -> Column:
    """Split on every occurrence of ``delimiter``; empty tokens, including
    leading and trailing ones, are kept. NULL gives NULL, '' gives ['']."""
    return F.split(_col(text), re.escape(delimiter), -1)


def release_year(title: Column | str, pattern: str = YEAR_PATTERN) -> Column:
    """The four digits of the first '(dddd)' in the title, as text; NULL if none."""
    return F.nullif(F.regexp_extract(_col(title), pattern, 1), F.lit(""))


def head_token(text: Column | str, delimiter: str = GENRE_DELIMITER) -> Column:
    """Text up to the first delimiter, or the whole text when there is none."""
    return F.substring_index(_col(text), delimiter, 1)


def tail_after_first(text: Column | str, delimiter: str = GENRE_DELIMITER) -> Column:
    """Text after the first delimiter (possibly ''), NULL when there is none."""
    text = _col(text)
    pos = F.instr(text, delimiter)
    return F.when(pos > 0, text.substr(pos + len(delimiter), F.length(text)))


def strip_characters(text: Column | str, characters: str = BRACKET_CHARACTERS) -> Column:
    """Remove every occurrence of each of ``characters``; nothing else changes."""
    return F.translate(_col(text), characters, "")


def normalise_tag(text: Column | str) -> Column:
    """Trim, collapse each inner white-space run to one blank and lower-case.

    White space follows Unicode rules; the empty result is returned as ''.
    """
    collapsed = F.regexp_replace(_col(text), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def title_name_key(title: Column | str, pattern: str = YEAR_PATTERN) -> Column:
    """A title's name for matching titles that differ only in form.

    Lower-cases, drops every '(dddd)' year group, moves a trailing English
    article to the front ("matrix, the" -> "the matrix"), turns each run of
    characters that are not letters or digits into one blank and trims.
    A title with no letters or digits gives ''.
    """
    name = F.trim(F.regexp_replace(F.lower(_col(title)), pattern, ""))
    name = F.regexp_replace(name, r"^(.*), (the|a|an)$", "$2 $1")
    name = F.regexp_replace(name, r"[^\p{L}\p{N}]+", " ")
    return F.trim(name)


def has_edge_blank(text: Column | str) -> Column:
    """True when the text begins or ends with white space."""
    return _col(text).rlike(r"(?U)^\s|\s$")
