"""Name comparison, word splitting and search terms.

Two comparison rules are used for brand and line names:

* exact: the raw string, so case, accents, spaces and Unicode form all matter;
* collated: equal after Unicode canonical normalisation, ignoring letter case,
  accents and trailing spaces (leading and inner spaces still matter).  This is
  the ICU collation ``UNICODE_CI_AI_RTRIM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-, accent- and trailing-space-insensitive ICU collation.
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"

# Words are the runs of Unicode letters, digits and underscores.
WORD_SEPARATOR = r"[^\p{L}\p{N}_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """The collated form of a name: grouping or joining on it merges name variants."""
    return F.collate(_col(c), NAME_COLLATION)


def words(c: str | Column) -> Column:
    """Lower-cased words of a string, in order, empty pieces dropped (NULL stays NULL)."""
    return F.array_remove(F.split(F.lower(_col(c)), WORD_SEPARATOR), "")


def contains_all_words(text_words: Column, term_words: Column) -> Column:
    """True when every word of the term occurs among the text's words.

    A term with no words matches nothing.  Written with ``array_except`` rather
    than a lambda so the test compiles into whole-stage generated code.
    """
    return (F.size(term_words) > 0) & (F.size(F.array_except(term_words, text_words)) == 0)


def search_term(line: str | Column, suffix: str, separator: str = "") -> Column:
    """The post search term: the line name, the separator and the store suffix, unchanged."""
    return F.concat(_col(line), F.lit(separator), F.lit(suffix))
