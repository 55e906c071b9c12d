"""Tokens, words, and a part-of-speech tag for them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_RUN = r"\s+"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def whitespace_tokens(col: str | Column) -> Column:
    """Tokens of a text split at runs of whitespace, empty tokens dropped.

    Case, punctuation and Unicode are kept exactly.  NULL text gives NULL.
    """
    return F.filter(F.split(_c(col), WHITESPACE_RUN), lambda t: t != F.lit(""))


# Signs that can stand around a word without being part of it.
PUNCTUATION = ".,;:!?…()[]{}<>\"'`´“”„‘’«»*#_~|/\\=+-–—&%$@^"
# What comes before a sentence's first word: a full stop, question or exclamation mark, colon or line end, and white space.
SENTENCE_BREAK = r"(?:[.!?:…][^\p{L}\p{N}\s]*\s+|\R\s*)"
_OPENER = "\u0002"


def marked_tokens(col: str | Column) -> Column:
    """Whitespace tokens of a text, those that open a sentence with a mark before them; some may be empty (see :func:`word_of`)."""
    text = F.ltrim(F.translate(_c(col), _OPENER, ""))
    return F.split(F.concat(F.lit(_OPENER), F.regexp_replace(text, SENTENCE_BREAK, f" {_OPENER}")), WHITESPACE_RUN)


def word_of(token: Column) -> tuple[Column, Column]:
    """The word of a marked token without the punctuation around it, and whether it opens a sentence.

    Punctuation alone stays as it is; the word of an empty token is empty.
    """
    opens = token.startswith(_OPENER)
    whole = F.when(opens, F.substring(token, 2, 1 << 30)).otherwise(token)
    bare = F.btrim(whole, F.lit(PUNCTUATION))
    return F.when(bare == "", whole).otherwise(bare), opens


def words_in_order(col: str | Column) -> Column:
    """The words of a text, as :func:`word_of` gives them, in an array."""
    return F.filter(F.transform(marked_tokens(col), lambda token: word_of(token)[0]), lambda word: word != "")


def is_capitalized(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    return first != F.lower(first)


def tag_words(words: Column, names: Column) -> Column:
    """Annotate the words of a text, given the names among them in lower case.

    Returns ``array<struct<result string, metadata map<string,string>>>`` where
    ``result`` is a Penn Treebank tag and ``metadata`` holds the ``word`` and its
    ``index`` in the text: a number (CD), punctuation (.), a proper noun (NNP), its
    plural (NNPS, if the singular is a name too), or else a common noun (NN).
    """
    def tag(word: Column) -> Column:
        first, low = F.substring(word, 1, 1), F.lower(word)
        return (F.when(first != F.upper(first), F.lit("NN"))  # most words: a small letter comes first
                .when(is_capitalized(word), F.when(~F.array_contains(names, low), F.lit("NN"))
                      .when(low.endswith("s") & F.array_contains(names, F.regexp_replace(low, "s$", "")), F.lit("NNPS")).otherwise(F.lit("NNP")))
                .when(word.rlike(r"^[0-9][0-9.,:/-]*$"), F.lit("CD"))
                .when(~word.rlike(r"[\p{L}\p{N}]"), F.lit(".")).otherwise(F.lit("NN")))

    return F.transform(words, lambda w, i: F.struct(
        tag(w).alias("result"), F.create_map(F.lit("word"), w, F.lit("index"), i.cast("string")).alias("metadata")))
