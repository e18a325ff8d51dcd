"""Text cleaning expressions.

Feed values arrive untrimmed, with ASCII and Unicode white space (NBSP,
U+3000, tabs). Spark's ``trim`` only removes the ASCII space, so stripping
uses a Unicode white-space class instead.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: Java's Unicode \s
# plus the four ASCII information separators U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"
_RUNS_RE = r"(?U)" + WS_CLASS + r"+"

# The CJK Unified Ideographs block used for segmentation.
CJK_RANGE = "一-鿿"
# ASCII punctuation that segmentation keeps inside tokens.
SEGMENT_KEEP = "+\\-/#&'"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character Python's str.isspace() accepts (29 code points), built by rule.
WHITE_SPACE = "".join(chr(cp) for cp in range(0x3100) if chr(cp).isspace())


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space.

    ``btrim`` with an explicit character set is a plain scan of both ends,
    much cheaper per row than a regular expression.
    """
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def _solid(c: Column) -> Column:
    """True when the first character is printable ASCII or lies after U+3000, the last white space."""
    return ((c >= "!") & (c < "\x7f")) | (c >= "\u3001")


def strip_all(fields: list[str]) -> Column:
    """The stripped texts of several columns, as an array.

    For rules over whole records: each value is stripped once, and only one
    that may have white space at an end is given to ``btrim``, which looks up
    every character in its set.
    """
    return F.transform(F.array(*fields), lambda c: F.when(_solid(c) & _solid(F.substring(c, -1, 1)), c).otherwise(strip_ws(c)))


def clean(c) -> Column:
    """Strip Unicode white space; a blank value becomes NULL."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_collapse(c) -> Column:
    """Like ``clean`` but also collapses inner white-space runs to one space."""
    return F.nullif(F.regexp_replace(strip_ws(c), _RUNS_RE, " "), F.lit(""))


def is_blank(c) -> Column:
    """True when the value is NULL or only white space."""
    return col_(c).isNull() | (strip_ws(c) == "")


def normalize_search_text(c) -> Column:
    """English search text: ( ) and , become spaces, runs collapse, ends trimmed; NULL is ''."""
    s = F.regexp_replace(F.coalesce(col_(c), F.lit("")), r"[(),]", " ")
    s = F.regexp_replace(s, _RUNS_RE, " ")
    return strip_ws(s)


def segment_cjk(c) -> Column:
    """Chinese search text: a space after every CJK ideograph, ASCII letters,
    digits and ``+-/#&'`` kept, everything else a space; runs collapse, ends
    trimmed; NULL is ''. ``A1機場 B`` gives ``A1機 場 B``."""
    s = F.coalesce(col_(c), F.lit(""))
    s = F.regexp_replace(s, f"([{CJK_RANGE}])", "$1 ")
    s = F.regexp_replace(s, f"[^{CJK_RANGE}A-Za-z0-9{SEGMENT_KEEP} ]", " ")
    s = F.regexp_replace(s, " +", " ")
    return F.regexp_replace(s, "^ | $", "")


def has_cjk(c) -> Column:
    return col_(c).rlike(f"[{CJK_RANGE}]")


@lru_cache(maxsize=1)
def diacritic_table() -> tuple[str, str]:
    """A translate() table that removes diacritics from Latin letters.

    Built by rule from the Unicode database: a Latin letter whose canonical
    decomposition is an ASCII letter followed only by combining marks maps to
    that ASCII letter. Letters without such a decomposition (ß, ø, æ) stay.
    """
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(cp)
        if not unicodedata.category(ch).startswith("L"):
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base, marks = decomposed[0], decomposed[1:]
        if base.isascii() and base.isalpha() and marks and all(
            unicodedata.category(m) == "Mn" for m in marks
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def fold_term(c) -> Column:
    """Search-term folding: lower case, Latin diacritics removed."""
    src, dst = diacritic_table()
    return F.translate(F.lower(col_(c)), src, dst)


# A token is a maximal run of Unicode letters and digits.
TOKEN_RE = r"[\p{L}\p{N}]+"


def tokens(c) -> Column:
    """Array of raw tokens of a text column (empty for NULL)."""
    return F.regexp_extract_all(F.coalesce(col_(c), F.lit("")), F.lit(TOKEN_RE), F.lit(0))
