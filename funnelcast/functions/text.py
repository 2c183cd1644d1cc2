"""Text cleaning: Unicode trimming, whitespace squeezing and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, line breaks, no-break spaces).
# \A and \z anchor at the true ends; Java's $ would stop before a final newline.
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"

# The white space that squeezing folds into one space: space, tab, CR, LF, form feed.
_SQUEEZE_SPACE = r"[ \t\r\n\f]+"

# Characters after which title case starts a new word: the white space above and
# [ ] ( ) { } / | \ < > ! ? @ " ^ # $ & ~ _ , . : ; * % + -  (not the apostrophe).
TITLE_DELIMITERS = " \t\r\n\f[](){}/|\\<>!?@\"^#$&~_,.:;*%+-"


def trim_text(c: Column) -> Column:
    """Strip leading and trailing Unicode white space; inner spacing stays."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def squeeze_spaces(c: Column) -> Column:
    """Turn each run of space, tab, CR, LF or form feed into one space."""
    return F.regexp_replace(c, _SQUEEZE_SPACE, " ")


def _title_case_by_char(c: Column) -> Column:
    """Title case one character at a time with a higher-order function (exact, slower)."""
    chars = F.split(F.lower(c), "")
    delimiters = F.array(*[F.lit(ch) for ch in TITLE_DELIMITERS])
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | F.array_contains(delimiters, F.get(chars, i - 1)), F.upper(ch)
        ).otherwise(ch),
    )
    return F.array_join(cased, "")


# A private-use character marking the spaces title casing inserts and then removes.
_MARK = "\ue000"
_DELIMITER_CLASS = "[" + "".join("\\" + ch if ch in "[]\\^-" else ch
                                 for ch in TITLE_DELIMITERS if ch not in " \t\r\n\f") + " \\t\\r\\n\\f]"


def title_case(c: Column) -> Column:
    """Lower-case, then upper-case each character at the start or after a delimiter.

    ``F.initcap`` only starts words after spaces ("Ana-maria"); this starts them
    after every character of :data:`TITLE_DELIMITERS` ("Ana-Maria") and leaves the
    letter after an apostrophe alone ("D'ávila"). It inserts a marked space after
    each delimiter, lets ``initcap`` do the casing and removes the marked spaces:
    three code-generated string functions. Text that already holds the marker
    takes an exact character-by-character path instead.
    """
    spaced = F.regexp_replace(F.lower(c), "(" + _DELIMITER_CLASS + ")", "$1" + _MARK + " ")
    fast = F.replace(F.initcap(spaced), F.lit(_MARK + " "), F.lit(""))
    return F.when(c.contains(_MARK), _title_case_by_char(c)).otherwise(fast)
