"""URL form decoding with strict escapes."""

from pyspark.sql import Column, functions as F

# A '%' that is not followed by two hexadecimal digits.
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def has_bad_escape(text: Column) -> Column:
    return text.rlike(BAD_ESCAPE)


def form_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes as UTF-8 and '+' as a space; null on a malformed escape.

    Invalid UTF-8 byte sequences decode to U+FFFD.
    """
    plain = ~text.contains("%") & ~text.contains("+")
    return F.when(plain, text).when(~has_bad_escape(text), F.try_url_decode(text))
