"""Strict number parsing, the report rounding rule and IPv4 numbers."""

from pyspark.sql import Column, functions as F

# ``\z`` ends a text; ``$`` would also match before a last newline.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
IPV4_TEXT = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"


def strict_int(text: Column, type_name: str = "int") -> Column:
    """An optional sign and ASCII digits within the type's range, else null.

    ``try_cast`` alone would accept surrounding blanks; the pattern rules them out.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def strict_double(text: Column) -> Column:
    """A finite decimal number, else null (NaN, Infinity and suffixes are rejected)."""
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(text.rlike(DECIMAL_TEXT) & finite, value)


def ratio(parts: Column, den: Column, k: float) -> Column:
    """``floor(100 k parts / den + 0.5) / 100`` when ``den > 0``, else 0.

    Rounds half up in binary, so ratio(1.005, 1, 1) is 1.0, unlike ``round``.
    """
    value = F.floor(F.lit(100.0 * k) * parts.cast("double") / den.cast("double") + F.lit(0.5)) / F.lit(100.0)
    return F.when(den > 0, value).otherwise(F.lit(0.0)).cast("double")


def ipv4_number(ip: Column) -> Column:
    """Dotted quad to an unsigned 32-bit number; null unless four octets 0-255."""
    parts = F.split(ip, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("int") for i in range(1, 5)]
    valid = ip.rlike(IPV4_TEXT)
    for octet in octets:
        valid = valid & octet.isNotNull() & (octet <= 255)
    number = (octets[0].cast("long") * 16777216 + octets[1].cast("long") * 65536
              + octets[2].cast("long") * 256 + octets[3].cast("long"))
    return F.when(valid, number)
