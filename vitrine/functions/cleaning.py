"""Column expressions that turn spreadsheet text into typed values.

Every function takes and returns a :class:`pyspark.sql.Column`, so the work
stays inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around values: tab, line feed, vertical tab, form feed,
# carriage return, U+0085, and the Unicode space separators (space, no-break
# space U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x85"
    " \u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Each pattern takes the white space around a value along, so values need no trimming first.
_AROUND = f"[{WHITE_SPACE}]*"
# A plain decimal numeral: optional sign, digits with at most one point.
_NUMERAL = rf"^{_AROUND}([+-]?(?:\d+(?:\.\d*)?|\.\d+)){_AROUND}$"
# A whole number written as a numeral: digits first, any fraction all zeros
# ('7', '7.', '7.00', '-3'); group 1 is the signed integer part.
_WHOLE_NUMERAL = rf"^{_AROUND}([+-]?\d+)(?:\.0*)?{_AROUND}$"
# Group 1 is the signed integer part of a numeral ('2.9' gives '2').
_INTEGER_PART = rf"^{_AROUND}([+-]?\d*)(?:\.\d*)?{_AROUND}$"
# Dates that a cast reads as the format yyyy-MM-dd does, in a fraction of the time.
_PLAIN_DATE = r"^[1-9]\d{3}-\d{2}-\d{2}$"

NOT_INFORMED = "Não Informado"
NOT_FOUND = "Não Encontrado"

# Spellings of gender that map to the two stored labels, after trimming and upper-casing.
GENDER_LABELS = {"M": "Masculino", "MASCULINO": "Masculino", "F": "Feminino", "FEMININO": "Feminino"}

DEFAULT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_money(c: Column) -> Column:
    """Spreadsheet money text to ``decimal(15,2)``.

    Trims, repairs the ``.,`` export fault (``2278.,8`` is 2278.80), then
    accepts only a plain decimal numeral, rounded half away from zero to two
    places.  Anything else (``1,5``, ``R$ 10,00``, ``inf``, ``1_000``) and any
    value beyond ``decimal(15,2)`` is null.
    """
    repaired = F.replace(c, F.lit(".,"), F.lit("."))
    return F.regexp_extract(repaired, _NUMERAL, 1).try_cast("decimal(15,2)")


def parse_id(c: Column) -> Column:
    """Id text to a nullable int: ``7``, ``7.0`` and `` 7 `` give 7.

    Fractional values (``7.5``), junk and values outside int range are null.
    """
    return F.regexp_extract(c, _WHOLE_NUMERAL, 1).try_cast("int")


def parse_quantity(c: Column) -> Column:
    """Quantity text to int, truncated toward zero; junk, null or overflow give 0."""
    whole = F.regexp_extract(c, _INTEGER_PART, 1)
    return F.coalesce(whole.try_cast("int"), F.lit(0))


def parse_date(c: Column, formats: tuple[str, ...] = DEFAULT_DATE_FORMATS) -> Column:
    """Date text under declared formats; invalid dates and other text are null."""
    s = strip(c)
    parsed = F.coalesce(*[F.try_to_date(s, fmt) for fmt in formats])
    return F.when(c.rlike(_PLAIN_DATE), c.try_cast("date")).otherwise(parsed) if formats[0] == "yyyy-MM-dd" else parsed


def standardize_gender(c: Column) -> Column:
    """Free-text gender to 'Masculino', 'Feminino' or null."""
    key = F.upper(strip(c))
    mapping = F.create_map(*[F.lit(x) for kv in GENDER_LABELS.items() for x in kv])
    return F.try_element_at(mapping, key)


def default_then_strip(c: Column, default: str = NOT_INFORMED) -> Column:
    """Null becomes ``default``; the value is then trimmed (spaces only become '')."""
    return strip(F.coalesce(c, F.lit(default)))


def strip_or_default(c: Column, default: str = NOT_FOUND) -> Column:
    """Trimmed value; null or empty after trimming becomes ``default``."""
    return F.coalesce(F.nullif(strip(c), F.lit("")), F.lit(default))


def store_label(store_id: Column, city: Column) -> Column:
    """Display label 'Loja {id} - {city}' from an int id and a cleaned city."""
    return F.concat(F.lit("Loja "), store_id.cast("string"), F.lit(" - "), city)
