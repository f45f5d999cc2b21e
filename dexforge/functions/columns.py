"""Column expressions used by the loaders. All run inside the JVM.

Integer parsing is strict: text that is neither blank nor an integer stops
the job with an error naming the value, instead of turning silently into
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Labels of the damage-class codes 1, 2 and 3; any other code has no label.
DAMAGE_CLASSES = {1: "status", 2: "physical", 3: "special"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    """True when the text is an optionally signed run of digits (blanks around allowed)."""
    return _col(c).rlike(INTEGER_TEXT)


def blank_to_int(c, dtype: str = "int", what: str | None = None) -> Column:
    """'' becomes NULL; any other text must parse as an integer of ``dtype``.

    Bad text or an out-of-range number raises an error when the row is
    evaluated.
    """
    c = _col(c)
    label = what or "value"
    parsed = F.when(is_integer_text(c), c.try_cast(dtype))
    failure = F.raise_error(F.concat(F.lit(f"not an integer in {label}: '"), c, F.lit("'")))
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast(dtype))
            .otherwise(F.coalesce(parsed, failure.cast(dtype))))


def int_text_cast(c, dtype: str = "int") -> Column:
    """An integer passed through text and back (``blank_to_int`` of its text);
    the value is unchanged, NULL stays NULL."""
    return blank_to_int(_col(c).cast("string"), dtype)


def try_blank_to_int(c, dtype: str = "int") -> Column:
    """Like ``blank_to_int`` but bad text gives NULL (use with ``is_bad_integer``)."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast(dtype))


def is_bad_integer(c, dtype: str = "int") -> Column:
    """True when the text is neither NULL, blank, nor an integer that fits ``dtype``."""
    c = _col(c)
    return c.isNotNull() & (c != "") & try_blank_to_int(c, dtype).isNull()


def blank_to_null(c) -> Column:
    """'' becomes NULL; the value stays text."""
    return F.nullif(_col(c), F.lit(""))


def int_to_bool(c) -> Column:
    """0 is false, any other integer true, NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c != 0)


def decode_enum(c, mapping: dict, dtype: str = "string") -> Column:
    """Simple CASE over ``mapping``; codes outside it (and NULL) give NULL."""
    c = _col(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out.otherwise(F.lit(None)).cast(dtype)


def damage_class(c) -> Column:
    return decode_enum(c, DAMAGE_CLASSES)


def fill_null(c, value) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def flatten_breaks(c) -> Column:
    """Each maximal run of form feed, CR and LF becomes one space; nothing is trimmed."""
    return F.regexp_replace(_col(c), r"[\f\r\n]+", " ")


def to_base64_line(c) -> Column:
    """Standard base64 of bytes on one line (no line wrapping)."""
    return F.regexp_replace(F.base64(_col(c)), r"[\r\n]", "")


def from_base64(c) -> Column:
    """Decode standard base64 text; malformed text raises an error."""
    return F.to_binary(_col(c), F.lit("base64"))


def is_present(c) -> Column:
    """Not NULL and, for text, not ''. White space counts as present."""
    c = _col(c)
    return c.isNotNull() & (c != "")


# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def words(c) -> Column:
    """Array of the words of a text, in order, repeats kept."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)
