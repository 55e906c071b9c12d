"""Code decoding, ratios and keys built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visa class codes of the arrival records and their labels.
VISA_CATEGORIES = {1: "business", 2: "pleasure", 3: "student"}
UNKNOWN = "unknown"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_category(col: str | Column, labels: dict, default: str = UNKNOWN) -> Column:
    """Map codes to labels; any other value, NULL included, gives ``default``."""
    c = _c(col)
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def visa_category(col: str | Column) -> Column:
    """Visa class label of an ``i94visa`` code."""
    return decode_category(col, VISA_CATEGORIES)


def ratio(part: str | Column, whole: str | Column) -> Column:
    """``part / whole`` as a double; NULL when the whole is 0 or NULL."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double"))


def hash_key(*cols: str | Column, sep: str = "\u001f") -> Column:
    """MD5 hex digest of the columns joined by a separator that text does not use.

    NULLs are written as an empty field so that the key is defined for every row.
    """
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def round_cents(col: str | Column, precision: int = 18) -> Column:
    """Round half up to cents, as a decimal."""
    return F.round(_c(col).cast("decimal(38,12)"), 2).cast(f"decimal({precision},2)")


def truncate_to_int(col: str | Column) -> Column:
    """A double truncated toward zero to an integer; NULL stays NULL, junk becomes NULL."""
    d = _c(col).cast("string").try_cast("double")
    return F.when(d.between(-2147483648.0, 2147483647.0), d.cast("long").cast("int"))


def truncate_to_long(col: str | Column) -> Column:
    """A double truncated toward zero to a long; NULL stays NULL, junk becomes NULL."""
    d = _c(col).cast("string").try_cast("double")
    return F.when(d.between(-9.2e18, 9.2e18), d.cast("long"))
