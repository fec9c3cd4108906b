"""Company tax-id cleaning and display, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tax_id(raw: Column | str) -> Column:
    """Clean a raw company id into its 14-digit key.

    Trims surrounding white space, removes a trailing ``.0`` (ids that went
    through a float column), keeps the digits and left-pads them with zeros.
    Masked ids (``NN.NNN.NNN/NNNN-NN``) and their bare digits give the same key.
    Values without digits or with more than 14 digits cannot be keys: NULL.
    Ids that already are 14 digits (most of them) skip the rewriting.
    """
    c = _col(raw)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    digits = F.regexp_replace(F.regexp_replace(trimmed, r"\.0$", ""), r"[^0-9]", "")
    n = F.length(digits)
    cleaned = F.when((n >= 1) & (n <= KEY_LENGTH), F.lpad(digits, KEY_LENGTH, "0"))
    already_key = (F.length(c) == KEY_LENGTH) & c.rlike(r"^[0-9]{14}$")
    return F.when(already_key, c).otherwise(cleaned)


def format_tax_id(key: Column | str) -> Column:
    """Masked display form ``NN.NNN.NNN/NNNN-NN`` of a 14-digit key; NULL stays NULL."""
    k = _col(key)
    return F.concat(
        F.substring(k, 1, 2), F.lit("."), F.substring(k, 3, 3), F.lit("."), F.substring(k, 6, 3),
        F.lit("/"), F.substring(k, 9, 4), F.lit("-"), F.substring(k, 13, 2),
    )


def activity_code(code: Column | str) -> Column:
    """Seven-digit activity code text; the integer column loses leading zeros."""
    c = _col(code)
    return F.when(c.isNotNull(), F.lpad(c.cast("string"), 7, "0"))


def activity_prefix(code_text: Column | str) -> Column:
    """Division (first two digits) of a padded activity code; NULL as ``00``."""
    return F.substring(F.coalesce(_col(code_text), F.lit("0000000")), 1, 2)
