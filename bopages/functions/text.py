"""Column expressions for cleaning printed texts: trimming, amounts and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bopages.functions import arrays as A

AMOUNT = "decimal(18,4)"
# White space as Python's str.strip() understands it (Unicode White_Space plus the separators 1C-1F).
_WS = r"[\s\x{1c}-\x{1f}]"


def strip(c: Column) -> Column:
    """Trim Unicode white space (no-break spaces included) from both ends."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def folded(c: Column) -> Column:
    """The text in lower case, with the few other letters that a regex ignoring case takes for ``i`` and ``s``.

    Only a text whose folded form contains a (lower-case) word can match a pattern that needs this word.  To look for a
    word takes a small part of the time of such a pattern.
    """
    low = F.lower(c)
    for letter, plain in (("i\u0307", "i"), ("\u0131", "i"), ("\u017f", "s")):
        low = F.replace(low, F.lit(letter), F.lit(plain))
    return low


def blank_to_null(c: Column) -> Column:
    return A.once(c, lambda text: F.when(text != "", text))


def amount(c: Column, strip_currency: bool = False) -> Column:
    """Read a printed money text the way the back office parser does.

    ASCII spaces are dropped, commas become dots, and the first run of digits and dots is the
    number; NULL when that run is not a number.  The sign is lost and a no-break space ends the
    number (``1 234,56`` with one reads 1).  ``strip_currency`` also drops the signs € $ £ first.
    """
    cleaned = F.translate(c, " ", "")
    if strip_currency:
        cleaned = F.translate(cleaned, "€$£", "")
    cleaned = F.translate(cleaned, ",", ".")
    run = F.regexp_substr(cleaned, F.lit(r"[0-9.]+"))
    return F.try_cast(run, AMOUNT) if hasattr(F, "try_cast") else run.try_cast(AMOUNT)


def signed_amount(c: Column) -> Column:
    """A printed amount read in full: ``-1.234,56 €`` is -1234.56.

    A comma or dot before exactly three digits groups thousands, any other is the decimal mark.  White space of any kind,
    currency signs and letters don't count.  NULL if no number is left.
    """
    bare = F.regexp_replace(c, r"[\s\p{Z}\p{L}\p{Sc}]", "")
    plain = F.translate(F.regexp_replace(bare, r"[.,](?=[0-9]{3}(?![0-9]))", ""), ",", ".")
    return F.when(plain.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"), plain.try_cast(AMOUNT))


def amount_is_lossy(text: Column, value: Column) -> Column:
    """True when a printed amount reads as NULL, had a minus sign before its digits, or digits split by a no-break space."""
    return (
        value.isNull()
        | F.coalesce(text.rlike(r"^[^0-9]*-"), F.lit(False))
        | F.coalesce(text.rlike(r"[0-9][\x{00A0}\x{202F}][0-9]"), F.lit(False))
    )


# Whole-string date layouts tried in order: (regex with day, month, year groups in that order).
_DATE_LAYOUTS = [
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", (1, 2, 3)),
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (3, 2, 1)),
    (r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$", (1, 2, 3)),
    (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$", (1, 2, 3)),
]


def parse_date(c: Column) -> Column:
    """Parse a whole (trimmed) text as d/m/Y, Y-m-d, d-m-Y or d.m.Y; NULL unless a real calendar date."""
    return A.once(strip(c), _stripped_date)


def _stripped_date(s: Column) -> Column:
    out = None
    for pattern, (d, m, y) in _DATE_LAYOUTS:
        iso = F.format_string(
            "%s-%s-%s",
            F.regexp_extract(s, pattern, y),
            F.lpad(F.regexp_extract(s, pattern, m), 2, "0"),
            F.lpad(F.regexp_extract(s, pattern, d), 2, "0"),
        )
        candidate = F.when(s.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))
        out = candidate if out is None else F.coalesce(out, candidate)
    return out


def iso_date_text(c: Column) -> Column:
    """``YYYY-MM-DDT00:00:00`` of a parsed date, else the input unchanged; NULL for NULL or empty input."""
    d = parse_date(c)
    return F.when((c.isNull()) | (c == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(d, "yyyy-MM-dd'T'00:00:00"), c)
    )


def find_date(c: Column) -> Column:
    """First zero-padded date inside a text reordered to YYYY-MM-DD (ISO, then d/m/Y, then d.m.Y); no calendar check."""
    iso = F.regexp_substr(c, F.lit(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    slash = F.regexp_substr(c, F.lit(r"[0-9]{2}/[0-9]{2}/[0-9]{4}"))
    dots = F.regexp_substr(c, F.lit(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"))

    def reorder(s: Column) -> Column:
        return F.concat_ws("-", F.substring(s, 7, 4), F.substring(s, 4, 2), F.substring(s, 1, 2))

    return F.coalesce(iso, F.when(slash.isNotNull(), reorder(slash)), F.when(dots.isNotNull(), reorder(dots)))
