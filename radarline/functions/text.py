"""Text expressions: the comparison key used for names, sites, plates and categories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the information
# separators, NEL, no-break space and the Unicode space separators.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Separators of a recipient list cell.
RECIPIENT_SEPARATORS = "[;,]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm(col: Column | str) -> Column:
    """Comparison key: Unicode upper case without trailing spaces; accents stay."""
    return F.upper(F.rtrim(_c(col)))


def is_blank(col: Column | str) -> Column:
    """NULL or only spaces."""
    c = _c(col)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def not_blank(col: Column | str) -> Column:
    """Neither NULL nor only spaces (never NULL itself)."""
    c = _c(col)
    return c.isNotNull() & (F.rtrim(c) != F.lit(""))


def fallback_if_blank(primary: Column | str, fallback: Column | str) -> Column:
    """The primary value unless it is blank, else the fallback (NULL when that is missing)."""
    return F.when(not_blank(primary), _c(primary)).otherwise(_c(fallback))


def contains_any(col: Column | str, patterns: Iterable[str]) -> Column:
    """True when the normalised text contains any of the patterns; NULL text gives NULL."""
    key = norm(col)
    out = None
    for p in patterns:
        cond = key.contains(p.upper())
        out = cond if out is None else (out | cond)
    return out if out is not None else F.lit(False)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip() does."""
    return F.regexp_replace(_c(col), STRIP_PATTERN, "")


def split_recipients(col: Column | str) -> Column:
    """Cut a recipient list at every ';' and ',' and strip each piece; empty pieces stay."""
    return F.transform(F.split(_c(col), RECIPIENT_SEPARATORS, -1), lambda x: strip_space(x))


def recipient_header(recipients: Column | str) -> Column:
    """The To header of a message: its addresses in order, joined with a comma and a blank."""
    return F.array_join(_c(recipients), ", ")


def header_value(col: Column | str) -> Column:
    """A text that is safe in a mail header: one blank for each line break, no surrounding white space."""
    return strip_space(F.regexp_replace(_c(col), "\\r\\n|[\\r\\n]", " "))


def html_escape(col: Column | str) -> Column:
    """Escape &, < and > for an HTML table cell; NULL becomes an empty cell."""
    c = F.coalesce(_c(col).cast("string"), F.lit(""))
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))
