"""Shard tokens and code normalisation."""

from pyspark.sql import Column, functions as F

# White space as a general-purpose str.strip() sees it: \t \n \v \f \r, the
# separators \x1c-\x1f, space, \x85, no-break space and the Unicode space separators.
WHITESPACE_CLASS = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_EDGE_SPACE = WHITESPACE_CLASS + "+"
# Anything outside letters, digits, underscore and hyphen becomes one underscore per run.
UNSAFE_RUN = r"[^A-Za-z0-9_-]+"
SAFE = r"^[A-Za-z0-9_-]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove all leading and trailing white space, not only spaces."""
    c = _col(c)
    return F.regexp_replace(c, f"^{_EDGE_SPACE}|{_EDGE_SPACE}$", "")


def safe_token(c, fallback: str) -> Column:
    """File-system-safe token: strip white space, replace each run of unsafe
    characters with ``_``; NULL or empty gives ``fallback``.  Case is kept."""
    c = _col(c)
    token = F.regexp_replace(strip_whitespace(c), UNSAFE_RUN, "_")
    # Nearly all codes are safe as they are; the test costs a fraction of the replacements.
    return F.when(c.rlike(SAFE), c).otherwise(F.coalesce(F.nullif(token, F.lit("")), F.lit(fallback)))


def normalize_code(c) -> Column:
    """Driver and compound codes: trim spaces (U+0020 only) and upper-case."""
    return F.upper(F.trim(_col(c)))


def strip_whitespace_sql(c: str) -> str:
    """:func:`strip_whitespace` as SQL text, for the statements the tests run in DuckDB."""
    return f"regexp_replace({c}, '^{_EDGE_SPACE}|{_EDGE_SPACE}$', '', 'g')"


def safe_token_sql(c: str, fallback: str) -> str:
    """:func:`safe_token` as SQL text."""
    return f"coalesce(nullif(regexp_replace({strip_whitespace_sql(c)}, '{UNSAFE_RUN}', '_', 'g'), ''), '{fallback}')"
