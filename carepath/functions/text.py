"""Text expressions: missing-value tokens, key cleaning and identifier forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepath.config import BAD_KEYS, NULL_TOKENS

# White space of any kind (by the Unicode property), tabs included.
_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def null_tokens_to_null(c: Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the value is exactly one of the missing-value tokens."""
    return F.when(~c.isin(*tokens), c)


def clean_key(c: Column) -> Column:
    """Remove surrounding white space, tabs included; inner spaces stay."""
    return F.btrim(c, F.lit(_SPACE))


def is_bad_key(cleaned: Column) -> Column:
    """True for a cleaned key that is NULL or a placeholder."""
    return cleaned.isNull() | cleaned.isin(*BAD_KEYS)


def strip_spaces(c: Column) -> Column:
    """Remove every space, for matching identifiers typed with gaps."""
    return F.replace(c, F.lit(" "), F.lit(""))


def blank_to_null(c: Column) -> Column:
    """Trimmed value, NULL when nothing is left."""
    return F.nullif(F.trim(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the value is NULL or only spaces."""
    return F.coalesce(F.trim(c), F.lit("")) == F.lit("")


def code_prefix(c: Column, n: int = 3) -> Column:
    """First ``n`` characters after upper-casing and removing every dot."""
    return F.substring(F.replace(F.upper(c), F.lit("."), F.lit("")), 1, n)


def pathway_id(key: Column, ts: Column) -> Column:
    """Lower-case hex MD5 of the key followed by the timestamp text.

    The timestamp is written ``yyyy-MM-dd HH:mm:ss`` with a fraction only when
    it is non-zero; NULL when either part is NULL.
    """
    return F.md5(F.concat(key, ts.cast("string")))
