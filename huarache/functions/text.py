"""Text expressions: case- and accent-insensitive folding, matching and names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

def _bare(value: str) -> str:
    """The text without accent marks, composed or not."""
    return "".join(ch for ch in unicodedata.normalize("NFD", value) if not unicodedata.category(ch).startswith("M"))


# Every accented letter that Unicode composes from one bare letter and marks,
# aligned position by position with the bare letters. Marks of decomposed
# text are removed separately.
_ACCENTED = "".join(ch for ch in map(chr, range(0x80, 0x20000)) if ch != _bare(ch) and len(_bare(ch)) == 1 and ch == ch.lower())
_PLAIN = "".join(map(_bare, _ACCENTED))


def fold_ci_ai(col: Column | str) -> Column:
    """Lower-case text with accent marks removed, so 'Peña' and 'PENA' agree.

    Spaces are kept.  This is how the store's collation compares text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(F.lower(c), r"\p{M}", ""), _ACCENTED, _PLAIN)


def like_ci_ai(col: Column | str, term: str | None) -> Column:
    """True where the text contains ``term``, ignoring case and accents.

    In the term, '%' stands for any run of characters and '_' for exactly
    one; a backslash is a character like any other; '' matches every value and a missing term matches nothing.
    """
    if term is None:
        return F.lit(False)
    literal = fold_text(term).replace("\\", "\\\\")
    return fold_ci_ai(col).like(f"%{literal}%")


def fold_text(value: str) -> str:
    """The Python-side fold of a literal term, matching ``fold_ci_ai``."""
    marks_removed = "".join(ch for ch in value.lower() if not unicodedata.category(ch).startswith("M"))
    return marks_removed.translate(str.maketrans(_ACCENTED, _PLAIN))


def fold_sql(text: str) -> str:
    """The SQL expression that folds the SQL expression ``text`` as ``fold_ci_ai`` does."""
    return f"translate(regexp_replace(lower({text}), r'\\p{{M}}', ''), '{_ACCENTED}', '{_PLAIN}')"


def joined_name(*cols: str) -> Column:
    """Name parts joined by one space, skipping missing parts but keeping empty ones."""
    return F.concat_ws(" ", *[F.col(c) for c in cols])


def strict_name(*cols: str) -> Column:
    """Name parts joined by one space; missing if any part is missing."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(F.col(c))
    return F.concat(*parts)
