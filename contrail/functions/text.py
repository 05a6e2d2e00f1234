"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks and controls, NEL, no-break space and the
# Unicode space separators (the White_Space property).
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000\\x1C-\\x1F]"
)
_EDGE_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space.

    Spark's ``trim`` removes only the ASCII space, so tabs, CR/LF and the
    no-break space would survive it.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")
