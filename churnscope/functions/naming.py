"""Feature column names derived from page names.

A page becomes ``page_`` plus its name in lower snake case: words are split at
runs of blanks and at a lower-to-upper case change, and any other character
that is not a letter, digit or underscore becomes ``_``. ``NextSong`` gives
``page_next_song`` and ``Add to Playlist`` gives ``page_add_to_playlist``.
The Python and the Spark versions implement the same rule; tests hold them
equal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters that separate words (ASCII whitespace).
_BLANKS = "[ \\t\\n\\r\\f\\x0B]"
_CAMEL = "([a-z])([A-Z])"
_OTHER = "[^A-Za-z0-9_]"


def page_column_name_of(page: str) -> str:
    """The feature column name of one page (Python side)."""
    name = re.sub(_CAMEL, r"\1_\2", page)
    name = re.sub(f"^{_BLANKS}+|{_BLANKS}+$", "", name)
    name = re.sub(f"{_BLANKS}+", "_", name)
    name = re.sub(_OTHER, "_", name)
    return "page_" + name.lower()


def page_column_name(page: Column) -> Column:
    """The feature column name of each page (Spark side)."""
    name = F.regexp_replace(page, _CAMEL, "$1_$2")
    name = F.regexp_replace(name, f"^{_BLANKS}+|{_BLANKS}+$", "")
    name = F.regexp_replace(name, f"{_BLANKS}+", "_")
    name = F.regexp_replace(name, _OTHER, "_")
    return F.concat(F.lit("page_"), F.lower(name))
