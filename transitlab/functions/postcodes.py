"""Postcode normalisation keys.

Postcodes arrive in several spellings (``ab12 3cd``, ``AB123CD``, padded
seven-character forms). Three keys are derived; only U+0020 counts as a
space:

* compact: upper case, all spaces removed (``AB123CD``)
* canonical: compact with one space before the last three characters
  (``AB12 3CD``), the form used by the postcode directory's ``pcds``
* estimate: upper case, spaces removed only when the text is longer than
  seven characters, matching the padded seven-character estimate files
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def compact_key(postcode) -> Column:
    return F.upper(F.replace(_c(postcode), F.lit(" "), F.lit("")))


def canonical_key(postcode) -> Column:
    compact = compact_key(postcode)
    n = F.length(compact)
    return F.when(n >= 3, F.concat(F.substring(compact, F.lit(1), n - 3), F.lit(" "),
                                   F.right(compact, F.lit(3)))).otherwise(compact)


def estimate_key(postcode) -> Column:
    p = _c(postcode)
    return F.when(F.length(p) > 7, compact_key(p)).otherwise(F.upper(p))
