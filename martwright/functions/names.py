"""Comparison keys for personal names: one spelling per name whatever its case, marks or script.

The key of a name is computed per value in an Arrow-batched pandas UDF (Python's
``unicodedata`` has the Unicode decompositions the JVM's SQL functions lack):

1. compatibility decomposition (NFKD), then every combining mark dropped, so
   ``Jóse``, ``Jose`` and ``Jóse`` agree;
2. case folded (``ß`` becomes ``ss``);
3. letters of other scripts and Latin letters without a decomposition spelled
   in basic Latin by the tables below;
4. everything but letters and digits dropped, so blanks, hyphens, dots,
   quotes and apostrophes do not matter (``Ana-Lú`` and ``ana lu`` agree).

Placeholders for a missing value (``NA``, ``N/A``, ``null``, ``none``, empty
text) give a null key. Scripts without an alphabet (CJK) keep their characters.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Russian Cyrillic alphabet, lower case, and its Latin spelling, letter by letter.
CYRILLIC = "а б в г д е ё ж з и й к л м н о п р с т у ф х ц ч ш щ ъ ы ь э ю я".split()
CYRILLIC_LATIN = "a b v g d e e zh z i i k l m n o p r s t u f kh ts ch sh shch - y - e iu ia".split()

# Greek alphabet, lower case (with final sigma), and its Latin spelling.
GREEK = "α β γ δ ε ζ η θ ι κ λ μ ν ξ ο π ρ σ ς τ υ φ χ ψ ω".split()
GREEK_LATIN = "a b g d e z i th i k l m n x o p r s s t y f ch ps o".split()

# Latin letters that have no decomposition, and their basic Latin spelling.
LATIN_EXTRA = "ł ø đ ð þ æ œ ı ŋ".split()
LATIN_EXTRA_BASIC = "l o d d th ae oe i ng".split()

# Values that stand for a missing name.
MISSING = {"na", "null", "none", ""}

_SPELLING = {
    **{c: ("" if s == "-" else s) for c, s in zip(CYRILLIC, CYRILLIC_LATIN)},
    **dict(zip(GREEK, GREEK_LATIN)),
    **dict(zip(LATIN_EXTRA, LATIN_EXTRA_BASIC)),
}
_NOT_ALNUM = re.compile(r"[\W_]+")

# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key_of(name: str | None) -> str | None:
    """The comparison key of one name (see the module docstring)."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKD", name)
    text = "".join(c for c in text if not unicodedata.combining(c)).casefold()
    text = "".join(_SPELLING.get(c, c) for c in text)
    text = _NOT_ALNUM.sub("", text)
    return None if text in MISSING else text


@pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_of, na_action="ignore")


def name_key(name: Column | str) -> Column:
    """Column of comparison keys of a name column."""
    return _name_key(F.col(name) if isinstance(name, str) else name)
