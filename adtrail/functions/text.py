"""Text normalisation for keyword matching.

Spark SQL has no Unicode normalisation function, but Spark ships ICU4J, whose
static Normalizer.compose(text, false) gives the NFC form; it is called through
java_method, so folding stays on the JVM with no Python worker in the task.
Lower-casing then uses Spark's lower, which agrees with Python's str.lower on
full Unicode case mapping (final sigma, dotted capital I, titlecase digraphs).
Keywords are folded on the driver with `fold`, the same rule in Python.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NFC_CLASS = "com.ibm.icu.text.Normalizer"


def fold(text: str) -> str:
    """NFC form, lower-cased: composed and decomposed accents compare equal; accents are kept."""
    return unicodedata.normalize("NFC", text).lower()


def folded(col: str | Column) -> Column:
    """The column in NFC form, lower-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    nfc = F.java_method(F.lit(NFC_CLASS), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), F.lower(nfc))
