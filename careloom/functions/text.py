"""Column expressions for cleaning and normalising manually entered text and codes."""

import string

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
)

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def clean_text(text: Column | str) -> Column:
    """Trim Unicode whitespace, then double quotes. Return null if the result is empty."""
    unquoted = btrim(regexp_replace(text, _OUTER_WHITE_SPACE, ""), lit('"'))
    return nullif(unquoted, lit(""))


def strip_code_dots(code: Column | str) -> Column:
    """Remove dots from a CIM10 code to match discharge records: ``A00.1`` becomes ``A001``."""
    return replace(code, lit("."), lit(""))


def tidy_code(code: Column | str) -> Column:
    """Remove dots and spaces from a manually entered code and uppercase its ASCII letters."""
    return translate(code, string.ascii_lowercase + ". ", string.ascii_uppercase)


def concept_label(prefix: str, code: Column | str) -> Column:
    """Build a fallback label for an unlabelled code by prepending ``prefix``."""
    return concat_ws("", lit(prefix), code)


def fold_name(name: Column | str) -> Column:
    """Normalise a name to lowercase, single-spaced words without accents or punctuation.

    Composed, decomposed and full-width forms give the same result in any script. Spark has no
    built-in Unicode normalisation, so this uses a Python UDF and is intended for lookup tables.
    """
    nfkd_udf = arrow_udf(lambda names: pc.utf8_normalize(names, "NFKD"), "string")
    casefolded = lower(upper(_strip_combining_marks(nfkd_udf(name))))
    return trim(
        regexp_replace(_strip_combining_marks(casefolded), r"[^\p{L}\p{N}]+", " ")
    )


def _strip_combining_marks(text: Column) -> Column:
    return regexp_replace(text, r"\p{M}+", "")
