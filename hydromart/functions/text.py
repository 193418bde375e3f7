"""Text normalisation that Spark has no built-in for.

Unicode compatibility normalisation (NFKC) is not a Spark SQL function, so name folding
runs as a vectorised pandas UDF: Arrow hands whole batches to Python, and the function
only maps strings, so it stays a small helper on the side of a Spark plan.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_name(name: str | None) -> str | None:
    """NFKC form, lower case, outer white space removed, inner runs collapsed to one space."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).lower().split())


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")
