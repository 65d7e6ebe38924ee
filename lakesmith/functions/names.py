"""Reusable name normalisation, registered as a SQL function so SQL and DataFrame code share one body."""


from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NORMALIZE_NAME_FUNCTION = "normalize_device_name"

# SQL body: trim surrounding white space, then lower-case (Unicode-aware; accents are kept).
_BODY = "lower(regexp_replace(name, '^\\\\s+|\\\\s+$', ''))"


def register_normalize_name(spark: SparkSession, name: str = NORMALIZE_NAME_FUNCTION) -> str:
    """Create (or replace) the session function ``name(text)``; Spark inlines its SQL body."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(name STRING) RETURNS STRING RETURN {_BODY}"
    )
    return name


def normalize_name(col, name: str = NORMALIZE_NAME_FUNCTION) -> Column:
    """Call the registered function from DataFrame code."""
    return F.call_function(name, F.col(col) if isinstance(col, str) else col)


def register_catalog_function(
    spark: SparkSession, database: str, name: str = NORMALIZE_NAME_FUNCTION, location: str | None = None
) -> str:
    """Create the same function in a database of the catalog, callable as ``database.name(text)``.
    The database is created (at ``location`` if given) when missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    qualified = f"{database}.{name}"
    spark.sql(f"CREATE OR REPLACE FUNCTION {qualified}(name STRING) RETURNS STRING RETURN {_BODY}")
    return qualified


def fold_name():
    """A vectorized function that spells a name without case, accents and outer white space.

    Spark has no function that takes accents off, so names pass through Python in Arrow batches.
    """
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        plain = names.str.normalize("NFKD").str.replace("[\u0300-\u036f]", "", regex=True)
        return plain.str.strip().str.casefold()

    return fold


# The characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def matching_name():
    """A vectorized function that gives names one spelling if they differ in accents, case or outer white space only.

    Unlike ``fold_name`` it keeps compatibility forms apart ("\u00b2" is not "2") and takes off nonspacing marks of
    every script.
    """
    import unicodedata

    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    def spell(name: str | None) -> str | None:
        if name is None:
            return None
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return unicodedata.normalize("NFD", bare.casefold()).strip(WHITE_SPACE)

    @pandas_udf("string")
    def match(names: pd.Series) -> pd.Series:
        return names.map(spell)

    return match
