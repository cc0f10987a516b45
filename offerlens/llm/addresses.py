"""Spark expressions for parsing URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from offerlens.llm.text_statistics import ascii_lower

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first `://` and the next `/`, `?` or `#`; empty if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and the next `?` or `#`; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)
