"""Read a subset of a table's files."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark formats the scheme and host of a path inconsistently across APIs.
_SCHEME_AND_HOST = "^[^/]*(//[^/]*)?"


def strip_scheme_and_host(path: Column) -> Column:
    """Remove the scheme and host from a path."""
    return F.regexp_replace(path, _SCHEME_AND_HOST, "")


def sample_by_files(df: DataFrame, n_files: int) -> DataFrame:
    """Return the rows of at most ``n_files`` evenly spaced input files; no other file is opened.

    A DataFrame without per-row file metadata, such as an aggregate, is returned unchanged.
    """
    files = sorted(df.inputFiles())
    if len(files) <= n_files:
        return df
    try:
        path = df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return df
    sampled_files = (files[i * len(files) // n_files] for i in range(n_files))
    normalized_paths = [re.sub(_SCHEME_AND_HOST, "", file) for file in sampled_files]
    return df.filter(strip_scheme_and_host(path).isin(normalized_paths))
