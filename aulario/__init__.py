"""Spark pipelines that transform captured university course catalogues into clean tables.

This module exports the transformations most often applied to callers' own DataFrames. Complete
queries and jobs are listed in ``aulario.queries``.
"""

from aulario.fields import FIELDS, SYNONYMS, SYNONYMS_WITH_APOSTROPHES
from aulario.jobs.refresh import LiveTeachings
from aulario.plans.sections import flatten_json, flatten_sections
from aulario.session import build_session
from aulario.sources.captures import CaptureFiles

__all__ = [
    "FIELDS",
    "SYNONYMS",
    "SYNONYMS_WITH_APOSTROPHES",
    "CaptureFiles",
    "LiveTeachings",
    "build_session",
    "flatten_json",
    "flatten_sections",
]
