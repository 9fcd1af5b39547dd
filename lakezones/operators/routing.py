"""Routing landing files to topics by their path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakezones.datasets import LANDING_EXTENSIONS, ROUTES


def relative_path(path: Column | str, landing_root: str) -> Column:
    """The path below the landing root (the whole path if it lies elsewhere)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.startswith(landing_root), F.substring(p, len(landing_root) + 1, 1 << 30)) \
            .otherwise(p)


def route(relative: Column) -> Column:
    """Topic of a relative path: the first route whose substring it contains
    (case-sensitive, in route order); NULL when none matches."""
    topic = None
    for needle, name in ROUTES:
        cond = relative.contains(needle)
        topic = F.when(cond, F.lit(name)) if topic is None else topic.when(cond, F.lit(name))
    return topic


def extension(path: Column | str) -> Column:
    """``csv``, ``json`` or ``txt`` for an ingested file; NULL otherwise."""
    p = F.col(path) if isinstance(path, str) else path
    out = None
    for ext in LANDING_EXTENSIONS:
        cond = p.endswith(ext)
        out = F.when(cond, F.lit(ext[1:])) if out is None else out.when(cond, F.lit(ext[1:]))
    return out
