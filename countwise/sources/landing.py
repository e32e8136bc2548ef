"""Inventory of a landing directory: which files the line reader takes, and how many lines each yields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_read_by_line_reader(path: Column | str, roots: Sequence[str], recursive: bool = False) -> Column:
    """BOOLEAN: whether a scan of ``roots`` reads the file at ``path``.

    A file is read when its name starts with neither ``_`` nor ``.`` and it sits
    directly inside one of ``roots`` (at any depth below one when ``recursive``).
    """
    p = F.col(path) if isinstance(path, str) else path
    name = F.regexp_extract(p, r"[^/]*$", 0)
    visible = ~(name.startswith("_") | name.startswith("."))
    clean = [r.rstrip("/") for r in roots]
    if recursive:
        placed = F.lit(False)
        for root in clean:
            placed = placed | p.startswith(root + "/")
    else:
        parent = F.regexp_extract(p, r"^(.*)/[^/]*$", 1)
        placed = parent.isin(clean)
    return visible & placed


def landing_file_inventory(
    listing: DataFrame,
    lines: DataFrame,
    roots: Sequence[str],
    recursive: bool = False,
) -> DataFrame:
    """One row per listed file: ``path, is_read, n_bytes, n_lines``.

    ``listing`` holds ``path`` and ``n_bytes`` of every file of the landing area,
    hidden ones included; ``lines`` is the scan of ``roots`` with a ``path``
    column in the same form.  ``n_lines`` is 0 for files that are not read and
    for read files without lines (an empty file).  Line counts are aggregated
    before the join, so the join sees one row per file on each side.
    """
    per_file = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines_read"))
    is_read = is_read_by_line_reader("path", roots, recursive)
    return (
        listing.select("path", "n_bytes")
        .join(per_file, on="path", how="left")
        .select(
            "path",
            is_read.alias("is_read"),
            F.col("n_bytes").cast("long").alias("n_bytes"),
            F.when(is_read, F.coalesce(F.col("lines_read"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_lines"),
        )
    )
