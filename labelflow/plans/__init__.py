"""End-to-end jobs over a folder of input tables.

Every job is a function ``job(spark, folder, **params) -> JobOutput``: the
main result plus named side tables (quarantined lines, model tables,
reports) that a batch run stores next to it.  The query functions of the
same name return just the main result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class JobOutput:
    """Main result of a job and the side tables it reports."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
