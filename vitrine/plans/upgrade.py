"""Schema upgrade of an older time dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import TIME_COLUMNS, half_label, quarter_label
from vitrine.schema import conform

# Columns a time dimension may lack when stored under an older schema, and how
# each is derived from the date.
BACKFILL = {
    "semestre": lambda d: half_label(F.month(d)),
    "nome_trimestre": lambda d: quarter_label(F.quarter(d)),
}


def upgrade_time_dimension(stored: DataFrame) -> DataFrame:
    """All ten current columns; absent ones are backfilled from ``data``.

    Existing columns keep their values, so upgrading a current table changes
    nothing.
    """
    present = {c.lower() for c in stored.columns}
    out = stored
    for name, derive in BACKFILL.items():
        if name not in present:
            out = out.withColumn(name, derive(F.col("data")))
    return conform(out.select(*TIME_COLUMNS), "dim_tempo")
