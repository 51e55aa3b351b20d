"""Target labels for the delay models.

The boundary conditions differ intentionally: a delay of exactly 15 minutes is not late for the
binary label, but is "late" for the three-class label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_MINUTES = 15.0
CLASS_NAMES = ("early", "on_time", "late")


def with_labels(flights: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Add `binary_label` (1 if late) and `class_label` (an index into `CLASS_NAMES`)."""
    delay = F.col("arr_delay")
    return flights.withColumns(
        {
            "binary_label": (delay > late_minutes).cast("int"),
            "class_label": (delay >= 0).cast("int")
            + (delay >= late_minutes).cast("int"),
        }
    )
