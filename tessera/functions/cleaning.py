"""Column expressions that clean the free-text categories of the source tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Driver-type labels of the brake history, in their reporting order.
DRIVER_TYPES = ("aggressive", "distracted", "quality")

# Road types the scoring form accepts.
ROAD_TYPES = ("residential", "main road", "highway")

# Diagnosis codes of the tumour table: malignant is the positive class.
MALIGNANT, BENIGN = "M", "B"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def driver_type(c: str | Column = "type") -> Column:
    """Trimmed, lower-cased driver type; null unless it is one of DRIVER_TYPES."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin(*DRIVER_TYPES), t)


def road_type_text(c: str | Column = "road_type") -> Column:
    """Road type trimmed, lower-cased, underscores as spaces (may still be invalid)."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), "_", " ")


def road_type(c: str | Column = "road_type") -> Column:
    """Cleaned road type; null when missing or not one of ROAD_TYPES."""
    r = road_type_text(c)
    return F.when(r.isin(*ROAD_TYPES), r)


def diagnosis(c: str | Column = "diagnosis") -> Column:
    """Diagnosis trimmed and upper-cased; null unless it reads M or B."""
    d = F.upper(F.trim(_col(c)))
    return F.when(d.isin(MALIGNANT, BENIGN), d)


def malignant_label(c: str | Column = "diagnosis") -> Column:
    """1.0 for malignant, 0.0 for benign, null when unlabelled."""
    d = diagnosis(c)
    return F.when(d == MALIGNANT, F.lit(1.0)).when(d == BENIGN, F.lit(0.0))
