"""Series ids: ``<item>_<store>_validation``, or ``..._evaluation`` for the second horizon."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VALIDATION = "validation"
EVALUATION = "evaluation"


def is_in_block(block: str) -> Column:
    """Check whether ``id`` is in the given submission template block (validation or evaluation)."""
    return F.col("id").contains(block)


def build_series_id(block: str = VALIDATION) -> Column:
    """Build the series id from ``item_id``, ``store_id`` and the block suffix."""
    return F.concat_ws("_", "item_id", "store_id", F.lit(block))


def swap_id_suffix(
    series_id: Column | str, old: str = EVALUATION, new: str = VALIDATION
) -> Column:
    return F.replace(series_id, F.lit(f"_{old}"), F.lit(f"_{new}"))
