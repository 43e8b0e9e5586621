"""Retailer staging and dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import flag
from shelflift.models.mappings import GOVERNED_COLUMNS
from shelflift.operators.keys import flag_orphans
from shelflift.operators.taxonomy import normalize


def stage_retailers(
    retailers: DataFrame, taxonomy: DataFrame, *, suspect_retailers: Sequence[str]
) -> DataFrame:
    """Normalize retailers and flag suspected duplicates, which may only be merged manually.

    ``dq_orphaned_in_pos`` is always 0 because a retailer in the master cannot be orphaned.
    """
    governed_columns = GOVERNED_COLUMNS["retailers_raw"]
    retailer_id = F.upper("retailer_id")
    is_potential_duplicate = retailer_id.isin(
        [suspect_id.upper() for suspect_id in suspect_retailers]
    )
    return normalize(retailers, taxonomy, governed_columns).select(
        retailer_id.alias("retailer_id"),
        "retailer_name",
        *governed_columns,
        flag(is_potential_duplicate).alias("dq_potential_duplicate_retailer"),
        F.lit(0).alias("dq_orphaned_in_pos"),
    )


def build_retailer_dimension(staged: DataFrame) -> DataFrame:
    """Build the retailer dimension used for reporting."""
    return staged.drop("dq_orphaned_in_pos")


def flag_unknown_retailers(df: DataFrame, retailers: DataFrame) -> DataFrame:
    """Add ``dq_orphaned_retailer_id``. Expects ``retailer_id`` in ``df`` to be uppercase."""
    return flag_orphans(
        df, "retailer_id", retailers, ["upper(retailer_id)"], "dq_orphaned_retailer_id"
    )
