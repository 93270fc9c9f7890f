"""Which dimension versions a report joins.

Reports join sale lines to the dimension on the surrogate key the line was
loaded with. By default they keep only current versions, so the report shows
today's attributes and a member's sales recorded against a closed version drop
out; ``current_only=False`` keeps every version, so no sales are lost and each
line keeps the attributes it was loaded with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def versions(dim: DataFrame, current_only: bool = True) -> DataFrame:
    return dim.where(F.col("is_current")) if current_only else dim
