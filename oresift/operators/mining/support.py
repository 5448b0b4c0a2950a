"""Support thresholds, compared with integer arithmetic so that support equal to the threshold always qualifies."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from oresift.functions.numbers import ceil_div


@dataclass(frozen=True)
class MinSupport:
    """Minimum support: a frequent itemset occurs in at least ``count`` baskets and at least ``share`` of all baskets."""

    count: float = 1
    share: Fraction = Fraction(0)

    def threshold(self, n_baskets: Column) -> Column:
        """Return the unrounded support threshold."""
        share_threshold = n_baskets * self.share.numerator / self.share.denominator
        return F.greatest(F.lit(float(self.count)), share_threshold)

    def least_count(
        self, n_baskets: Column, chunk_size: Column | None = None
    ) -> Column:
        """Return the minimum support count that meets the threshold, optionally scaled to ``chunk_size`` baskets."""
        total_baskets = F.greatest(n_baskets, F.lit(1)).cast("decimal(18, 0)")
        chunk_size = (
            total_baskets if chunk_size is None else chunk_size.cast("decimal(18, 0)")
        )
        count = Fraction(str(self.count))
        return F.greatest(
            ceil_div(chunk_size * count.numerator, total_baskets * count.denominator),
            ceil_div(chunk_size * self.share.numerator, self.share.denominator),
            F.lit(1),
        )
