"""Column expressions for centring, clamping and averaging ratings."""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan, try_divide, when


@dataclass(frozen=True)
class RatingScale:
    """A rating scale. Models operate on ratings centred on its midpoint."""

    lowest: int = 1
    midpoint: int = 3
    highest: int = 5

    def center(self, rating_col: str = "rating") -> Column:
        """Centre a rating by subtracting the midpoint."""
        return expr(f"double({rating_col}) - {self.midpoint}")

    def clamp(self, prediction: Column) -> Column:
        """Clamp a prediction to the scale. Null and NaN predictions return null."""
        return (
            when(isnan(prediction), None)
            .when(prediction < self.lowest, float(self.lowest))
            .when(prediction > self.highest, float(self.highest))
            .otherwise(prediction)
        )


FIVE_STAR_SCALE = RatingScale()


class MeanMode(str, Enum):
    """How the mean of centred ratings is computed.

    ``TRUNCATED`` truncates each mean toward zero to an integer, so ratings 4 and 5 average to 4
    and ratings 1 and 2 average to 2. ``EXACT`` is the standard arithmetic mean.
    """

    TRUNCATED = "truncated"
    EXACT = "exact"

    def mean(self, total: Column, count: Column) -> Column:
        """Compute the mean from a sum and a count, or null if the count is zero."""
        quotient = try_divide(total, count)
        return quotient.cast("bigint") if self is MeanMode.TRUNCATED else quotient

    def mean_of_others(self, total: Column, count: Column, excluded: Column) -> Column:
        """Compute the leave-one-out mean. ``TRUNCATED`` still divides by the full count."""
        return self.mean(
            total - excluded, count if self is MeanMode.TRUNCATED else count - 1
        )


def utc_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month in UTC, regardless of the session time zone."""
    seconds = f"unix_seconds({timestamp_col})"
    day = f"date_from_unix_date(int(({seconds} - pmod({seconds}, 86400)) div 86400))"
    return expr(f"trunc({day}, 'month')")
