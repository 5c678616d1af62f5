"""Set similarity measures and the minimum overlap required to reach a threshold.

The expressions read the columns ``n_common``, ``size_a`` and ``size_b``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Prevents floating-point error from rounding an exact integer bound up to the next integer.
_TOLERANCE_FACTOR = 1 - 1e-12


@dataclass(frozen=True)
class SimilarityMeasure(ABC):
    """Base class for set similarity measures.

    Two sets are similar if they score at least ``threshold`` and share at least ``min_common``
    members.
    """

    threshold: float = 0.5
    min_common: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(f"threshold must be in (0, 1], got {self.threshold}")
        if self.min_common < 1:
            raise ValueError(f"min_common must be at least 1, got {self.min_common}")

    def similarity(
        self, n_common: str = "n_common", size_a: str = "size_a", size_b: str = "size_b"
    ) -> Column:
        """Compute the similarity score, or 0 if either set is empty."""
        denominator = self._denominator(n_common, size_a, size_b)
        return expr(f"coalesce(try_divide({n_common}, {denominator}), 0D)")

    def accepts(self) -> Column:
        """Check whether a pair is similar, using integer arithmetic so exact ties qualify."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return expr(f"n_common >= {self.min_common} AND {self._reaches(ratio)}")

    def needed_overlap(self, size_a: str = "size_a", size_b: str = "size_b") -> Column:
        """Return a lower bound on the overlap of two similar sets of the given sizes."""
        return self._whole(self._overlap_between(size_a, size_b))

    def needed_with_any(self, size: str) -> Column:
        """Return a lower bound on a set's overlap with a similar set of any size."""
        return self._whole(self._overlap_with_subset(size))

    def _whole(self, overlap: str) -> Column:
        return expr(
            f"greatest(ceil({overlap} * {_TOLERANCE_FACTOR}D), {self.min_common})"
        )

    @abstractmethod
    def _denominator(self, n_common: str, size_a: str, size_b: str) -> str: ...

    @abstractmethod
    def _reaches(self, ratio: Fraction) -> str: ...

    @abstractmethod
    def _overlap_between(self, size_a: str, size_b: str) -> str: ...

    @abstractmethod
    def _overlap_with_subset(self, size: str) -> str: ...


class Jaccard(SimilarityMeasure):
    """Jaccard similarity: intersection size divided by union size."""

    def _denominator(self, n_common: str, size_a: str, size_b: str) -> str:
        return f"{size_a} + {size_b} - {n_common}"

    def _reaches(self, ratio: Fraction) -> str:
        return f"n_common * {ratio.denominator} >= (size_a + size_b - n_common) * {ratio.numerator}"

    def _overlap_between(self, size_a: str, size_b: str) -> str:
        return f"({size_a} + {size_b}) * {self.threshold / (1 + self.threshold)}D"

    def _overlap_with_subset(self, size: str) -> str:
        return f"{size} * {self.threshold}D"


class Cosine(SimilarityMeasure):
    """Cosine similarity between the sets' binary vectors."""

    def _denominator(self, n_common: str, size_a: str, size_b: str) -> str:
        return f"sqrt(double({size_a}) * {size_b})"

    def _reaches(self, ratio: Fraction) -> str:
        return (
            f"{ratio.denominator**2}BD * n_common * n_common"
            f" >= {ratio.numerator**2}BD * size_a * size_b"
        )

    def _overlap_between(self, size_a: str, size_b: str) -> str:
        return f"sqrt(double({size_a}) * {size_b}) * {self.threshold}D"

    def _overlap_with_subset(self, size: str) -> str:
        return f"{size} * {self.threshold**2}D"
