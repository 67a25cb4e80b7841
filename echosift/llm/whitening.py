"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Without whitening, a few high-variance directions dominate distances between embeddings (Su et al., 2021). Covariance
and projection use distributed block matrix multiplication, and only the covariance matrix is collected to the driver.
Vectors are mean-centred before multiplication, so a large common offset causes no loss of precision.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from echosift.llm.model_files import load_model, save_model
from echosift.llm.row_blocks import RowBlocks

MAX_DIMENSIONS = 4096

_MODEL_KIND = "whitening"
_VECTOR_TYPE = "array<double>"


class Moments(NamedTuple):
    """The count, per-dimension sums and population covariance of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, including duplicates.

    A vector is valid if all its values are finite and its length is the most common among such vectors, with ties going
    to the greater length. Null and empty vectors are invalid. Returns zero-dimensional moments if no vector is valid.
    Raises ``ValueError`` if that length exceeds `MAX_DIMENSIONS`.
    """
    vectors = df.select(col(column).cast(_VECTOR_TYPE).alias("vector")).filter(
        is_finite_vector(col("vector"))
    )
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimensions = length_counts.agg(F.max(struct("count", "length"))["length"]).first()[
        0
    ]
    if dimensions is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have at most {MAX_DIMENSIONS} dimensions, not {dimensions}."
        )
    blocks = RowBlocks.of(
        vectors.filter(size("vector") == dimensions).withColumn("tag", lit(True)),
        dimensions,
    )
    return Moments(
        blocks.count,
        blocks.sums,
        blocks.scatter(blocks.sums / blocks.count) / blocks.count,
    )


def identity_error(df: DataFrame, column: str = "embedding") -> float:
    """Return the whitening error: the maximum absolute difference between the covariance and identity matrices."""
    covariance = compute_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, NaN or infinite values."""
    # array_contains returns null if the value is absent and the array contains a null. NaN sorts above infinity.
    is_finite = ~array_contains(vector, float("-inf")) & (
        array_max(vector) < float("inf")
    )
    return coalesce(is_finite, lit(False))


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` vectors with per-dimension ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, sorted by descending ``variances`` and signed
    so that their largest-magnitude entry is positive. ``total_variance`` includes the dropped components.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, components: int | None = None, column: str = "embedding"
    ) -> Self:
        """Fit the top ``components`` principal components (default: all) on the vectors that `compute_moments` accepts.

        Zero-variance components cannot be scaled to unit variance and are dropped, so empty input or identical vectors
        yield no components. The eigensolver breaks ties between components of equal variance.
        """
        if components is not None and components < 1:
            raise ValueError(
                f"At least one component has to be kept, not {components}."
            )
        count, sums, covariance = compute_moments(df, column)
        if not count:
            return cls(0, sums, covariance, sums, 0.0)
        variances, axes = np.linalg.eigh(covariance)
        # Ignore variance attributable to floating-point error in the eigensolver and in the subtracted mean.
        precision = len(sums) * np.finfo(float).eps
        noise_floor = (
            16 * precision * variances[-1]
            + (1024 * precision * np.abs(sums / count).max()) ** 2
        )
        top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
        return cls(
            count,
            sums,
            (axes * signs)[:, top_indices],
            variances[top_indices],
            float(np.trace(covariance)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that `save` wrote to the folder ``path``."""
        return cls(**load_model(spark, path, _MODEL_KIND))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the folder ``path``, so new vectors and search queries can be mapped to the same space."""
        save_model(spark, path, _MODEL_KIND, vars(self))

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Whiten ``column``, preserving all rows and all other columns regardless of name.

        Null, non-finite and wrong-length vectors become null. Empty input returns an empty result.
        """
        vector = col(column).cast(_VECTOR_TYPE)
        null_vector = lit(None).cast(_VECTOR_TYPE)
        is_valid = is_finite_vector(vector) & (size(vector) == len(self.sums))
        unprojected = df.withColumn(column, when(is_valid, array().cast(_VECTOR_TYPE)))
        if not len(self.variances):
            return unprojected
        row_struct = struct("*").withField(column, null_vector)
        blocks = RowBlocks.of(
            df.filter(is_valid).select(row_struct.alias("tag"), vector.alias("vector")),
            len(self.sums),
        )
        if not blocks.count:
            return unprojected
        projected = blocks.project(
            self.sums / self.count, self.axes / np.sqrt(self.variances)
        )
        whitened = projected.select(
            col("tag").withField(column, col("vector")).alias("row")
        ).select("row.*")
        return whitened.union(df.filter(~is_valid).withColumn(column, null_vector))
