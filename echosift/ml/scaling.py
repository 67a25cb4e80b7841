"""Standardize named columns by the population standard deviation. MLlib's scaler uses the sample standard deviation."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    first,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)


def scaler_statistics(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and scale (population stddev, or 1 if constant). Both are null for empty input."""
    metrics = ("mean", "variance", "min", "max")
    summary = Summarizer.metrics("count", *metrics).summary(
        array_to_vector(array(*features))
    )
    # Summarizer fails on empty input, so group by a constant: a grouped aggregate just returns no rows.
    summary_df = matrix.groupBy(lit(True)).agg(summary.alias("summary"))
    stats_df = summary_df.agg(
        coalesce(first("summary.count"), lit(0)).alias("row_count"),
        *(first(vector_to_array(col("summary")[name])).alias(name) for name in metrics),
    )
    count = col("row_count")
    mean, variance, low, high = (col(name)[col("feature_index")] for name in metrics)
    scale = when((low == high) | (variance == 0), 1.0).otherwise(
        sqrt(variance * try_divide(count - 1, count))
    )
    return stats_df.select(
        "*", posexplode(lit(list(features))).alias("feature_index", "feature")
    ).select(
        "feature",
        "feature_index",
        count,
        mean.alias("mean_value"),
        scale.alias("scale_value"),
    )


class PopulationScaler(
    Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the mean and scale of non-null columns. If ``outputs`` is omitted, the columns are scaled in place."""

    def __init__(
        self, inputs: Sequence[str] = (), outputs: Sequence[str] | None = None
    ):
        super().__init__()
        self._set(inputCols=list(inputs), outputCols=list(outputs or inputs))

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        stats = sorted(
            scaler_statistics(dataset, self.getInputCols()).collect(),
            key=lambda row: row.feature_index,
        )
        model = PopulationScalerModel()._set(
            means=[row.mean_value for row in stats],
            scales=[row.scale_value for row in stats],
        )
        return self._copyValues(model)


class PopulationScalerModel(
    Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Subtracts each column's mean and divides by its scale."""

    means = Param(
        Params._dummy(), "means", "the mean of each input column", TypeConverters.toList
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "the scale of each input column",
        TypeConverters.toList,
    )

    def inverse(self, dataset: DataFrame) -> DataFrame:
        """Restore the input columns from the scaled ones."""
        return self._apply(
            dataset,
            "`{}` * {scale} + {mean}",
            self.getOutputCols(),
            self.getInputCols(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._apply(
            dataset,
            "(`{}` - {mean}) / {scale}",
            self.getInputCols(),
            self.getOutputCols(),
        )

    def _apply(
        self, dataset: DataFrame, formula: str, sources: list[str], targets: list[str]
    ) -> DataFrame:
        means, scales = (
            map(_sql_double_literal, self.getOrDefault(param))
            for param in (self.means, self.scales)
        )
        columns = zip(sources, targets, means, scales, strict=True)
        return dataset.withColumns(
            {
                target: expr(formula.format(source, mean=mean, scale=scale))
                for source, target, mean, scale in columns
            }
        )


def _sql_double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"
