"""Pipeline stage that transforms radar returns into numeric model features."""

import warnings
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from echosift.functions.features import azimuth_sector
from echosift.functions.labels import has_label, is_labelled
from echosift.operators.cleaning import normalize_returns
from echosift.operators.features import (
    AzimuthSpan,
    azimuth_span,
    find_span_and_hot_tracks,
    with_row_features,
)
from echosift.operators.tracks import (
    PROFILE_COLUMNS,
    with_singleton_profile,
    with_track_profile,
)
from echosift.schema import MEASUREMENTS, TARGET
from echosift.session import materialize, limit_codegen_method_size

# Feature order is fixed: row features, then time features, then the track profile.
ROW_FEATURES = (
    *MEASUREMENTS,
    "range_km",
    "range_bin_encoded",
    "azimuth_sector",
    "doppler_abs",
    "doppler_category_encoded",
    "rcs_linear",
    "snr_linear",
    "power_ratio",
    "rcs_range_normalized",
    "rcs_snr_ratio",
    "range_doppler_product",
    "elevation_abs",
)
TIME_FEATURES = ("hour_of_day", "day_of_week")

# Track features are computed over the whole track, computed from the single row, or omitted.
TRACK_CONTEXTS = ("track", "row", "none")


class _HasTrackContext(Params):
    trackContext = Param(
        Params._dummy(),
        "trackContext",
        f"one of {TRACK_CONTEXTS}",
        TypeConverters.toString,
    )

    @property
    def track_context(self) -> str:
        context = self.getOrDefault(self.trackContext)
        if context not in TRACK_CONTEXTS:
            raise ValueError(
                f"The track context must be one of {TRACK_CONTEXTS}, not {context!r}."
            )
        return context


class FeatureBuilder(
    Estimator, _HasTrackContext, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the azimuth sectors and selects the features that the input columns support."""

    def __init__(self, track_context: str = "track"):
        super().__init__()
        self._set(trackContext=track_context)

    def fit_transform(self, dataset: DataFrame) -> tuple[DataFrame, "FeatureModel"]:
        """Return the features and the fitted stage, saving one pass over separate fit and transform calls."""
        returns = normalize_returns(dataset)
        if self.track_context == "track" and "track_id" in returns.columns:
            span, is_hot_track = find_span_and_hot_tracks(returns)
        else:
            span, is_hot_track = azimuth_span(returns), None
        stage = self._stage(returns, span)
        return stage._transform(returns, is_hot_track), stage

    def _fit(self, dataset: DataFrame) -> "FeatureModel":
        returns = normalize_returns(dataset)
        return self._stage(returns, azimuth_span(returns))

    def _stage(self, returns: DataFrame, span: AzimuthSpan) -> "FeatureModel":
        context = (
            self.track_context
            if self.track_context == "row" or "track_id" in returns.columns
            else "none"
        )
        feature_names = [
            *ROW_FEATURES,
            *(TIME_FEATURES if "ts" in returns.columns else ()),
            *(PROFILE_COLUMNS if context != "none" else ()),
        ]
        return FeatureModel()._set(
            trackContext=context, featureNames=feature_names, azimuthSpan=span
        )


class FeatureModel(
    Model, _HasTrackContext, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces the measurements with features, cast to double with nulls filled with 0. Other columns pass through.

    Except in the ``track`` context, this is a plain projection and also works on streaming DataFrames.
    """

    featureNames = Param(
        Params._dummy(),
        "featureNames",
        "the features, in order",
        TypeConverters.toListString,
    )
    azimuthSpan = Param(
        Params._dummy(),
        "azimuthSpan",
        "least and greatest azimuth seen",
        TypeConverters.toList,
    )

    @property
    def names(self) -> list[str]:
        """The feature column names, in order."""
        return self.getOrDefault(self.featureNames)

    def for_lone_returns(self) -> "FeatureModel":
        """Return a stage with the same features that treats each return as a singleton track."""
        if self.track_context != "track":
            return self
        warnings.warn(
            "This model learned from whole tracks, and misses more vessels in lone returns.",
            stacklevel=3,
        )
        return self.copy({self.trackContext: "row"})

    def with_own_sectors(self, matrix: DataFrame, measured_azimuth: str) -> DataFrame:
        """Recompute ``azimuth_sector`` with this stage's azimuth span, for a matrix produced by another stage."""
        sector = azimuth_sector(*self.getOrDefault(self.azimuthSpan), measured_azimuth)
        return matrix.withColumn(
            "azimuth_sector", coalesce(sector.cast("double"), lit(0.0))
        )

    def _transform(
        self, dataset: DataFrame, is_hot_track: Column | None = None
    ) -> DataFrame:
        limit_codegen_method_size(dataset.sparkSession)
        returns = normalize_returns(dataset)
        passthrough = [name for name in returns.columns if name not in self.names]
        if "ts" not in returns.columns:
            returns = returns.withColumn("ts", lit(None).cast("timestamp_ntz"))
        # Add row features first: in the same stage as the profile, the generated JVM method is too large to compile.
        df = with_row_features(returns, self.getOrDefault(self.azimuthSpan))
        if self.track_context == "track" and "track_id" in returns.columns:
            df = with_track_profile(df, is_hot_track)
        elif self.track_context != "none":
            df = with_singleton_profile(df)
        return df.select(
            *passthrough,
            *(expr(f"coalesce(double({name}), 0D) AS {name}") for name in self.names),
        )


def build_feature_matrix(
    detections: DataFrame, track_context: str = "track"
) -> tuple[DataFrame, FeatureModel]:
    """Return the features of the labelled detections, with the label encoded as ``y``, and the fitted stage."""
    matrix, stage = FeatureBuilder(track_context).fit_transform(
        detections.filter(is_labelled())
    )
    return matrix.withColumn("y", has_label(TARGET).cast("int")), stage


def build_training_matrix(
    detections: DataFrame, track_context: str = "track", keep: Sequence[str] = ()
) -> tuple[DataFrame, FeatureModel]:
    """Build a matrix of only the id, label, ``keep`` and feature columns, materialized for multi-pass training."""
    matrix, stage = build_feature_matrix(detections, track_context)
    return (
        materialize(matrix.select("detection_id", "label", *keep, *stage.names)),
        stage,
    )
