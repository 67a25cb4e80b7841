"""Vessel type classification from track profiles."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    lit,
    when,
)

from echosift.ml.trees import (
    RandomForest,
    as_label_column,
    fit_ensemble,
    repartition_for_training,
)
from echosift.operators.signatures import VESSEL_CLASSES
from echosift.operators.skew import prefilter
from echosift.operators.splits import HOLDOUT_RATIOS, in_split, stratified_split
from echosift.operators.tracks import PROFILE_COLUMNS, track_profile
from echosift.session import materialize, with_shuffle_reuse

TYPE_FOREST = RandomForest(max_depth=8, trees=60)


def classify_vessel_type(
    vessels: DataFrame, detections: DataFrame, settings: RandomForest = TYPE_FOREST
) -> DataFrame:
    """Predict the type of every registered vessel that has normalized detections.

    Vessels that declared a known class are split into ``train`` and ``test``, and the others are ``unlabelled``.
    Predictions are null if the training set is empty.
    """
    classes = lit(list(VESSEL_CLASSES))
    track_features = track_profile(prefilter(detections, vessels, "track_id")).fillna(
        0, list(PROFILE_COLUMNS)
    )
    profiles = materialize(
        vessels.select("track_id", "vessel_type")
        .join(track_features, "track_id")
        .withColumn(
            "is_declared", col("vessel_type").isin(*VESSEL_CLASSES).eqNullSafe(True)
        )
    )
    split_df = stratified_split(
        profiles,
        HOLDOUT_RATIOS,
        settings.seed,
        strata=["is_declared"],
        id_column="track_id",
    )
    tracks = split_df.select(
        "track_id",
        "vessel_type",
        when(col("is_declared"), col("split")).otherwise("unlabelled").alias("split"),
        array_to_vector(array(*PROFILE_COLUMNS)).alias("features"),
    )
    train = tracks.filter(in_split("train"))
    if train.isEmpty():
        probabilities = lit(None).cast("array<double>")
    else:
        label = as_label_column(
            array_position(classes, col("vessel_type")) - 1, len(VESSEL_CLASSES)
        )
        train_data = with_shuffle_reuse(
            repartition_for_training(train, "track_id", settings).select(
                "features", label
            )
        )
        tracks = fit_ensemble(
            settings.estimator().setLabelCol("y"), train_data
        ).transform(tracks)
        probabilities = vector_to_array("probability")
    max_probability = array_max(probabilities)
    predicted_type = element_at(
        classes, array_position(probabilities, max_probability).cast("int")
    )
    prediction_columns = predicted_type.alias("predicted_type"), max_probability.alias(
        "confidence"
    )
    return tracks.select("track_id", "vessel_type", "split", *prediction_columns)
