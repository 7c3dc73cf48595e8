"""Fit, store and apply logistic regression models."""

import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, rint

from mastwatch.functions.compose import create_value_grid
from mastwatch.sources.store import TableStore
from mastwatch.validation import InputError

_REGULARIZATION = 1e-4
_TOLERANCE = 1e-4
_STEPS_PER_UNIT = 20


def _feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def fit_and_store(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    store: TableStore,
    name: str,
) -> None:
    """Fit a binary classifier for ``label_col`` and publish it to the store under ``name``.

    Most examples are healthy and nearly identical. Features are therefore quantized and duplicates
    aggregated into weighted rows, so each iteration reads few rows regardless of history length.
    One all-zero example per class is added so that the fit is defined on the first day of a
    history, or when only one class has been observed.
    """
    quantized = [
        (rint(col(f) * _STEPS_PER_UNIT) / _STEPS_PER_UNIT).alias(f) for f in features
    ]
    weighted_examples = examples.groupBy(
        *quantized, col(label_col).cast("double").alias("label")
    ).count()
    zero_vector = _feature_vector([lit(0.0)] * len(features))
    prior = create_value_grid(examples.sparkSession, label=[0.0, 1.0]).select(
        zero_vector, "label", lit(1)
    )
    training_data = weighted_examples.select(
        _feature_vector(features), "label", "count"
    ).union(prior)
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    model = estimator.fit(training_data)

    model_dir = f"{name}/model-{uuid.uuid4().hex}"
    with store.update() as transaction:
        model.save(f"{store.path}/{model_dir}")
        transaction.notes[name] = {"folder": model_dir, "features": list(features)}


def with_probability(
    df: DataFrame, store: TableStore, name: str, output_col: str
) -> DataFrame:
    """Add the positive-class probability predicted by the model published under ``name``."""
    metadata = store.snapshot().notes.get(name)
    if metadata is None:
        raise InputError(f"{store.path} holds no published model {name!r}")
    model = LogisticRegressionModel.load(f"{store.path}/{metadata['folder']}")
    predictions = model.transform(df.select("*", _feature_vector(metadata["features"])))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
