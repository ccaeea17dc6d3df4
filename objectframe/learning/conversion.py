"""Estimate the probability of a binary outcome, such as lead conversion."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from objectframe.functions.names import column
from objectframe.functions.text import fold_case
from objectframe.sources.scratch import stage_with_metrics

_NUM_BUCKETS = 1024
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-5

# Round the fitted weights: task completion order changes their last digits from run to run.
_WEIGHT_DIGITS = 5


@dataclass(frozen=True)
class ConversionModel:
    """Logistic regression on categorical features and log-transformed numeric features (``sizes``).

    Categorical values use feature hashing, so the model has a fixed size, needs no vocabulary and
    accepts unseen values. Null is treated as its own category. The coefficients are stored as plain
    floats, and scoring is a single column expression.
    """

    categories: Sequence[str]
    sizes: Sequence[str]
    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        outcome: str,
        categories: Sequence[str],
        sizes: Sequence[str] = (),
    ) -> ConversionModel:
        """Fit the model on the rows whose boolean ``outcome`` label is not null.

        The input is scanned once. The optimizer then iterates over the distinct feature
        combinations, weighted by frequency. If either class is absent, training is skipped and
        the model predicts the smoothed base rate for every row.
        """
        categorical = _build_categorical_features(categories)
        numeric = _build_numeric_features(sizes)
        train_df = (
            df.where(column(outcome).isNotNull())
            .withColumns({**categorical, **numeric})
            .groupBy(*categorical, *numeric, column(outcome).cast("int").alias("label"))
            .count()
        )
        train_df, metrics = stage_with_metrics(
            train_df,
            total=F.sum("count"),
            positive=F.sum(F.col("count") * F.col("label")),
        )
        total_count = metrics["total"] or 0
        positive_count = metrics["positive"] or 0
        if positive_count in (0, total_count):
            weights = [0.0] * (len(categorical) * _NUM_BUCKETS + len(numeric))
            odds = (positive_count + 1) / (total_count - positive_count + 1)
            return cls(categories, sizes, math.log(odds), weights)

        model = LogisticRegression(
            weightCol="count",
            regParam=1 / total_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(_assemble_features(train_df, list(categorical), list(numeric)))
        weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
        return cls(categories, sizes, round(model.intercept, _WEIGHT_DIGITS), weights)

    def score(self) -> Column:
        """Return a column of predicted probabilities, between 0 and 1 and never null."""
        margin, offset = F.lit(self.intercept), 0
        for bucket in _build_categorical_features(self.categories).values():
            weights_json = json.dumps(self.weights[offset : offset + _NUM_BUCKETS])
            margin += F.from_json(F.lit(weights_json), "array<double>")[bucket]
            offset += _NUM_BUCKETS
        for feature, weight in zip(
            _build_numeric_features(self.sizes).values(), self.weights[offset:]
        ):
            margin += feature * weight
        return 1 / (1 + F.exp(-margin))


def _build_categorical_features(categories: Sequence[str]) -> dict[str, Column]:
    return {
        f"_bucket{i}": F.pmod(
            F.hash(fold_case(F.trim(column(name)))), F.lit(_NUM_BUCKETS)
        )
        for i, name in enumerate(categories)
    }


def _build_numeric_features(sizes: Sequence[str]) -> dict[str, Column]:
    features = {}
    for i, name in enumerate(sizes):
        value = column(name).cast("double")
        # Bin the log in steps of 0.25 to limit cardinality; treat negative and infinite values as missing.
        binned_log = F.when(value.between(0, 1e300), F.floor(F.log1p(value) * 4) / 4)
        features[f"_magnitude{i}"] = F.coalesce(binned_log, F.lit(0.0))
        features[f"_missing{i}"] = binned_log.isNull().cast("double")
    return features


def _assemble_features(
    df: DataFrame, categorical_cols: list[str], numeric_cols: list[str]
) -> DataFrame:
    encoded_cols = [f"{name}_encoded" for name in categorical_cols]
    if categorical_cols:
        # Declare the bucket count so that buckets absent from the training data still get a weight.
        for name in categorical_cols:
            df = df.withMetadata(
                name, {"ml_attr": {"type": "nominal", "num_vals": _NUM_BUCKETS}}
            )
        encoder = OneHotEncoder(
            inputCols=categorical_cols, outputCols=encoded_cols, dropLast=False
        )
        df = encoder.fit(df).transform(df)
    assembler = VectorAssembler(
        inputCols=[*encoded_cols, *numeric_cols], outputCol="features"
    )
    return assembler.transform(df).select("features", "label", "count")
