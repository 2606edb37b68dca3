"""Linear models that are fitted by MLlib and applied as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_score(
    estimator: Estimator,
    examples: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
) -> Column:
    """Fit a linear or logistic regression and return its linear predictor.

    Scoring then builds no feature vectors and stays in generated code. A level that training never
    saw adds nothing to the intercept.
    """
    indexed = [f"{column}_index" for column in categorical]
    encoded = [f"{column}_flags" for column in categorical]
    stages = [
        StringIndexer(
            inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=indexed, outputCols=encoded),
        VectorAssembler(inputCols=[*encoded, *numeric], outputCol="features"),
        estimator,
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(examples).stages
    weights = iter(model.coefficients.toArray().tolist())
    score = F.lit(model.intercept)
    for column, levels in zip(categorical, indexer.labelsArray):
        effects = F.map_from_arrays(
            F.lit(list(levels)), F.lit([next(weights) for _ in levels])
        )
        score += F.zeroifnull(F.try_element_at(effects, column))
    for column in numeric:
        score += F.col(column) * next(weights)
    return score
