"""The classifier behind the churn and contact scores."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonemarts.sources.scratch import materialize


def fit_probability(examples: DataFrame, features: list[str]) -> Column:
    """The probability of the examples' boolean ``outcome``, as a logistic function of the features.

    If the examples don't show both outcomes, it is their smoothed base rate.
    """
    examples = materialize(examples.selectExpr(*features, "double(outcome) AS label"))
    total, positives = examples.agg(F.count("*"), F.expr("count_if(label = 1)")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        assembler.transform(examples)
    )
    # As a column expression the model is scored in generated code, with no vectors in between.
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
