"""The standard normal quantile function (inverse CDF), based on Wichura, "Algorithm AS 241" (1988)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fareloom.functions.numeric import double_sql

# Coefficients of the paper's three rational approximations, as (numerator, denominator) pairs by ascending degree.
CENTRAL_COEFFICIENTS = (
    (3.3871328727963666080e0, 1.0),
    (1.3314166789178437745e2, 4.2313330701600911252e1),
    (1.9715909503065514427e3, 6.8718700749205790830e2),
    (1.3731693765509461125e4, 5.3941960214247511077e3),
    (4.5921953931549871457e4, 2.1213794301586595867e4),
    (6.7265770927008700853e4, 3.9307895800092710610e4),
    (3.3430575583588128105e4, 2.8729085735721942674e4),
    (2.5090809287301226727e3, 5.2264952788528545610e3),
)
NEAR_TAIL_COEFFICIENTS = (
    (1.42343711074968357734e0, 1.0),
    (4.63033784615654529590e0, 2.05319162663775882187e0),
    (5.76949722146069140550e0, 1.67638483018380384940e0),
    (3.64784832476320460504e0, 6.89767334985100004550e-1),
    (1.27045825245236838258e0, 1.48103976427480074590e-1),
    (2.41780725177450611770e-1, 1.51986665636164571966e-2),
    (2.27238449892691845833e-2, 5.47593808499534494600e-4),
    (7.74545014278341407640e-4, 1.05075007164441684324e-9),
)
FAR_TAIL_COEFFICIENTS = (
    (6.65790464350110377720e0, 1.0),
    (5.46378491116411436990e0, 5.99832206555887937690e-1),
    (1.78482653991729133580e0, 1.36929880922735805310e-1),
    (2.96560571828504891230e-1, 1.48753612908506148525e-2),
    (2.65321895265761230930e-2, 7.86869131145613259100e-4),
    (1.24266094738807843860e-3, 1.84631831751005468180e-5),
    (2.71155556874348757815e-5, 1.42151175831644588870e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def _polynomial_sql(coefficients: Sequence[float], variable: str) -> str:
    constant, *higher_order = coefficients
    if not higher_order:
        return double_sql(constant)
    return f"({double_sql(constant)} + {variable} * {_polynomial_sql(higher_order, variable)})"


def _rational_sql(coefficients: Sequence[tuple[float, float]], variable: str) -> str:
    numerator, denominator = zip(*coefficients)
    return f"{_polynomial_sql(numerator, variable)} / {_polynomial_sql(denominator, variable)}"


def with_normal_quantile(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    """Add the standard normal quantile of a probability strictly between 0 and 1.

    The polynomial variables are projected separately so each is computed once per row.
    """
    quantile_sql = f"""
        CASE WHEN abs(_offset) <= 0.425D THEN _offset * {_rational_sql(CENTRAL_COEFFICIENTS, "_variable")}
             WHEN _depth <= 5D THEN sign(_offset) * {_rational_sql(NEAR_TAIL_COEFFICIENTS, "_variable")}
             ELSE sign(_offset) * {_rational_sql(FAR_TAIL_COEFFICIENTS, "_variable")} END"""
    variable_sql = """
        CASE WHEN abs(_offset) <= 0.425D THEN 0.180625D - _offset * _offset
             WHEN _depth <= 5D THEN _depth - 1.6D
             ELSE _depth - 5D END"""
    return (
        df.withColumn("_p", probability)
        .selectExpr(
            "*", "_p - 0.5D AS _offset", "sqrt(-ln(least(_p, 1D - _p))) AS _depth"
        )
        .withColumn("_variable", expr(variable_sql))
        .withColumn(output_col, expr(quantile_sql))
        .drop("_p", "_offset", "_depth", "_variable")
    )
