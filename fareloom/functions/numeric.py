"""Missing-value handling and binning of numeric columns.

Large expressions are built as SQL strings here and in the operators because each `Column` call requires a JVM round
trip. The `_sql` helpers return SQL fragments.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Format a number as a full-precision SQL double literal."""
    return "double(null)" if value is None else f"{float(value)!r}D"


def double_array(values: Iterable[float | None]) -> Column:
    """Build a literal array of doubles in a single JVM call, regardless of length."""
    return expr(f"array({', '.join(map(double_sql, values))})")


def finite_sql(name: str) -> str:
    """Return SQL that replaces NaN and infinite values with null. Spark sorts NaN above infinity."""
    return f"if(abs(double({quoted(name)})) < double('inf'), {quoted(name)}, null)"


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a column with null."""
    return expr(finite_sql(name))


def residual(actual_col: str, predicted_col: str) -> Column:
    """Return actual minus predicted, or null unless both are finite."""
    return expr(f"{finite_sql(actual_col)} - {finite_sql(predicted_col)}")


def value_range(name: str) -> Column:
    """Aggregate the min and max into a `(low, high)` struct, padding each by 0.5 if they are equal."""
    low = f"min({quoted(name)})"
    high = f"max({quoted(name)})"
    margin = f"if({low} = {high}, 0.5D, 0D)"
    return expr(f"struct({low} - {margin} AS low, {high} + {margin} AS high)")


def equal_width_bin(name: str, range_col: str, n_bins: int) -> Column:
    """Return the 1-based bin number within the `value_range` in `range_col`. The last bin includes its upper edge."""
    low = f"{quoted(range_col)}.low"
    high = f"{quoted(range_col)}.high"
    return expr(
        f"int(least({n_bins}, 1 + floor(try_divide({n_bins} * ({quoted(name)} - {low}), {high} - {low}))))"
    )


def point_in_bin(bin_col: str, range_col: str, n_bins: int, fraction: float) -> Column:
    """Return the value at `fraction` of an equal-width bin: 0 is its lower edge, 0.5 its centre, 1 its upper edge."""
    low = f"{quoted(range_col)}.low"
    high = f"{quoted(range_col)}.high"
    return expr(
        f"{low} + ({quoted(bin_col)} - 1 + {double_sql(fraction)}) * ({high} - {low}) / {n_bins}"
    )


def count_cut_points_below(name: str, cut_points: Sequence[float]) -> Column:
    """Count the cut points strictly below the value, or return null for a null value. Intended for short lists."""
    terms = [
        f"int({quoted(name)} > {double_sql(cut_point)})" for cut_point in cut_points
    ]
    return expr(" + ".join([f"if({quoted(name)} IS NULL, null, 0)", *terms]))
