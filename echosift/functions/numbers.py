"""Non-finite value handling and safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, stddev_samp, try_divide, when


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark sorts NaN above infinity, so one comparison catches all three."""
    return (
        F.expr(finite_or_null_sql(f"`{column}`"))
        if isinstance(column, str)
        else when(F.abs(column) < float("inf"), column)
    )


def finite_or_null_sql(expr: str) -> str:
    """Return the equivalent of `finite_or_null` for a Spark SQL expression string."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for a zero denominator, as is conventional for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sample_std(column: Column | str) -> Column:
    """Compute the sample standard deviation, exactly 0 for constant input however partial aggregates are merged."""
    return finite_or_null(
        stddev_samp(column) * (F.min(column) != F.max(column)).cast("double")
    )
