"""Row-level error handling. The `error` column holds the failure reason and is null for valid rows."""

from pyspark.sql import DataFrame

from lensmood.workspace import materialize


class FailedRowsError(ValueError):
    """Raised when rows fail in a run that does not allow failures."""


def split_valid_and_failed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (without `error`) and failed rows, materializing the input once for both."""
    df = materialize(df)
    return df.filter("error IS NULL").drop("error"), df.filter("error IS NOT NULL")


def require_no_failures(failed_df: DataFrame) -> None:
    """Raise `FailedRowsError` if any rows failed, identifying a sample row by its first column."""
    if count := failed_df.count():
        raise FailedRowsError(
            f"{count} rows failed, such as {failed_df.select(failed_df.columns[0], 'error').first()}"
        )
