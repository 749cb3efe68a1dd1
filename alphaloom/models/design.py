"""Feature and target specification for a model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from alphaloom.functions.columns import quote_identifiers, require_columns
from alphaloom.functions.windows import Series
from alphaloom.operators.cleaning import drop_incomplete


@dataclass(frozen=True)
class DesignSpec:
    """Specifies the ``features`` used to predict ``target`` for each time series."""

    series: Series
    features: tuple[str, ...]
    target: str

    def __post_init__(self) -> None:
        if not self.features or len(set(self.variables)) < len(self.variables):
            raise ValueError(
                f"a model needs distinct inputs and a target that is none of them: {self.variables}"
            )

    @property
    def variables(self) -> list[str]:
        """The feature column names, followed by the target."""
        return [*self.features, self.target]

    def rows(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the series columns, variables and ``extra_cols``, keeping only rows where all variables are finite.

        Folds are defined by counting these rows, so every fitting function expects them as input.
        """
        require_columns(df, self.variables, "model input")
        return drop_incomplete(
            df.selectExpr(
                *quote_identifiers([*self.series.columns, *self.variables, *extra_cols])
            )
        )
