"""Filtering and reshaping helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this keeps NaN."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def unpivot(
    rows: DataFrame,
    label: str,
    names: Sequence[str],
    id_columns: Sequence[str],
    /,
    **templates: str,
) -> DataFrame:
    """Unpivot several columns at once, producing one row per input row and entry in ``names``.

    The result has the ``id_columns``, a ``label`` column holding the name, and one column per SQL
    template, in which ``{0}`` is replaced by the name::

        unpivot(stats, "measure", MEASURES, ["data_year"], mean_value="mean_{0}")
    """
    fields = [
        f"'{{0}}' AS {label}",
        *(f"{expr} AS {name}" for name, expr in templates.items()),
    ]
    structs = ", ".join(f"struct({', '.join(fields)})".format(name) for name in names)
    return rows.selectExpr(*id_columns, f"inline(array({structs}))")
