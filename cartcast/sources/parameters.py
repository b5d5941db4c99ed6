"""Convert model parameters, whose size is independent of the log's, between DataFrames and in-memory rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap the row count because parameters are sent to every task that uses them.
MAX_PARAMETER_ROWS = 5_000_000


def collect_parameter_rows(df: DataFrame) -> list[tuple]:
    """Collect a model parameter table to the driver. Raises if it exceeds the row limit or contains nulls."""
    arrow_table = df.coalesce(1).limit(MAX_PARAMETER_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_PARAMETER_ROWS:
        raise ValueError(f"a model table has more than {MAX_PARAMETER_ROWS:,} rows")
    if any(column.null_count for column in arrow_table.columns):
        raise ValueError(
            f"the model table with columns {arrow_table.column_names} holds nulls"
        )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, using Arrow so that reading it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: pa.array([row[i] for row in rows]) for i, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct).coalesce(1)
