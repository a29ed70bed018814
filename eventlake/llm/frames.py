"""DataFrame helpers for adding intermediate columns without colliding with input column names."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, struct, xxhash64


def make_temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = make_temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in field_names}).drop(
        temp_name
    )


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select ``columns`` alongside it."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_columns)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the original columns of a ``packed`` DataFrame and add ``result_cols``."""
    temp_name = make_temp_column_name()
    unpacked_df = df.select("row.*", struct(*result_cols).alias(temp_name))
    return with_struct_fields(unpacked_df, col(temp_name)).drop(temp_name)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)
