"""Data contracts for the warehouse tables: primary keys, string lengths and numeric types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from pitledger.functions.numbers import round_half_away
from pitledger.layers import gold
from pitledger.operators import upsert
from pitledger.schema import RUN_DATE

DAY = DateType()
AMOUNT = DecimalType(10, 2)
COUNT = IntegerType()

RUN_LINEAGE = ("first_run", "last_run")


@dataclass(frozen=True)
class TableContract:
    """The source mart, primary key and column types of a warehouse table."""

    mart: gold.Mart
    key: tuple[str, ...]
    types: Mapping[str, DataType]

    @property
    def update_columns(self) -> tuple[str, ...]:
        """The columns overwritten when a key matches. Other columns keep their inserted value."""
        return tuple(
            name for name in self.types if name in (*self.mart.measures, "last_run")
        )

    @property
    def schema(self) -> StructType:
        """The table's Spark schema. VARCHAR lengths are omitted, as :meth:`screen` enforces them."""
        return StructType(
            [
                StructField(
                    name, StringType() if isinstance(dtype, VarcharType) else dtype
                )
                for name, dtype in self.types.items()
            ]
        )

    def with_run_lineage(self) -> "TableContract":
        """Return a copy with columns for the first and last run date that loaded each key."""
        return replace(self, types={**self.types, **dict.fromkeys(RUN_LINEAGE, DAY)})

    def without_machine_counts(self) -> "TableContract":
        """Return a copy whose mart omits the expensive distinct machine counts.

        The same rows are rejected, since a machine count can only overflow if ``total_trips`` does.
        """
        measures = (
            name for name in self.mart.measures if name not in gold.MACHINE_COUNTS
        )
        return replace(self, mart=replace(self.mart, measures=tuple(measures)))

    def screen(self, df: DataFrame) -> DataFrame:
        """Validate mart rows, per run if ``dt`` is present, and add their rejection ``reasons``.

        The rules are ``null_key``, ``repeated_key``, ``too_long`` and ``out_of_range``.
        """
        too_long = {
            f"too_long:{name}": F.length(name) > dtype.length
            for name, dtype in self.types.items()
            if isinstance(dtype, VarcharType)
        }
        out_of_range = {
            f"out_of_range:{name}": F.col(name).isNotNull() & cast_col.isNull()
            for name, cast_col in self._typed_measures(df).items()
        }
        run_columns = [RUN_DATE] if RUN_DATE in df.columns else []
        return upsert.screen(
            df,
            [*run_columns, *self.key],
            too_long | out_of_range,
            keys_may_repeat=self.key != self.mart.groups,
        )

    def conform(self, validated_df: DataFrame) -> DataFrame:
        """Return the rows that passed validation, with measures cast to the table's types."""
        valid_df = validated_df.where(upsert.is_loadable()).drop(
            upsert.REJECTION_REASONS
        )
        return valid_df.withColumns(self._typed_measures(valid_df))

    def _typed_measures(self, df: DataFrame) -> dict[str, Column]:
        """Round and cast each measure to its target type. Out-of-range values become null."""
        cast_cols = {}
        for name in self.mart.measures:
            value, dtype = F.col(name), self.types[name]
            if not isinstance(df.schema[name].dataType, IntegralType):
                value = round_half_away(
                    value, dtype.scale if isinstance(dtype, DecimalType) else 0
                )
            cast_cols[name] = value.try_cast(dtype)
        return cast_cols


SHIFT = TableContract(
    gold.SHIFT,
    key=("operation_date", "work_shift", "material_group"),
    types={
        "operation_date": DAY,
        "work_shift": VarcharType(50),
        "material_group": VarcharType(100),
        "total_volume_bcm": AMOUNT,
        "total_trips": COUNT,
        "avg_volume_per_trip": AMOUNT,
        "total_distance_m": AMOUNT,
    },
)
DAILY = TableContract(
    gold.DAILY,
    key=("operation_date", "material_group"),
    types={
        "operation_date": DAY,
        "material_group": VarcharType(100),
        "total_volume_bcm": AMOUNT,
        "total_trips": COUNT,
        "avg_volume_per_trip": AMOUNT,
        "total_distance_m": AMOUNT,
    },
)
# The mart also groups by model, so an excavator with two models on one day has a duplicate key.
EQUIPMENT = TableContract(
    gold.EQUIPMENT,
    key=("operation_date", "excavator_code"),
    types={
        "operation_date": DAY,
        "excavator_code": VarcharType(50),
        "excavator_model": VarcharType(100),
        "total_volume_bcm": AMOUNT,
        "total_trips": COUNT,
        "avg_volume_per_trip": AMOUNT,
        "total_trucks_used": COUNT,
    },
)
ROUTES = TableContract(
    gold.ROUTES,
    key=("operation_date", "loading_area", "dumping_area", "material_group"),
    types={
        "operation_date": DAY,
        "loading_area": VarcharType(50),
        "dumping_area": VarcharType(50),
        "material_group": VarcharType(50),
        "total_volume_bcm": AMOUNT,
        "total_trips": COUNT,
        "avg_hauling_distance_m": AMOUNT,
        "total_distance_m": LongType(),
    },
)
SUPERVISOR = TableContract(
    gold.SUPERVISOR,
    key=("operation_date", "supervisor_name"),
    types={
        "operation_date": DAY,
        "supervisor_name": VarcharType(100),
        "total_volume_bcm": AMOUNT,
        "total_trips": COUNT,
        "total_excavators": COUNT,
        "total_trucks": COUNT,
    },
)

# Listed in commit order.
TABLES = (SHIFT, DAILY, EQUIPMENT, ROUTES, SUPERVISOR)


def count_contract_violations(
    validated_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``bad_rows`` per ``rule`` and ``column_name``. A row is counted once per violation."""
    return (
        validated_df.select(
            *group_by, F.explode(upsert.REJECTION_REASONS).alias("reason")
        )
        .groupBy(
            *group_by,
            F.substring_index("reason", ":", 1).alias("rule"),
            F.substring_index("reason", ":", -1).alias("column_name"),
        )
        .agg(F.count("*").alias("bad_rows"))
    )
