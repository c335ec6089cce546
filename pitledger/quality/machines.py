"""Checks for inconsistent equipment codes and models. Cleaning leaves both as entered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitledger.functions.aggregates import weighted_mode
from pitledger.operators.columns import filter_not_null
from pitledger.operators.joins import lookup_join, replace_values
from pitledger.storage.scratch import materialise

CODE_COLUMNS = ("truck_code", "excavator_code")


def find_model_conflicts(trips_df: DataFrame) -> DataFrame:
    """Find excavators with multiple models on the same day, which the warehouse rejects.

    Returns one row per conflicting date, code and model. ``usual_model`` is the likely correct
    model: the most frequent one for that code across all dates.
    """
    daily_key = ["operation_date", "excavator_code"]
    counts_df = materialise(
        filter_not_null(trips_df, *daily_key)
        .groupBy(*daily_key, "excavator_model")
        .agg(F.count("*").alias("trips"))
    )
    conflicts_df = (
        counts_df.groupBy(*daily_key)
        .count()
        .where(F.col("count") > 1)
        .select(*daily_key)
    )
    return lookup_join(
        lookup_join(counts_df, conflicts_df, daily_key),
        _get_most_common_models(counts_df),
        ["excavator_code"],
    )


def find_spelling_variants(trips_df: DataFrame) -> DataFrame:
    """Map truck and excavator code variants to their most frequent spelling, ``usual_spelling``.

    Spellings are matched case-insensitively on their ASCII letters and digits. The marts count
    each variant as a separate machine.
    """
    normalized_code = F.upper(F.regexp_replace("spelling", "[^A-Za-z0-9]", ""))
    spellings_df = materialise(
        trips_df.unpivot([], list(CODE_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(normalized_code.alias("plain_code"), F.count("*").alias("trips"))
    )
    machine_key = ["column_name", "plain_code"]
    canonical_df = (
        spellings_df.where(F.col("plain_code") != "")
        .groupBy(*machine_key)
        .agg(
            F.count("*").alias("ways"),
            weighted_mode("spelling", "trips").alias("usual_spelling"),
        )
        .where(F.col("ways") > 1)
        .drop("ways")
    )
    return lookup_join(spellings_df, canonical_df, machine_key)


def standardize_equipment(trips_df: DataFrame) -> DataFrame:
    """Replace equipment code spellings and excavator models with their most frequent values.

    Marts built from the result count each machine once and have no duplicate excavator-day keys.
    ``trips_df`` is scanned several times and should be materialized.
    """
    variants_df = find_spelling_variants(trips_df).where(
        F.col("spelling") != F.col("usual_spelling")
    )

    def standardize_codes(df: DataFrame, code_column: str) -> DataFrame:
        mapping_df = variants_df.where(F.col("column_name") == code_column)
        return replace_values(
            df, code_column, mapping_df.select("spelling", "usual_spelling")
        )

    model_counts_df = (
        filter_not_null(trips_df, "excavator_code")
        .groupBy("excavator_code", "excavator_model")
        .agg(F.count("*").alias("trips"), F.col("excavator_code").alias("as_typed"))
    )
    model_counts_df = materialise(standardize_codes(model_counts_df, "excavator_code"))
    excavators_df = (
        lookup_join(
            model_counts_df,
            _get_most_common_models(model_counts_df),
            ["excavator_code"],
        )
        .select("as_typed", "excavator_code", "usual_model")
        .distinct()
        .toDF("excavator_code", "usual_code", "usual_model")
    )
    replacements = {
        "excavator_code": F.col("usual_code"),
        "excavator_model": F.coalesce("usual_model", "excavator_model"),
    }
    joined_df = lookup_join(
        standardize_codes(trips_df, "truck_code"),
        excavators_df,
        ["excavator_code"],
        "left",
    )
    return joined_df.withColumns(replacements).select(*trips_df.columns)


def _get_most_common_models(model_counts_df: DataFrame) -> DataFrame:
    return (
        model_counts_df.groupBy("excavator_code", "excavator_model")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("excavator_code")
        .agg(weighted_mode("excavator_model", "trips").alias("usual_model"))
    )
