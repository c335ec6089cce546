"""Haul trip schema: column names, data types and column groups."""

from collections.abc import Mapping

VOLUME = "production_volume_bcm"
DISTANCE = "hauling_distance_m"
ROUTE = ("loading_area", "dumping_area")

# Trips with the same values in these columns are expected to have similar load volumes.
LOAD_CLASS = ("truck_category", "material_group")

# Date of the run that wrote the snapshot, unrelated to a trip's operation date.
RUN_DATE = "dt"

# Arrival time of a batch of trips. System-generated, so reliable unlike manually entered times.
ENTERED_AT = "entered_at"

# Bronze trip schema. The two date columns are still unparsed, manually entered strings.
RAW_TRIP_TYPES = {
    "trip_ref": "bigint",
    "operation_date": "string",
    "work_shift": "string",
    "material_code": "string",
    "material_group": "string",
    "loading_area": "string",
    "dumping_area": "string",
    "production_activity": "string",
    "sampling_status": "string",
    "truck_category": "string",
    "supervisor_name": "string",
    "driver_name": "string",
    "truck_code": "string",
    "excavator_code": "string",
    "excavator_model": "string",
    VOLUME: "double",
    DISTANCE: "double",
    "sample_updated_at": "string",
    "loaded_at": "timestamp",
    "remarks": "string",
}
CLEAN_TRIP_TYPES = RAW_TRIP_TYPES | {
    "operation_date": "date",
    "sample_updated_at": "timestamp",
}

TRIP_COLUMNS = tuple(RAW_TRIP_TYPES)
OPTIONAL_COLUMNS = ("trip_ref", "loaded_at", "remarks")
REQUIRED_COLUMNS = tuple(name for name in TRIP_COLUMNS if name not in OPTIONAL_COLUMNS)

# Source file lineage of a Bronze record. Never used for duplicate detection.
FILE_COLUMNS = ("file_id", "file_name")

# Columns where case and surrounding spaces are insignificant. Excludes equipment codes.
LABEL_COLUMNS = (
    "work_shift",
    "material_code",
    "material_group",
    "loading_area",
    "dumping_area",
    "production_activity",
    "sampling_status",
    "truck_category",
    "supervisor_name",
)

UNKNOWN_DRIVER = "UNKNOWN"

# Material groups: saleable ore, and the waste that must be removed to reach it.
ORE = "ORE"
WASTE_MATERIALS = ("OVERBURDEN", "INTERBURDEN")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
