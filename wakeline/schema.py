"""Column names and schemas of the tables that the library reads and writes."""

MOVEMENT_FIELDS = ("heading", "speed", "course")
MEASURES = ("lon", "lat", *MOVEMENT_FIELDS)
# These seven fields form the deduplication key: rows that match on all of them are duplicates.
REPORT_FIELDS = ("timestamp", "vessel_id", *MEASURES)
INGESTED_FIELDS = (*REPORT_FIELDS, "source_file")
VESSEL_TIME_KEYS = ("timestamp", "vessel_id")
MONTH_KEYS = ("year", "month")

REPORT_SCHEMA = "timestamp bigint, vessel_id string, lon double, lat double, heading double, speed double, course double"
INGESTED_SCHEMA = f"{REPORT_SCHEMA}, source_file string"
STORE_SCHEMA = f"{INGESTED_SCHEMA}, year int, month int"
CLEAN_SCHEMA = (
    f"{INGESTED_SCHEMA}, duplicate_row boolean, missing_required boolean, invalid_geo boolean, "
    "invalid_speed boolean, invalid_heading boolean, invalid_course boolean, "
    "quarantine_reason_codes array<string>, quality_has_soft_issues boolean, "
    "event_ts timestamp, year int, month int, day int, hour int"
)
QUARANTINE_SCHEMA = f"{CLEAN_SCHEMA}, quarantine_reason_primary string"
RAW_LINE_SCHEMA = "source_file string, line_no bigint, line string"
