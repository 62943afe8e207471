"""Explicit schemas for all input and stored tables.

Reading with an explicit schema skips schema inference from file footers, resolves columns by name and
upcasts narrower integer types, so files with schema drift can still be read as one table.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by ``columns``. A repeated name overrides the type in place."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


PERIOD = struct(year=INT, month=INT)

# Trips have no unique ID, so these eight columns act as the natural key within a monthly file.
TRIP_IDENTITY = struct(
    hvfhs_license_num=STRING,
    pickup_datetime=TIMESTAMP_NTZ,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    trip_miles=DOUBLE,
    base_passenger_fare=DOUBLE,
    tips=DOUBLE,
    shared_request_flag=STRING,
)
TRIPS = struct(TRIP_IDENTITY, PERIOD)
RAW_TRIPS = struct(
    TRIPS,
    dispatching_base_num=STRING,
    trip_time=BIGINT,
    tolls=DOUBLE,
    driver_pay=DOUBLE,
)
REISSUED_TRIPS = struct(
    TRIPS,
    revision=INT,
    trip_time=BIGINT,
    dispatching_base_num=STRING,
    driver_pay=DOUBLE,
    congestion_fee=DOUBLE,
)
LEGACY_TRIPS = struct(TRIPS, pickup_datetime=STRING)
CURATED_TRIPS = struct(
    TRIPS,
    platform=STRING,
    hour=INT,
    day_of_week=INT,
    total_fare=DOUBLE,
    pickup_zone=STRING,
    pickup_borough=STRING,
)

PERIOD_COLUMNS = tuple(PERIOD.names)
IDENTITY_COLUMNS = tuple(TRIP_IDENTITY.names)
TRIP_COLUMNS = tuple(TRIPS.names)
EXPLORATION_COLUMNS = tuple(name for name in TRIP_COLUMNS if name != "dolocationid")
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

ZONES = struct(locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING)
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
TEXT_LINES = struct(line_no=BIGINT, line_text=STRING)

SOURCE_FILES = struct(filename=STRING, http_status=INT, content_length=BIGINT)
PERIOD_REQUESTS = struct(
    request_id=BIGINT,
    year_text=STRING,
    month_text=STRING,
    confirm_text=STRING,
    requested_at=TIMESTAMP_NTZ,
)
INGEST_LOG = struct(
    filename=STRING,
    year=INT,
    month=INT,
    file_size_mb=DOUBLE,
    duration_s=DOUBLE,
    status=STRING,
    ingested_at=STRING,
)
INGEST_LOG_FILES = struct(log_path=STRING, log_text=STRING)
LAKE_OBJECTS = struct(object_key=STRING, size_bytes=BIGINT, last_modified=TIMESTAMP_NTZ)

# Curated trips and the rows of all mart files from several lakes built by a legacy loader.
STORED_CURATED = struct(struct(lake_id=BIGINT, chunk=INT), CURATED_TRIPS)
STORED_MARTS = struct(
    struct(lake_id=BIGINT, object_key=STRING, last_modified=TIMESTAMP_NTZ, mart=STRING),
    struct(
        platform=STRING,
        year=INT,
        month=INT,
        hour=INT,
        pickup_borough=STRING,
        pickup_zone=STRING,
    ),
    struct(
        trips=BIGINT,
        revenue=DOUBLE,
        avg_fare=DOUBLE,
        avg_miles=DOUBLE,
        shared_trips=BIGINT,
        rank=INT,
    ),
)

# Each trip is counted in two grouping sets: platform and hour, and borough and zone (``by_zone``).
# The columns of the other grouping set are null.
MONTHLY_TOTALS = struct(
    PERIOD,
    by_zone=BooleanType(),
    platform=STRING,
    hour=INT,
    pickup_borough=STRING,
    pickup_zone=STRING,
    trips=BIGINT,
    revenue=DOUBLE,
    miles=DOUBLE,
    shared_trips=BIGINT,
)
MARTS = {
    "platform_by_year": struct(
        platform=STRING,
        year=INT,
        total_trips=BIGINT,
        total_revenue=DOUBLE,
        avg_fare=DOUBLE,
        avg_miles=DOUBLE,
        shared_trips=BIGINT,
    ),
    "demand_by_hour": struct(platform=STRING, hour=INT, trips=BIGINT, avg_fare=DOUBLE),
    "borough_stats": struct(
        pickup_borough=STRING, year=INT, trips=BIGINT, revenue=DOUBLE
    ),
    "top_zones_by_month": struct(PERIOD, pickup_zone=STRING, trips=BIGINT, rank=INT),
}
