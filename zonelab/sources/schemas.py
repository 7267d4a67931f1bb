"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

_RIDE_HAIL_BASE_SCHEMA = """
    pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    pulocationid bigint, dolocationid bigint, trip_miles double, base_passenger_fare double"""

RIDE_HAIL_SCHEMA = f"{_RIDE_HAIL_BASE_SCHEMA}, airport_fee double, wav_match_flag string, file_month string"

# Early deliveries of the ride-hail feed stored airport_fee and wav_match_flag as integers.
EARLY_RIDE_HAIL_SCHEMA = (
    f"{_RIDE_HAIL_BASE_SCHEMA}, airport_fee int, wav_match_flag int, file_month string"
)

INPUT_SCHEMAS = {
    "raw_trips": """
        pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        pickup_longitude double, pickup_latitude double,
        dropoff_longitude double, dropoff_latitude double,
        trip_distance double, fare_amount double, passenger_count bigint, file_month string""",
    "green_2015": """
        pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
        pickup_location_id string, dropoff_location_id string,
        trip_distance double, fare_amount double, passenger_count bigint, file_month string""",
    "yellow_2024": """
        tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        pulocationid bigint, dolocationid bigint,
        trip_distance double, fare_amount double, passenger_count bigint, file_month string""",
    "fhvhv_2019_early": EARLY_RIDE_HAIL_SCHEMA,
    "fhvhv_2019_later": RIDE_HAIL_SCHEMA,
    "fhvhv_2024": RIDE_HAIL_SCHEMA,
    "taxi_zones": """
        zone_id string, zone_name string, borough string,
        zone_geom array<array<array<struct<lon: double, lat: double>>>>""",
    "dispatch_centers": """
        study_scope string, era string, time_period string,
        cluster_id bigint, centroid_lat double, centroid_lon double""",
    "layout_documents": "doc_path string, plan_id bigint, time_period string, body string",
}

LABELED_TRIPS_SCHEMA = """
    pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double,
    trip_distance double, fare_amount double, passenger_count bigint,
    pickup_hour bigint, pickup_dow bigint, pickup_month bigint,
    time_period string, day_type string"""

# Target table schema for each feed that arrives as monthly files.
FEED_SCHEMAS = {
    "yellow_2024": INPUT_SCHEMAS["yellow_2024"],
    "fhvhv_2019": RIDE_HAIL_SCHEMA,
    "fhvhv_2024": RIDE_HAIL_SCHEMA,
}
