"""Column names, keys and schemas shared by all layers."""

FLIGHT_KEY = ["FlightDate", "Carrier", "FlightNumber", "Origin", "Dest"]

# Non-key columns of a flight report. Deduplication keeps the report that sorts first by these columns, in order.
FLIGHT_FACTS = [
    "TailNum",
    "Distance",
    "ScheduledDepTime",
    "ActualDepTime",
    "ScheduledArrTime",
    "ActualArrTime",
    "DepDelay",
    "ArrDelay",
    "ScheduledElapsedTime",
]

# Data columns of the clean flights table, in output order.
FLIGHT_COLUMNS = [
    "FlightDate",
    "Carrier",
    "FlightNumber",
    "TailNum",
    "Origin",
    "Dest",
    "Distance",
    "ScheduledDepTime",
    "ActualDepTime",
    "ScheduledArrTime",
    "ActualArrTime",
    "DepDelay",
    "ArrDelay",
    "ScheduledElapsedTime",
]

# Columns that a feed may omit, mapped to their data types.
OPTIONAL_FACTS = {"Distance": "int", "ArrDelay": "int", "ScheduledElapsedTime": "int"}

AUDIT_COLUMN = "ingestion_ts_utc"

MESSAGE_ID = "update_id"
MESSAGE_TIME = "last_updated_ts_utc"
MESSAGE_COLUMNS = {MESSAGE_ID: "bigint", MESSAGE_TIME: "timestamp_ntz"}

# Maximum delay (inclusive) for a flight to count as on time.
ON_TIME_MINUTES = 15

_FLIGHT_RECORD = {
    "Year_Month_Day_Micros": "bigint",
    "UniqueCarrier": "string",
    "FlightNum": "bigint",
    "TailNum": "string",
    "Origin": "string",
    "Dest": "string",
    "Distance": "int",
    "CRSDepTime": "bigint",
    "DepTime": "bigint",
    "CRSArrTime": "bigint",
    "ArrTime": "bigint",
    "CRSElapsedTime": "int",
    "DepDelay": "string",
    "ArrDelay": "string",
}

# Raw table schemas, for formats and streams without an embedded schema.
RAW_SCHEMAS = {
    "raw_flights": {**_FLIGHT_RECORD, "Remarks": "string"},
    "raw_flight_updates": {**_FLIGHT_RECORD, **MESSAGE_COLUMNS},
    "raw_flights_partner": {
        "FL_DATE": "bigint",
        "Carrier": "string",
        "FlightNumber": "bigint",
        **dict.fromkeys(["TailNum", "Origin", "Dest"], "string"),
        "Distance": "int",
        **dict.fromkeys(["CRSDepTime", "DepTime", "CRSArrTime", "ArrTime"], "bigint"),
        **dict.fromkeys(["DEP_DELAY", "ArrDelay"], "string"),
    },
    "raw_flights_legacy": {
        "Year_Month_Day_Micros": "bigint",
        "Carrier": "string",
        "FlightNum": "bigint",
        **dict.fromkeys(["Origin", "Dest", "TailNum"], "string"),
        **dict.fromkeys(["CRSDepTime", "DepTime"], "bigint"),
        "ArrDelay": "int",
    },
    "raw_flight_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "raw_airports": {
        **dict.fromkeys(["iata", "airport", "city", "state", "country"], "string"),
        **dict.fromkeys(["lat", "long"], "double"),
    },
    "raw_carriers": dict.fromkeys(["Code", "Description"], "string"),
    "raw_carriers_alt": dict.fromkeys(
        ["CARRIER", "CARRIER_NAME", "CARRIER_GROUP"], "string"
    ),
    "raw_carrier_codes": {"CarrierCode": "string"},
    "raw_planes": dict.fromkeys(
        ["tailnum", "type", "manufacturer", "model", "year"], "string"
    ),
}
