"""Observation schemas, provider paths and the shared text-storage options."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven observation fields in storage (schema) order.
FIELDS = [
    "CityName",
    "Temperature",
    "Humidity",
    "RainIntensity",
    "WindSpeed",
    "WindDirection",
    "CreationTime",
]

# The five numeric measurements, in storage order.
MEASURES = ["Temperature", "Humidity", "RainIntensity", "WindSpeed", "WindDirection"]

# Key order of a published message: rain comes after the wind fields.
MESSAGE_KEYS = [
    "CityName",
    "Temperature",
    "Humidity",
    "WindSpeed",
    "WindDirection",
    "RainIntensity",
    "CreationTime",
]

# Provider response: the five readings under data.values, and the
# observation column each one becomes, in the provider's own order.
RESPONSE_PATHS = [
    ("temperature", "Temperature"),
    ("humidity", "Humidity"),
    ("windSpeed", "WindSpeed"),
    ("windDirection", "WindDirection"),
    ("rainIntensity", "RainIntensity"),
]


def observation_schema(int_rain: bool = False) -> T.StructType:
    """Observation schema; rain is DOUBLE by default, INT for the legacy table."""
    rain = T.IntegerType() if int_rain else T.DoubleType()
    return T.StructType(
        [
            T.StructField("CityName", T.StringType()),
            T.StructField("Temperature", T.DoubleType()),
            T.StructField("Humidity", T.DoubleType()),
            T.StructField("RainIntensity", rain),
            T.StructField("WindSpeed", T.DoubleType()),
            T.StructField("WindDirection", T.DoubleType()),
            T.StructField("CreationTime", T.TimestampType()),
        ]
    )


OBSERVATION = observation_schema()
OBSERVATION_INT_RAIN = observation_schema(int_rain=True)

# Topic records as a stream reader sees them.
MESSAGE_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Minute text used for stored and published times.
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"

# Time texts accepted when decoding a message: minutes, optionally seconds.
DECODE_TIME_FORMAT = "yyyy-MM-dd HH:mm[:ss]"

# One option set shared by the history writer, reader and catalog table, so
# that what is written reads back the same way.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "timestampFormat": MINUTE_FORMAT,
    "timeZone": "UTC",
}
