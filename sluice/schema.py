"""Column names and Spark schemas of sensor readings, messages and logs.

A reading is 16 sensor values and a label.  The feature order below is the
vector order every model is trained and scored in, so it must never change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 sensor features of one water-network reading, in model vector order.
FEATURES: list[str] = [
    "Treat_ScenarioID",
    "Treat_Level2",
    "Treat_Level1",
    "Treat_CurrentVolume",
    "Dam_Level",
    "Dam_CurrentVolume",
    "Treat_PumpFlowLiterMin",
    "Treat_Pump3",
    "Treat_Pump2",
    "Treat_Pump1",
    "Treat_LimitSwitch1",
    "Dam_Pump3",
    "Dam_Pump2",
    "Dam_Pump1",
    "Dam_LimitSwitch",
    "Dam_Chlor_Raw",
]

LABEL = "label"

# Features then label: the fields of one reading message.
READING_FIELDS: list[str] = FEATURES + [LABEL]

# Labels the classifiers know: 0.0 is normal, 1.0 is an attack.
NORMAL = 0.0
ATTACK = 1.0

# Key of a message on a topic.
MESSAGE_KEY: list[str] = ["topic", "partition", "offset"]

# Names of the two output sinks.
NORMAL_SINK = "normal-out"
ANOMALY_SINK = "anomaly-out"


def reading_schema(fields: list[str] | None = None) -> T.StructType:
    """Nullable doubles, one per reading field."""
    return T.StructType([T.StructField(c, T.DoubleType(), True) for c in (fields or READING_FIELDS)])


def csv_reading_schema(id_column: str = "reading_id") -> T.StructType:
    """The fixed CSV layout of labelled readings: an id, then the reading."""
    return T.StructType([T.StructField(id_column, T.LongType(), True)] + reading_schema().fields)


# Layout of a topic landed as a table: Kafka's own source columns.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# A serialised MLlib vector as it appears in JSON output.
VECTOR_JSON = T.StructType(
    [
        T.StructField("type", T.IntegerType(), True),
        T.StructField("size", T.IntegerType(), True),
        T.StructField("indices", T.ArrayType(T.IntegerType()), True),
        T.StructField("values", T.ArrayType(T.DoubleType()), True),
    ]
)

# A scored reading as written to an output sink.
SCORED_JSON = T.StructType(
    reading_schema().fields
    + [
        T.StructField("features", VECTOR_JSON, True),
        T.StructField("rawPrediction", VECTOR_JSON, True),
        T.StructField("probability", VECTOR_JSON, True),
        T.StructField("prediction", T.DoubleType(), True),
    ]
)

# Layout of imported network weights, one row per dense layer.
LAYER_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType(), True),
        T.StructField("layer", T.IntegerType(), True),
        T.StructField("units_in", T.IntegerType(), True),
        T.StructField("units_out", T.IntegerType(), True),
        T.StructField("activation", T.StringType(), True),
        T.StructField("weights", T.ArrayType(T.FloatType()), True),
        T.StructField("bias", T.ArrayType(T.FloatType()), True),
        T.StructField("bn_gamma", T.ArrayType(T.FloatType()), True),
        T.StructField("bn_beta", T.ArrayType(T.FloatType()), True),
        T.StructField("bn_mean", T.ArrayType(T.FloatType()), True),
        T.StructField("bn_var", T.ArrayType(T.FloatType()), True),
        T.StructField("bn_epsilon", T.DoubleType(), True),
    ]
)
