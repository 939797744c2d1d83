"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) makes a changed file fail loudly and lets the
Parquet reader prune columns before it opens a row group.
"""

from pyspark.sql import types as T

CLICK_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("click_ts", T.TimestampType()),
        T.StructField("click_duration", T.DoubleType()),
        T.StructField("page_views", T.IntegerType()),
        T.StructField("purchase_amt", T.DoubleType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)

STREAM_EVENTS = T.StructType(
    [
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
    ]
)

FLOWER_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("data_version", T.StringType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("target", T.IntegerType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TRAINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("data_version", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
    ]
)

MODEL_WEIGHTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)

EVAL_SCORES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("proba", T.ArrayType(T.DoubleType())),
    ]
)

REGISTRY_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("event_ts", T.TimestampType()),
    ]
)

REGISTRY_REQUESTS = T.StructType(
    [
        T.StructField("request_seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("requested_ts", T.TimestampType()),
    ]
)

TABLES = {
    "click_log": CLICK_LOG,
    "stream_events": STREAM_EVENTS,
    "flower_samples": FLOWER_SAMPLES,
    "scoring_requests": SCORING_REQUESTS,
    "training_runs": TRAINING_RUNS,
    "model_weights": MODEL_WEIGHTS,
    "eval_scores": EVAL_SCORES,
    "registry_events": REGISTRY_EVENTS,
    "registry_requests": REGISTRY_REQUESTS,
}

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
"""The four flower measurements, in the order every feature vector and weight vector uses."""
