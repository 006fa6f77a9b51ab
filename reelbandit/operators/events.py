"""Prediction messages published by the scoring service.

``data`` is base64 text of JSON holding the observations and the predicted
action of each decision.  Decoding uses Spark's ``try_to_binary`` and
``from_json``: rows that fail either step are flagged, never raised on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("observations", T.ArrayType(T.StructType([
        T.StructField("observation", T.ArrayType(T.ArrayType(T.DoubleType())))]))),
    T.StructField("predicted_actions", T.ArrayType(T.StructType([
        T.StructField("predicted_action", T.ArrayType(T.LongType()))]))),
])


def parse_messages(events: DataFrame) -> DataFrame:
    """Add ``msg`` (the parsed JSON, null when undecodable) to each event row."""
    raw = F.try_to_binary(F.col("data"), F.lit("base64"))
    text = F.when(raw.isNotNull(), raw.cast("string"))
    parsed = F.from_json(text, MESSAGE_SCHEMA, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    ok = parsed.isNotNull() & (parsed["observations"].isNotNull() | parsed["predicted_actions"].isNotNull())
    return events.withColumn("msg", F.when(ok, parsed))


def explode_decisions(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per decision: observation i paired with predicted action i, up to the shorter list."""
    obs = F.col("msg.observations")
    act = F.col("msg.predicted_actions")
    n = F.least(F.coalesce(F.size(obs), F.lit(0)), F.coalesce(F.size(act), F.lit(0)))
    pairs = F.arrays_zip(F.slice(obs, 1, n).alias("o"), F.slice(act, 1, n).alias("a"))
    return (parsed.where(F.col("msg").isNotNull())
            .select(*keep, F.posexplode(pairs).alias("position", "p"))
            .select(*keep, F.col("position").cast("int").alias("position"),
                    F.try_element_at(F.col("p.o.observation"), F.lit(1)).alias("observation"),
                    F.try_element_at(F.col("p.a.predicted_action"), F.lit(1)).alias("action")))


def decode_prediction_events(events: DataFrame) -> DataFrame:
    """Every decodable row (redeliveries included) as decisions."""
    return explode_decisions(parse_messages(events), ["message_id", "publish_ts"])


def undecodable_messages(events: DataFrame) -> DataFrame:
    """Distinct message ids whose data is not base64 JSON, for quarantine."""
    return parse_messages(events).where(F.col("msg").isNull()).select("message_id", "publish_ts", "data") \
        .dropDuplicates(["message_id"])


def distinct_decisions(events: DataFrame) -> DataFrame:
    """Decisions of decodable messages, each redelivered message counted once."""
    return decode_prediction_events(events.dropDuplicates(["message_id"]))


def scoring_requests(events: DataFrame, width: int = 6) -> DataFrame:
    """Distinct decisions whose observation holds no NaN, with ``x`` the first ``width`` values."""
    dec = distinct_decisions(events)
    clean = dec.where(F.col("observation").isNotNull()
                      & ~F.exists(F.col("observation"), lambda v: v.isNull() | F.isnan(v))
                      & (F.size(F.col("observation")) >= width))
    return clean.withColumn("x", F.slice(F.col("observation"), 1, width))
