"""Topic records: UTF-8 decoding and the quarantine of undecodable payloads.

Validity follows the Unicode standard (no overlong forms, surrogates or cut
sequences). The check runs in the JVM, so a bad record never stops a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def payload_is_valid(value: Column) -> Column:
    """True for a payload that is well-formed UTF-8; null for a null payload."""
    return F.is_valid_utf8(value.cast("string"))


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Records with a decodable payload, with ``text`` added."""
    return (messages.where(F.coalesce(payload_is_valid(F.col("value")), F.lit(False)))
            .withColumn("text", F.col("value").cast("string")))


def undecodable_reason(value: Column) -> Column:
    return (F.when(value.isNull(), F.lit("null"))
            .when(~payload_is_valid(value), F.lit("invalid_utf8")))


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Records whose payload is null or not valid UTF-8, with the reason."""
    return (messages.select("partition", "offset", "value",
                            undecodable_reason(F.col("value")).alias("reason"))
            .where(F.col("reason").isNotNull()))
