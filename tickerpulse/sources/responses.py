"""Landed poll responses: validity, quarantine and flattening to one row per post.

A response payload is valid when it is one JSON value with a ``messages`` array
(an empty array is valid: it marks the end of a stream's history).  Text in single
quotes or text behind the value makes it invalid.  Posts
are read one by one with a fixed schema, so a field of another type is NULL and
the rest of the page stays; JSON escapes are decoded, so ASCII-escaped and raw
UTF-8 payloads give the same strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse import schemas

INVALID_JSON = "invalid_json"
NO_MESSAGES = "no_messages"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _sealed(schema: str) -> Column:
    """The payload and a seal behind it, parsed as one array of ``schema``.

    The parser ignores what follows a value, so a payload alone could end in
    any text.  In the array that text is an error, or the seal is not the second element.
    """
    seal = F.concat(F.lit('{"seal":"'), F.xxhash64("payload").cast("string"), F.lit('"}'))
    return F.from_json(F.concat(F.lit("["), "payload", F.lit(","), seal, F.lit("]")), f"array<{schema}>", STRICT)


def parse_payloads(responses: DataFrame) -> DataFrame:
    """Add ``posts``: the messages of a valid payload as JSON texts, NULL for an invalid one."""
    parsed = responses.withColumn("_parsed", _sealed("struct<messages: array<string>, seal: string>"))
    whole = F.get("_parsed", F.lit(1))["seal"] == F.xxhash64("payload").cast("string")
    return parsed.withColumn("posts", F.when(whole, F.get("_parsed", F.lit(0))["messages"])).drop("_parsed")


def invalid_responses(responses: DataFrame) -> DataFrame:
    """Responses without a usable messages array, with the reason and raw payload.

    ``invalid_json`` when the payload is not JSON at all (for example cut off
    mid-text); ``no_messages`` when it is JSON without a messages array (for
    example a rate-limit error body).
    """
    checked = parse_payloads(responses).where(F.col("posts").isNull())
    is_json = F.get(_sealed("string"), F.lit(1)).contains(F.xxhash64("payload").cast("string"))
    reason = F.when(is_json, F.lit(NO_MESSAGES)).otherwise(F.lit(INVALID_JSON))
    return checked.select("response_id", "symbol", "fetched_at", reason.alias("reason"),
                          "payload")


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per element of each valid payload's messages array.

    Tagged or not, repeats within a page included; ``pos`` is the 0-based array
    position.  ``sentiment_class`` is NULL for a NULL sentiment, ``{}`` or a NULL
    class, and ``id`` for one that cannot be read.
    """
    # An outer explode keeps Catalyst from testing the array in a filter of its own, with a second parse.
    exploded = parse_payloads(responses).select("response_id", "symbol", "fetched_at",
                                                F.posexplode_outer("posts").alias("pos", "_json"))
    exploded = exploded.where(F.col("pos").isNotNull()).withColumn("post", F.from_json("_json", schemas.POST))
    return exploded.select(
        "response_id",
        "symbol",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("post.id").alias("id"),
        F.col("post.created_at").alias("created_at"),
        F.col("post.body").alias("body"),
        F.col("post.sentiment.class").alias("sentiment_class"),
        F.col("post.user.username").alias("username"),
        F.col("post.user.id").alias("user_id"),
    )


def response_sizes(responses: DataFrame) -> DataFrame:
    """Per response: validity and the length of its messages array (NULL if invalid)."""
    parsed = parse_payloads(responses)
    return parsed.select("response_id", "symbol", "fetched_at", F.col("posts").isNotNull().alias("valid"),
                         F.when(F.col("posts").isNotNull(), F.size("posts")).alias("n_posts"))
