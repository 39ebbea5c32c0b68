"""Shared parsing for webhook feeds, where each request has one arbitrary, untrusted JSON payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktill.operators.frames import with_computed
from clicktill.operators.quarantine import corrupt_record_text
from clicktill.operators.skew import ensure_parallelism

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_body(
    payloads: DataFrame, fields: str | None = None, *, spread: bool = True
) -> DataFrame:
    """Parse ``payload`` into ``body``, which is null unless the payload is exactly one JSON value.

    The body is a struct of ``fields``, or a variant if none are given. Duplicate keys keep their
    last value. Spark's variant parser only supports this through a session config, which is set here.

    Spark's parsers ignore trailing content after the first value, so the payload is wrapped in an
    array between two sentinels. These contain its hash, so the payload cannot forge them.
    ``from_json`` is the fast path, but rejects the whole array if one element has the wrong type.
    Only those payloads are reparsed, with just the mismatched values set to null.

    Disable ``spread`` for input that does not come directly from a scan; see :func:`ensure_parallelism`.
    """
    payloads.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    corrupt_record = corrupt_record_text(payloads)
    df = ensure_parallelism(payloads) if spread else payloads
    df = with_computed(df, seal=F.when(corrupt_record.isNull(), F.md5("payload")))
    sentinel = F.concat(F.lit('{"seal":"'), "seal", F.lit('"}'))
    values = F.concat(sentinel, F.lit(","), "payload", F.lit(","), sentinel)
    envelope = F.concat(F.lit('{"values":['), values, F.lit("]}"))
    element_type = f"struct<seal: string, {fields}>" if fields else "variant"
    envelope_schema = f"struct<values: array<{element_type}>, misfit: string>"

    def has_sentinel_at(index: int) -> Column:
        value = F.get("frame.values", index)
        parsed_hash = (
            value["seal"] if fields else F.try_variant_get(value, "$.seal", "string")
        )
        return parsed_hash == F.col("seal")

    df = with_computed(
        df, quick=F.from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    fallback = F.try_variant_get(F.try_parse_json(envelope), "$", envelope_schema)
    matches_schema = F.col("quick.misfit").isNull()
    df = with_computed(
        df, frame=F.when(matches_schema, F.col("quick")).otherwise(fallback)
    )
    is_single_value = (
        (F.size("frame.values") == 3) & has_sentinel_at(0) & has_sentinel_at(2)
    )
    return df.select(
        *(name for name in payloads.columns if name != "payload"),
        F.coalesce(corrupt_record, "payload").alias("payload"),
        F.when(is_single_value, F.get("frame.values", 1)).alias("body"),
    )
