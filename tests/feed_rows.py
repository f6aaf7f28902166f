"""Helpers of the tests: message envelopes from payloads, and rows in a fixed order."""


def envelope(spark, payloads, topic="t", partition=0, first_offset=0):
    """Envelope rows for ``payloads`` (text, bytes or None) at consecutive offsets."""
    from caseflow.schemas import ENVELOPE_SCHEMA

    rows = []
    for i, payload in enumerate(payloads):
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
        rows.append((topic, partition, first_offset + i, None, None, bytearray(value) if value is not None else None))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())
