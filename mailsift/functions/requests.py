"""Decoding of JSON prediction requests.

A request is one JSON object with a ``Body`` string.  Spark's own JSON functions limit the length of strings and the depth of nesting and
accept text after the object, so payloads are decoded with Python's parser, in Arrow batches.  Of a repeated key the last value counts, key matching
is case-sensitive, and only a JSON string is a body (numbers, objects and ``null`` are not).
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=None)
def _decoder(key: str):
    def decode(payloads):
        # Runs on the executors; defined here so it ships by value.
        import json

        import pandas as pd

        def refuse(name):
            raise ValueError(name)

        def one(payload):
            if payload is None:
                return False, None
            try:
                # Numbers stay text: they are not needed, and Python limits their digits.
                value = json.loads(payload, parse_int=lambda n: None, parse_float=lambda n: None, parse_constant=refuse)
            except (ValueError, RecursionError):
                return False, None
            body = value.get(key) if isinstance(value, dict) else None
            return isinstance(value, dict), body.encode("utf-8", "replace").decode() if isinstance(body, str) else None

        return pd.DataFrame([one(p) for p in payloads], columns=["valid", "body"])

    import pandas as pd

    decode.__annotations__ = {"payloads": pd.Series, "return": pd.DataFrame}
    return F.pandas_udf(decode, "valid boolean, body string")


def request_is_valid(payload: Column) -> Column:
    """True when ``payload`` is well-formed JSON whose top level is an object."""
    return _decoder("Body")(payload).getField("valid")


def request_body(payload: Column, key: str = "Body") -> Column:
    """String value of ``key`` in a valid request object, escapes resolved; else NULL."""
    return _decoder(key)(payload).getField("body")
