"""The lenient numeric reading of a measure field (``RESPONSE_TIME``).

A JSON number gives its value. A JSON string, trimmed of white space, gives
its value when it is a decimal numeral (optional sign, digits, optional
fraction and exponent), NaN when it is ``NaN``, and 0.0 otherwise. ``true``
gives 1.0; false, null, objects and arrays give 0.0. An absent field gives
NULL, which callers treat as a rejection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnflow.functions import jsondoc

DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_TRIM = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def measure(doc: Column, name: str = "RESPONSE_TIME", json: Column | None = None) -> Column:
    kind = jsondoc.field_kind(doc, name, json)
    text = F.regexp_replace(jsondoc.string_value(doc, name), _TRIM, "")
    from_string = (
        F.when(text.rlike(DECIMAL_NUMERAL), text.cast("double"))
        .when(text == "NaN", F.lit(float("nan")))
        .otherwise(F.lit(0.0))
    )
    return (
        F.when(kind.isNull(), F.lit(None).cast("double"))
        .when(kind == "number", F.variant_get(doc[name], "$", "double"))
        .when(kind == "string", from_string)
        .when((kind == "boolean") & (jsondoc.field_json(doc, name, json) == "true"), F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
