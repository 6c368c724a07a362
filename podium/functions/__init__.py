"""Column expressions: text cleaning, lenient casts, JSON and sentinels."""

from podium.functions.casts import integer_literal, lenient_double, lenient_float, numeric_text
from podium.functions.json import (
    RESULT_FIELDS,
    decode_results,
    encode_row_json,
    payload_text,
    result_fields_schema,
)
from podium.functions.nulls import nan_to_null, sentinel_to_null
from podium.functions.text import ALLOWED_PATTERN, clean_text, null_to_text
from podium.functions.time import as_of_literal, stamp_time

__all__ = [
    "ALLOWED_PATTERN",
    "RESULT_FIELDS",
    "as_of_literal",
    "clean_text",
    "decode_results",
    "encode_row_json",
    "integer_literal",
    "lenient_double",
    "lenient_float",
    "nan_to_null",
    "null_to_text",
    "numeric_text",
    "payload_text",
    "result_fields_schema",
    "sentinel_to_null",
    "stamp_time",
]
