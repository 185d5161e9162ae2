"""Decoding of the JSON service message carried in each landed record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six top-level message keys the KPI jobs read, spelled as the message producer spells them.
LOG_FIELDS = ("serviceName", "bussinessRst", "chargefee", "requestId",
              "receiveNotifyTime", "provinceCode")

# A bare JSON number as the value of one of these keys.
_BARE_NUMBER = (r'("(?:' + "|".join(LOG_FIELDS) + r')"\s*:\s*)'
                r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])")

# Whether a text may hold a bare number at all. Few messages do, and this is much faster to tell.
_MAYBE_NUMBER = r":\s*[-0-9]"

# Every field is declared as text, and the message is read as an element of an array that
# ends with a mark, so that text after it, or a second object, is an error rather than ignored.
PAYLOAD_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS]))

_END = "end of message"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_payload(value: Column | str = "value") -> Column:
    """Parse the message text into a struct of the six text fields plus ``corrupt``.

    ``corrupt`` is true when the text is null, empty, not JSON, or anything but one
    object; the six fields are then null. Bare numbers are quoted before parsing, which
    keeps their literal text (``10.60``, ``1e5``).
    """
    value = F.col(value) if isinstance(value, str) else value
    quoted = F.when(value.rlike(_MAYBE_NUMBER), F.regexp_replace(value, _BARE_NUMBER, '$1"$2"')).otherwise(value)
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit(f',{{"serviceName":"{_END}"}}]')), PAYLOAD_SCHEMA, _PARSE_OPTIONS)
    message = F.get(parsed, F.lit(0))
    whole = (F.size(parsed) == 2) & message.isNotNull() & (F.get(parsed, F.lit(1))["serviceName"] == _END)
    corrupt = ~F.coalesce(whole, F.lit(False))
    fields = [F.when(~corrupt, message[name]).alias(name) for name in LOG_FIELDS]
    return F.struct(corrupt.alias("corrupt"), *fields)
