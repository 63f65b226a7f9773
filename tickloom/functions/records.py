"""Encoding bars as broker records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microsecond timestamps with an explicit offset, so an instant survives the trip.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def json_object(fields: Sequence[str], keep_nulls: bool, double_fields: Sequence[str] = ()) -> Column:
    """JSON text of the named columns.

    Spark writes a non-finite double as a quoted string ("NaN"); bar records
    carry them as the bare tokens NaN, Infinity and -Infinity, which is what
    the decoders on the other side read back as numbers.
    """
    opts = dict(JSON_OPTIONS)
    opts["ignoreNullFields"] = "false" if keep_nulls else "true"
    text = F.to_json(F.struct(*[F.col(f) for f in fields]), opts)
    if double_fields:
        keys = "|".join(double_fields)
        text = F.regexp_replace(text, f'"({keys})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return text


def utf8(c: Column) -> Column:
    return F.encode(c, "UTF-8")
