"""JSON payload checks over raw message bytes."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopreel.functions.times import col_of


def payload_text(value: str | Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(col_of(value).cast("string"))


def is_json_object(value: str | Column) -> Column:
    """True when the bytes are valid UTF-8 holding one JSON object and nothing else but white space.

    A parser ignores what follows a complete value. So the text is parsed as the only element of an
    array and as a member of an object: no tail can close both early. NULL bytes give false.
    """
    s = col_of(value).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), s, F.lit("]")))
    one_object = F.schema_of_variant(wrapped).startswith("ARRAY<OBJECT") & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), s, F.lit("}"))).isNotNull()
    return F.coalesce(F.is_valid_utf8(s) & one_object & as_member, F.lit(False))


RECORD_ID_FIELDS = ("transaction_id", "booking_id", "update_id", "review_id")


def record_id(value: str | Column) -> Column:
    """First non-empty string among the id fields, else ``id`` as JSON text, else 'unknown'."""
    s = F.when(is_json_object(value), col_of(value).cast("string"))
    candidates = []
    for f in RECORD_ID_FIELDS:
        # get_json_object returns strings unquoted; only a string value counts as an id here.
        v = F.get_json_object(s, f"$.{f}")
        is_string = F.regexp_like(s, F.lit(r'"' + f + r'"\s*:\s*"'))
        candidates.append(F.when(is_string & (v != ""), v))
    id_text = F.get_json_object(s, "$.id")
    return F.coalesce(*candidates, id_text, F.lit("unknown"))
