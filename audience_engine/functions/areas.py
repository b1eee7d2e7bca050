"""Business areas from reverse-geocoder JSON bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the path we read is declared; every other field of the response is
# ignored by from_json.  A level of another shape fails the parse of that
# field and yields NULL, which ends as "".
RESPONSE_SCHEMA = (
    "regeocode struct<addressComponent: struct<businessAreas: array<struct<name: string>>>>"
)


def business_areas(body: Column | str) -> Column:
    """Comma-joined ``regeocode.addressComponent.businessAreas[].name``.

    Names are kept in list order and unchanged; nameless items are skipped.
    The result is "" for a NULL or malformed body, a missing or differently
    shaped level, and an empty list.
    """
    b = F.col(body) if isinstance(body, str) else body
    # The parser stops after a complete object; as the only item of a list, text that follows it is an error.
    whole = F.concat(F.lit('{"body":['), b, F.lit('],"end":1}'))
    parsed = F.from_json(whole, f"body array<struct<{RESPONSE_SCHEMA.replace(' ', ': ', 1)}>>, end int", {"mode": "PERMISSIVE"})
    parsed = F.when((parsed["end"] == 1) & (F.size(parsed["body"]) == 1), parsed["body"][0])
    names = F.transform(parsed["regeocode"]["addressComponent"]["businessAreas"], lambda a: a["name"])
    return F.coalesce(F.array_join(F.filter(names, lambda n: n.isNotNull()), ","), F.lit(""))
