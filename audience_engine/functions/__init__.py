"""Column expressions: everything here compiles to JVM code, no Python per row."""

from audience_engine.functions.areas import business_areas
from audience_engine.functions.dates import seconds_between, utc_day, whole_days_until
from audience_engine.functions.geohash import GEOHASH_ALPHABET, geohash
from audience_engine.functions.ids import (
    ID_COLUMNS, PLACEHOLDER_IDS, id_pairs, kind_rank, main_id, main_kind, usable_id,
)
from audience_engine.functions.tags import (
    ATTRIBUTE_PREFIXES, attribute_tags, area_tags, format_weighted_tags, keyword_tags, tag_set,
    token_tags,
)
from audience_engine.functions.text import WHITESPACE, is_blank, not_blank, split_tokens

__all__ = [
    "business_areas", "seconds_between", "utc_day", "whole_days_until", "GEOHASH_ALPHABET",
    "geohash", "ID_COLUMNS", "PLACEHOLDER_IDS", "id_pairs", "kind_rank", "main_id", "main_kind",
    "usable_id", "ATTRIBUTE_PREFIXES", "attribute_tags", "area_tags", "format_weighted_tags",
    "keyword_tags", "tag_set", "token_tags", "WHITESPACE", "is_blank", "not_blank", "split_tokens",
]
