"""Column expressions: text cleanup, exact rounding, lookups and labels."""

from grantlens.functions.lookup import iso2_of, iso3_of, section_label
from grantlens.functions.numeric import (
    count_label,
    half_up_ratio,
    decade,
    decade_label,
    half_up_percent,
    round_half_even,
    signed_percent_label,
)
from grantlens.functions.text import (
    full_name,
    null_tokens_to_null,
    shorten_label,
    strip_text,
    title_case,
)

__all__ = [
    "count_label",
    "decade",
    "decade_label",
    "full_name",
    "half_up_percent",
    "half_up_ratio",
    "iso2_of",
    "iso3_of",
    "null_tokens_to_null",
    "round_half_even",
    "section_label",
    "shorten_label",
    "signed_percent_label",
    "strip_text",
    "title_case",
]
