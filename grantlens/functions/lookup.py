"""Fixed-vocabulary lookups as literal maps (evaluated inside the JVM)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlens.schemas import ISO3_CODES, OTHER_CATEGORY, SECTION_LABELS


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def section_label(section: Column) -> Column:
    """Category label of a CPC section letter, exact key; 'Other' otherwise."""
    return F.coalesce(F.try_element_at(_literal_map(SECTION_LABELS), section), F.lit(OTHER_CATEGORY))


def iso3_of(country: Column) -> Column:
    """ISO-3 code of an ISO-2 country code; unknown codes pass through."""
    return F.coalesce(F.try_element_at(_literal_map(ISO3_CODES), country), country)


def iso2_of(code: Column) -> Column:
    """ISO-2 code of an ISO-3 code from the same list; other values pass through."""
    inverse = {v: k for k, v in ISO3_CODES.items()}
    return F.coalesce(F.try_element_at(_literal_map(inverse), code), code)
