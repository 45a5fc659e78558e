"""Column lists, fixed vocabularies and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extracts: the columns each cleaning job reads, selected by name.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "patent_raw": ("patent_id", "patent_type", "patent_date", "patent_title"),
    "abstract_raw": ("patent_id", "patent_abstract"),
    "inventor_raw": (
        "patent_id",
        "inventor_id",
        "disambig_inventor_name_first",
        "disambig_inventor_name_last",
        "location_id",
    ),
    "location_raw": ("location_id", "disambig_country"),
    "assignee_raw": (
        "patent_id",
        "assignee_id",
        "disambig_assignee_organization",
        "disambig_assignee_individual_name_first",
        "disambig_assignee_individual_name_last",
        "assignee_type",
    ),
    "cpc_raw": ("patent_id", "cpc_section", "cpc_class", "cpc_subclass", "cpc_type"),
}

# Further documented columns of each extract: no cleaning job reads them, but
# landing keeps them when the extract has them.
RAW_EXTRA_COLUMNS: dict[str, tuple[str, ...]] = {
    "patent_raw": ("wipo_kind", "num_claims", "withdrawn"),
    "abstract_raw": (),
    "inventor_raw": ("inventor_sequence", "gender_code"),
    "location_raw": ("disambig_city", "disambig_state", "latitude", "longitude", "county_fips"),
    "assignee_raw": ("assignee_sequence", "location_id"),
    "cpc_raw": ("cpc_sequence", "cpc_group"),
}

# Extracts that may be absent; every other one is required.
OPTIONAL_EXTRACTS = frozenset({"cpc_raw"})

# Names under which the extracts are published.
PUBLISHED_FILES: dict[str, str] = {
    "patent_raw": "g_patent.tsv",
    "abstract_raw": "g_patent_abstract.tsv",
    "inventor_raw": "g_inventor_disambiguated.tsv",
    "location_raw": "g_location_disambiguated.tsv",
    "assignee_raw": "g_assignee_disambiguated.tsv",
    "cpc_raw": "g_cpc_current.tsv",
}


def published_files(folder: str) -> dict[str, str]:
    """Paths of the extracts in a folder of files under their published names."""
    return {name: f"{folder.rstrip('/')}/{file}" for name, file in PUBLISHED_FILES.items()}


# Name of the column that carries a raw row's position in its extract.
ORDER_COL = "_ord"

# Text values read as missing, matched exactly and case-sensitively (the
# default missing-value markers of common TSV readers), plus the empty string.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters removed at both ends when text is stripped: every code point that
# Unicode-aware string stripping treats as whitespace (tab, line breaks,
# information separators 0x1C-0x1F, space, NEL, no-break spaces, the
# U+2000-U+200A spaces, line and paragraph separators, U+3000 ideographic space).
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# CPC section letter -> category label.
SECTION_LABELS: dict[str, str] = {
    "A": "Human Necessities",
    "B": "Performing Operations / Transporting",
    "C": "Chemistry / Metallurgy",
    "D": "Textiles / Paper",
    "E": "Fixed Constructions",
    "F": "Mechanical Engineering",
    "G": "Physics",
    "H": "Electricity",
    "Y": "New Tech / Cross-Sectional",
}
OTHER_CATEGORY = "Other"

# ISO-2 -> ISO-3 country codes used by the country dashboard views; any other
# code passes through unchanged.
ISO3_CODES: dict[str, str] = {
    "US": "USA",
    "CN": "CHN",
    "JP": "JPN",
    "DE": "DEU",
    "KR": "KOR",
    "GB": "GBR",
    "FR": "FRA",
    "CA": "CAN",
    "CH": "CHE",
    "TW": "TWN",
    "IN": "IND",
    "NL": "NLD",
    "SE": "SWE",
    "IL": "ISR",
    "IT": "ITA",
    "AU": "AUS",
    "AT": "AUT",
    "FI": "FIN",
    "BE": "BEL",
    "DK": "DNK",
    "SG": "SGP",
    "ES": "ESP",
    "RU": "RUS",
    "BR": "BRA",
    "IE": "IRL",
    "NO": "NOR",
    "PL": "POL",
    "CZ": "CZE",
    "NZ": "NZL",
    "TR": "TUR",
}

# Placeholder values written by cleaning.
UNKNOWN = "Unknown"

# Clean tables.
PATENTS = T.StructType(
    [
        T.StructField("patent_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("filing_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("type", T.StringType()),
    ]
)
INVENTORS = T.StructType(
    [
        T.StructField("inventor_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
COMPANIES = T.StructType(
    [T.StructField("company_id", T.StringType()), T.StructField("name", T.StringType())]
)
RELATIONSHIPS = T.StructType(
    [
        T.StructField("patent_id", T.StringType()),
        T.StructField("inventor_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
    ]
)
CATEGORIES = T.StructType(
    [
        T.StructField("patent_id", T.StringType()),
        T.StructField("section", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("cpc_class", T.StringType()),
        T.StructField("cpc_subclass", T.StringType()),
    ]
)

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "patents": PATENTS,
    "inventors": INVENTORS,
    "companies": COMPANIES,
    "relationships": RELATIONSHIPS,
    "categories": CATEGORIES,
}

# Primary key of each clean table (the bridge has none).
PRIMARY_KEYS: dict[str, str] = {
    "patents": "patent_id",
    "inventors": "inventor_id",
    "companies": "company_id",
    "categories": "patent_id",
}
