"""``PatentData``: one data set's tables, derived lazily and reused within a plan.

Two sources give the same interface: ``PatentData.read`` derives the clean
tables from raw extracts, ``PatentData.from_tables`` uses stored clean tables
(as written by the load job). Analyses only use the properties below.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans import clean
from grantlens.schemas import RAW_COLUMNS
from grantlens.sources.raw import locate_extract, read_extract


class PatentData:
    """Clean tables, narrow link tables and shared aggregates of one data set.

    Every property is a lazy DataFrame and the same object is returned on each
    access, so a plan that uses a table twice shares one subtree.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: dict[str, DataFrame | None] | None = None,
        tables: dict[str, DataFrame] | None = None,
        source_dir: str | None = None,
        files: dict[str, str] | None = None,
    ):
        if sum(x is not None for x in (extracts, tables, source_dir)) != 1:
            raise ValueError("give raw extracts, a source folder or clean tables")
        self.spark = spark
        self.source_dir = source_dir
        self.files = files or {}
        self.extracts = dict(extracts or {})
        self.tables = tables or {}

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, files: dict[str, str] | None = None) -> PatentData:
        """Derive everything from the raw extracts under ``source_dir``; each
        extract is opened when a table first needs it. Required extracts must
        exist. ``files`` gives the paths of extracts stored under other names, as
        ``{"patent_raw": "g_patent.tsv"}``; relative ones are under ``source_dir``."""
        data = cls(spark, source_dir=source_dir, files=files)
        for name in ("patent_raw", "abstract_raw", "inventor_raw", "location_raw", "assignee_raw"):
            if locate_extract(spark, source_dir, name, data.files) is None:
                raise FileNotFoundError(f"raw extract {name!r} not found under {source_dir}")
        return data

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> PatentData:
        """Use stored clean tables: patents, inventors, companies,
        relationships and categories."""
        return cls(spark, tables=tables)

    @property
    def is_raw(self) -> bool:
        return not self.tables

    def raw(self, name: str) -> DataFrame | None:
        if name not in self.extracts and self.source_dir is not None and name in RAW_COLUMNS:
            self.extracts[name] = read_extract(self.spark, self.source_dir, name, files=self.files)
        return self.extracts.get(name)

    def raw_extended(self, name: str, needed: tuple[str, ...]) -> DataFrame:
        """A raw extract with the further documented columns it has (claim
        counts, gender codes, ...). Analyses of those columns need the raw
        extracts: the clean tables do not carry them."""
        if self.source_dir is not None:
            df = read_extract(self.spark, self.source_dir, name, keep_extra=True, files=self.files)
        else:
            df = self.extracts.get(name)
        if df is None or any(c not in df.columns for c in needed):
            raise ValueError(f"this analysis needs the raw extract {name!r} with columns {needed}")
        return df

    @property
    def has_cpc(self) -> bool:
        return self.raw("cpc_raw") is not None

    # Clean tables -------------------------------------------------------

    @cached_property
    def patents(self) -> DataFrame:
        if not self.is_raw:
            return self.tables["patents"]
        return clean.clean_patents(self.raw("patent_raw"), self.raw("abstract_raw"))

    def patents_for(self, ids: DataFrame) -> DataFrame:
        """Clean patent rows of a bounded list of ids."""
        ids = F.broadcast(ids.select(F.col("patent_id").alias("_wanted")))
        if not self.is_raw:
            return self.patents.join(ids, F.col("patent_id") == F.col("_wanted"), "left_semi")
        raw = self.raw("patent_raw").join(ids, clean.stripped_patent_id("patent_id") == F.col("_wanted"), "left_semi")
        return clean.clean_patents(raw, self.raw("abstract_raw"))

    @cached_property
    def inventors(self) -> DataFrame:
        if not self.is_raw:
            return self.tables["inventors"]
        return clean.clean_inventors(self.raw("inventor_raw"), self.raw("location_raw"))

    def inventors_for(self, ids: DataFrame) -> DataFrame:
        """Clean inventor rows of the ids in ``ids`` only, a bounded list such
        as a top-k (broadcast). From raw extracts the filter runs before the
        first-row step, so only those inventors' rows are processed."""
        ids = F.broadcast(ids.select("inventor_id"))
        if not self.is_raw:
            return self.inventors.join(ids, "inventor_id", "left_semi")
        raw = self.raw("inventor_raw").join(ids, "inventor_id", "left_semi")
        return clean.clean_inventors(raw, self.raw("location_raw"))

    @cached_property
    def companies(self) -> DataFrame:
        if not self.is_raw:
            return self.tables["companies"]
        return clean.clean_companies(self.raw("assignee_raw"))

    def companies_for(self, ids: DataFrame) -> DataFrame:
        """Clean company rows of the ids in ``ids`` only (a bounded list)."""
        if not self.is_raw:
            return self.companies.join(F.broadcast(ids.select("company_id")), "company_id", "left_semi")
        raw = self.raw("assignee_raw").join(
            F.broadcast(ids.select(F.col("company_id").alias("assignee_id"))), "assignee_id", "left_semi"
        )
        return clean.clean_companies(raw)

    @cached_property
    def relationships(self) -> DataFrame:
        if not self.is_raw:
            return self.tables["relationships"]
        return clean.clean_relationships(self.raw("inventor_raw"), self.raw("assignee_raw"))

    @cached_property
    def categories(self) -> DataFrame:
        """Primary CPC classification, or the grant-type fallback without CPC."""
        if not self.is_raw:
            return self.tables["categories"]
        if self.has_cpc:
            return clean.classify_primary_cpc(self.raw("cpc_raw"))
        return clean.classify_by_patent_type(self.patents)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the five clean tables as temporary views (``<prefix>patents``
        ...) for SQL, e.g. ``spark.sql("SELECT ... WHERE year >= :y", args={"y": 2015})``."""
        names = []
        for name in ("patents", "inventors", "companies", "relationships", "categories"):
            getattr(self, name).createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names

    # Narrow link tables -------------------------------------------------

    @cached_property
    def inventor_links(self) -> DataFrame:
        """Distinct (patent_id, inventor_id) of bridge rows with an inventor."""
        if not self.is_raw:
            return self._distinct_links("inventor_id")
        return clean.inventor_links(self.raw("inventor_raw")).distinct()

    @cached_property
    def company_links(self) -> DataFrame:
        """Distinct (patent_id, company_id) of bridge rows with a company."""
        if not self.is_raw:
            return self._distinct_links("company_id")
        return clean.company_links(self.raw("assignee_raw"))

    def _distinct_links(self, id_col: str) -> DataFrame:
        rel = self.relationships
        return (
            rel.where(F.col("patent_id").isNotNull() & F.col(id_col).isNotNull())
            .select("patent_id", id_col)
            .distinct()
        )

    @cached_property
    def company_rows(self) -> DataFrame:
        """(patent_id, company_id, rows): bridge rows that have a company,
        counted instead of listed."""
        if not self.is_raw:
            return (
                self.relationships.where(F.col("company_id").isNotNull())
                .groupBy("patent_id", "company_id")
                .agg(F.count(F.lit(1)).alias("rows"))
            )
        return clean.weighted_company_rows(self.raw("inventor_raw"), self.raw("assignee_raw"))

    def with_entity(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` whose inventor or company id has an entity. Raw extracts give one
        to every linked id; stored tables, such as a capped load's, may lack some."""
        if self.is_raw:
            return rows
        entities = self.inventors if key == "inventor_id" else self.companies
        return rows.join(entities.select(key), key, "left_semi")

    @cached_property
    def fully_linked_patents(self) -> DataFrame:
        """Ids of patents that have a bridge row with an inventor and a company."""
        if not self.is_raw:
            return self.full_bridge_rows().select("patent_id").distinct()
        inv = self.raw("inventor_raw").where("patent_id IS NOT NULL AND inventor_id IS NOT NULL")
        asg = self.raw("assignee_raw").where("patent_id IS NOT NULL AND assignee_id IS NOT NULL")
        both = inv.select("patent_id").distinct().join(asg.select("patent_id").distinct(), "patent_id", "left_semi")
        return both.select(clean.stripped_patent_id("patent_id").alias("patent_id"))

    def full_bridge_rows(self, patents: DataFrame | None = None) -> DataFrame:
        """Bridge rows with both an inventor and a company (repeats kept), of a
        bounded list of ``patents`` if given."""
        ids = None if patents is None else F.broadcast(patents.select(F.col("patent_id").alias("_wanted")))

        def of_patents(rows: DataFrame) -> DataFrame:
            own = clean.stripped_patent_id("patent_id") if self.is_raw else F.col("patent_id")
            return rows if ids is None else rows.join(ids, own == F.col("_wanted"), "left_semi")

        if not self.is_raw:
            rows = of_patents(self.relationships)
            return self.with_entity(self.with_entity(rows, "inventor_id"), "company_id").select(
                "patent_id", "inventor_id", "company_id"
            )
        inv = clean.inventor_pairs(of_patents(self.raw("inventor_raw"))).where(F.col("inventor_id").isNotNull())
        asg = clean.assignee_pairs(of_patents(self.raw("assignee_raw"))).where(F.col("company_id").isNotNull())
        return inv.join(asg, "raw_id").select(
            clean.stripped_patent_id().alias("patent_id"), "inventor_id", "company_id"
        )

    # Shared aggregates ---------------------------------------------------

    @cached_property
    def inventor_counts(self) -> DataFrame:
        """(inventor_id, patent_count): distinct patents per linked inventor."""
        return self.inventor_links.groupBy("inventor_id").agg(F.count(F.lit(1)).alias("patent_count"))

    @cached_property
    def company_counts(self) -> DataFrame:
        """(company_id, patent_count): distinct patents per linked company."""
        return self.company_links.groupBy("company_id").agg(F.count(F.lit(1)).alias("patent_count"))

    @cached_property
    def country_links(self) -> DataFrame:
        """Distinct (country, patent_id) over inventor links."""
        return (
            self.inventor_links.join(self.inventors.select("inventor_id", "country"), "inventor_id")
            .select("country", "patent_id")
            .distinct()
        )

    @cached_property
    def yearly(self) -> DataFrame:
        """(year, patent_count) over all patents with a year."""
        return (
            self.patents.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("patent_count"))
        )
