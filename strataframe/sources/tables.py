"""Schemas and readers for the source tables.

Each table is stored in the source directory as `<name>.parquet`, either a file or a directory.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, regexp_replace

from strataframe import files
from strataframe.functions.columns import as_double_sql, quoted, text_sql
from strataframe.operators.schema import require_columns, set_row_key


@dataclass(frozen=True)
class SourceTable:
    """A source table's name, column types and optional row key."""

    name: str
    types: Mapping[str, str]
    key: str | None = None

    @property
    def first_column(self) -> str:
        """The name of the first column, which is the table's row key or join key."""
        return next(iter(self.types))

    def path(self, source_dir: str) -> str:
        """Return the table's path under `source_dir`."""
        return files.join_path(source_dir, f"{self.name}.parquet")

    def read(
        self, spark: SparkSession, source_dir: str, where: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by `where`, a predicate that must reject nulls.

        The NaN-to-null conversion blocks predicate pushdown on double columns, so `where` is
        applied twice: at the scan, and again after the conversion to drop any NaNs that passed.
        """
        raw_df = self._stored(spark, source_dir)
        if where is None:
            return self.conform(raw_df)
        require_columns(raw_df, self.types, f"The source table {self.name}")
        return self.conform(raw_df.filter(where)).filter(where)

    def read_except(
        self, spark: SparkSession, source_dir: str, excluded_files: DataFrame
    ) -> DataFrame:
        """Read the table, skipping files whose URI is in the `path` column of `excluded_files`."""
        all_files = self.listing(spark, source_dir).selectExpr(
            "_metadata.file_path as path"
        )
        new_files = all_files.join(
            excluded_files,
            _normalize_uri(all_files["path"]) == _normalize_uri(excluded_files["path"]),
            "anti",
        )
        paths = [_escape_glob(unquote(row.path)) for row in new_files.collect()]
        if not paths:
            return self.read(spark, source_dir).limit(0)
        return self.conform(spark.read.parquet(*paths))

    def listing(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """List the table's files, one per row. No file is opened unless `content` is selected."""
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        return reader.load(self.pattern(source_dir))

    def stream(
        self, spark: SparkSession, source_dir: str, options: Mapping[str, str]
    ) -> DataFrame:
        """Read the table's files as a stream, with the given file source options."""
        raw_df = self._stored(spark, source_dir)
        require_columns(raw_df, self.types, f"The source table {self.name}")
        # The file source treats a plain path as a directory; a glob can also match a single file.
        glob_pattern = self.pattern(source_dir).removesuffix("parquet") + "{parquet}"
        # By default, the file source ignores new files modified over a week before the latest one.
        reader = spark.readStream.schema(raw_df.schema).option("maxFileAge", "36500d")
        return self.conform(reader.options(**options).parquet(glob_pattern))

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast a DataFrame from any source to the declared schema, converting NaN to null.

        A missing column raises an error, whereas a scan with an explicit schema would null-fill it.
        """
        require_columns(df, self.types, f"The source table {self.name}")
        typed_df = df.selectExpr(
            *[_cast_column_sql(name, dtype) for name, dtype in self.types.items()]
        )
        return set_row_key(typed_df, self.key) if self.key else typed_df

    def _stored(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the raw files without casting. An empty directory yields an empty DataFrame."""
        reader = spark.read
        if files.is_empty_directory(spark, self.path(source_dir)):
            reader = reader.schema(", ".join(map(" ".join, self.types.items())))
        return reader.parquet(self.pattern(source_dir))

    def pattern(self, source_dir: str) -> str:
        """Return the table's path with glob characters escaped for Spark readers."""
        return _escape_glob(self.path(source_dir))


def fingerprint_source_tables(
    spark: SparkSession, source_dir: str, tables: Sequence[SourceTable]
) -> dict[str, str]:
    """Fingerprint each existing table from its file names, sizes and modification times.

    A single Spark job hashes all directory listings, without opening any file.
    """
    paths = {table.name: table.path(source_dir) for table in tables}
    fingerprints = {
        name: files.get_file_signature(spark, path)
        for name, path in paths.items()
        if files.exists(spark, path)
    }
    file_hash_expr = "xxhash64(path, length, modificationTime) as entry"
    listings = [
        table.listing(spark, source_dir).selectExpr(
            f"{text_sql(table.name)} as name", file_hash_expr
        )
        for table in tables
        if fingerprints.get(table.name, "") is None
    ]
    if listings:
        file_hashes = reduce(DataFrame.union, listings).coalesce(
            spark.sparkContext.defaultParallelism
        )
        fingerprints |= dict(
            file_hashes.groupBy("name").agg(F.hex(bit_xor("entry"))).collect()
        )
    return {name: fingerprint or "empty" for name, fingerprint in fingerprints.items()}


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", path)


def _normalize_uri(uri: Column) -> Column:
    """Normalize `file:///a` to `file:/a`; Spark uses both forms for URIs without a host."""
    return regexp_replace(uri, ":///", ":/")


def _cast_column_sql(name: str, dtype: str) -> str:
    cast_expr = (
        as_double_sql(name) if dtype == "double" else f"cast({quoted(name)} as {dtype})"
    )
    return f"{cast_expr} as {quoted(name)}"


def _make_lookup_table(prefix: str) -> SourceTable:
    return SourceTable(
        f"{prefix}type", {f"{prefix}typeid": "bigint", f"{prefix}desc": "string"}
    )


# Tax assessor property records. A parcel may have multiple records.
PROPERTIES = SourceTable(
    "properties_2017",
    {
        "id": "bigint",
        "parcelid": "bigint",
        "airconditioningtypeid": "bigint",
        "architecturalstyletypeid": "bigint",
        "basementsqft": "double",
        "bathroomcnt": "double",
        "bedroomcnt": "double",
        "buildingclasstypeid": "bigint",
        "buildingqualitytypeid": "bigint",
        "calculatedbathnbr": "double",
        "calculatedfinishedsquarefeet": "double",
        "finishedsquarefeet12": "double",
        "fips": "int",
        "fullbathcnt": "double",
        "garagecarcnt": "double",
        "garagetotalsqft": "double",
        "heatingorsystemtypeid": "bigint",
        "latitude": "double",
        "longitude": "double",
        "lotsizesquarefeet": "double",
        "propertycountylandusecode": "string",
        "propertylandusetypeid": "bigint",
        "propertyzoningdesc": "string",
        "rawcensustractandblock": "double",
        "regionidcity": "bigint",
        "regionidcounty": "bigint",
        "regionidneighborhood": "bigint",
        "regionidzip": "bigint",
        "roomcnt": "double",
        "storytypeid": "bigint",
        "typeconstructiontypeid": "bigint",
        "unitcnt": "double",
        "yearbuilt": "int",
        "structuretaxvaluedollarcnt": "double",
        "taxvaluedollarcnt": "double",
        "assessmentyear": "int",
        "landtaxvaluedollarcnt": "double",
        "taxamount": "double",
        "censustractandblock": "double",
    },
    key="id",
)

# Recorded sales. logerror is log(estimated price) - log(sale price), and loaddate is the
# ingestion date. Contains duplicate rows.
SALES = SourceTable(
    "predictions_2017",
    {
        "parcelid": "bigint",
        "logerror": "double",
        "transactiondate": "date",
        "loaddate": "date",
    },
)

# Lookup tables that map property type IDs to descriptions, keyed by description column name.
LOOKUPS = {
    f"{prefix}desc": _make_lookup_table(prefix)
    for prefix in (
        "airconditioning",
        "architecturalstyle",
        "buildingclass",
        "heatingorsystem",
        "propertylanduse",
        "story",
        "typeconstruction",
    )
}

# Customers in a mall's loyalty program.
CUSTOMERS = SourceTable(
    "mall_customers",
    {
        "customer_id": "bigint",
        "gender": "string",
        "age": "bigint",
        "annual_income": "bigint",
        "spending_score": "bigint",
    },
    key="customer_id",
)

# Flower sepal and petal measurements, in centimetres.
FLOWERS = SourceTable(
    "flowers",
    {
        "row_id": "bigint",
        "sepal_length": "double",
        "sepal_width": "double",
        "petal_length": "double",
        "petal_width": "double",
        "species": "string",
    },
    key="row_id",
)

# Raw lines from semicolon-delimited exports of home listings.
LISTING_LINES = SourceTable(
    "listing_lines", {"line_no": "bigint", "line": "string"}, key="line_no"
)

SOURCE_TABLES = {
    table.name: table
    for table in (
        PROPERTIES,
        SALES,
        *LOOKUPS.values(),
        CUSTOMERS,
        FLOWERS,
        LISTING_LINES,
    )
}
