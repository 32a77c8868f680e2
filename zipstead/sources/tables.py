"""Raw source tables stored as Parquet in a landing folder.

A landing folder holds one Parquet dataset per source, named after it
(``appraisal_stats.parquet``, ``market_tracker.parquet``, ...).  Each is read
with its declared schema, so scans prune to the columns a job uses and a
file can never change a column's type.  Order-sensitive sources can carry
their delivery position: the file and Parquet's row index within it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipstead.schemas import HOME_VALUE_ID_COLUMNS, HOME_VALUE_IDS, RAW_SCHEMAS

FILE = "_file"
POS = "_pos"

SOURCE_NAMES = [
    "appraisal_stats",
    "tract_relationship",
    "tract_zip_crosswalk",
    "listing_metrics",
    "market_tracker",
    "home_value_index",
    "postal_codes",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def with_parquet_position(df: DataFrame) -> DataFrame:
    """Add the delivery position of each row: its file and row index in that file."""
    return df.select(
        "*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(POS)
    )


def stage_delivered(df: DataFrame, folder: str, name: str) -> None:
    """Store delivered rows as the Parquet dataset of a source, with the file and position columns they carry.

    Text readers attach both.  Later reads then know which rows were delivered
    together and in what order, whatever part files hold them.
    """
    df.select("*", *[F.col(c) for c in (FILE, POS) if c not in df.columns]).write.parquet(table_path(folder, name))


def read_home_value_index(spark: SparkSession, path: str) -> DataFrame:
    """The wide home value index; its month columns are discovered from the file."""
    df = spark.read.parquet(path)
    missing = [c for c in HOME_VALUE_ID_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"home value index lacks columns {missing}")
    types = dict(df.dtypes)
    typed = {
        f.name: F.col(f.name).cast(f.dataType)
        for f in HOME_VALUE_IDS.fields
        if types[f.name] != f.dataType.simpleString()
    }
    return df.withColumns(typed) if typed else df


def read_table(spark: SparkSession, folder: str, name: str, with_position: bool = False) -> DataFrame:
    """Read one raw source from a landing folder with its declared schema."""
    path = table_path(folder, name)
    if name == "home_value_index":
        df = read_home_value_index(spark, path)
    else:
        df = spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    return with_parquet_position(df) if with_position else df


class LandingFolder:
    """The raw sources of one landing folder, read on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, with_position: bool = False) -> DataFrame:
        return read_table(self.spark, self.folder, name, with_position)

    def stored(self, name: str) -> DataFrame:
        """A source with every column as stored, for checks that compare whole rows."""
        return self.spark.read.parquet(table_path(self.folder, name))

    @property
    def appraisals(self) -> DataFrame:
        return self.table("appraisal_stats")

    @property
    def tract_map(self) -> DataFrame:
        return self.table("tract_relationship")

    @property
    def tract_zip(self) -> DataFrame:
        return self.table("tract_zip_crosswalk")

    @property
    def listings(self) -> DataFrame:
        """The listing rows with their delivered file and position in it.

        A dataset staged by :func:`stage_delivered` names them itself.  Any other
        dataset counts as one file, however many part files hold it: the parts
        follow each other by name.
        """
        path = table_path(self.folder, "listing_metrics")
        stored = self.spark.read.parquet(path).schema
        if {FILE, POS} <= set(stored.names):
            staged = T.StructType([*RAW_SCHEMAS["listing_metrics"].fields, stored[FILE], stored[POS]])
            return self.spark.read.schema(staged).parquet(path)
        dataset = F.regexp_replace("_metadata.file_path", r"/[^/]*$", "")
        return self.table("listing_metrics").select(
            "*", dataset.alias(FILE), F.struct("_metadata.file_name", "_metadata.row_index").alias(POS)
        )

    @property
    def tracker(self) -> DataFrame:
        return self.table("market_tracker")

    @property
    def home_values(self) -> DataFrame:
        return self.table("home_value_index")

    @property
    def postal(self) -> DataFrame:
        return self.table("postal_codes")

    @property
    def manifest(self) -> DataFrame:
        return self.table("source_manifest")

    @property
    def landed(self) -> DataFrame:
        return self.table("landed_files")
