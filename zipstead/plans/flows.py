"""End-to-end flows: fetch missing inputs, build and save the tables, publish, load.

A flow is a plain function.  Spark retries failed tasks and recomputes lost
partitions by itself; a flow that stops part-way can simply be run again:
downloads already landed are skipped, every snapshot becomes visible only
when complete, and earlier snapshots are never touched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipstead.operators import KEPT
from zipstead.plans import appraisal, fact, home_values, listings, postal, sales
from zipstead.plans.landing import landing_states, manifest_file_names, pending_downloads
from zipstead.plans.quality import (
    FAILED, failed_checks, listing_checks, quarantine, raise_on_format_failures, source_key_validation, tracker_checks,
)
from zipstead.schemas import (
    APPRAISAL_STATS,
    APPRAISAL_TABLE,
    FACT_TABLE,
    HOME_VALUE_IDS,
    LISTING_METRICS_USED,
    MARKET_TRACKER,
    POSTAL_CODES,
    TRACT_ZIP_CROSSWALK,
    ZIPCODE_TABLE,
)
from zipstead.sources import archives, text, workbook
from zipstead.sinks import storage
from zipstead.sinks.snapshots import publish_table, snapshot_path, snapshot_stamp, write_snapshot
from zipstead.sinks.warehouse import load_warehouse, read_table
from zipstead.sources.landing import list_landed_files
from zipstead.sources.snapshots import read_snapshots
from zipstead.sources.tables import FILE, POS

Fetch = Callable[[Row], None]
Download = Callable[[Row, str], None]

# Manifest options of the three inputs of the appraisal table.
APPRAISAL_INPUT_OPTIONS = ["appraisal_url", "tract_zip_url", "tract_map_url"]


@dataclass
class Sources:
    """The raw inputs of a build, as DataFrames.

    ``listings`` must carry its delivery position (file and position in it),
    as the readers of :mod:`zipstead.sources` attach it.
    """

    appraisals: DataFrame
    tract_map: DataFrame
    tract_zip: DataFrame
    listings: DataFrame
    tracker: DataFrame
    home_values: DataFrame
    postal: DataFrame
    manifest: DataFrame | None = None
    landed: DataFrame | None = None
    fetched: list[int] = field(default_factory=list)


@dataclass(frozen=True)
class DeliveredFiles:
    """Paths of the seven sources in the formats they are delivered in."""

    appraisals: str  # ZIP archive holding one comma-separated file with header
    tract_map: str  # pipe-delimited text with header
    tract_zip: str  # XLSX workbook; the first sheet holds the crosswalk
    listings: str  # comma-separated files, each ending with a summary row
    tracker: str  # gzipped tab-separated files with header
    home_values: str  # wide comma-separated file, one column per month
    postal: str  # ZIP archive holding one headerless tab-separated file


#: The field of DeliveredFiles that each manifest option names a file for.
MANIFEST_OPTIONS = {
    "appraisal_url": "appraisals", "tract_map_url": "tract_map", "tract_zip_url": "tract_zip", "listings_url": "listings",
    "sales_url": "tracker", "values_url": "home_values", "postal_url": "postal",
}


def delivered_in(manifest: DataFrame, landing: str) -> DeliveredFiles:
    """Where the files of the manifest lie, or will lie, in the landing area."""
    named = manifest_file_names(manifest).join(manifest.select("entry_id", "option"), "entry_id")
    rows = named.where(F.col("option").isin(list(MANIFEST_OPTIONS))).collect()
    return DeliveredFiles(**{MANIFEST_OPTIONS[r.option]: f"{landing.rstrip('/')}/{r.target_path}" for r in rows})


TRACT_MAP_USED = T.StructType([
    T.StructField("GEOID_TRACT_20", T.LongType()), T.StructField("GEOID_TRACT_10", T.LongType()),
])


def read_delivered(
    spark: SparkSession, files: DeliveredFiles, manifest: DataFrame | None = None, landed: DataFrame | None = None
) -> Sources:
    """Read the delivered files with declared schemas, keeping the file order the build needs."""
    return Sources(
        appraisals=archives.read_zipped_delimited(spark, files.appraisals, APPRAISAL_STATS),
        tract_map=text.read_delimited(spark, files.tract_map, TRACT_MAP_USED, sep="|", line_numbers="line_no"),
        tract_zip=workbook.read_xlsx(spark, files.tract_zip, TRACT_ZIP_CROSSWALK),
        listings=text.read_delimited(spark, files.listings, LISTING_METRICS_USED, with_position=True),
        tracker=text.read_gzip_tsv(spark, files.tracker, MARKET_TRACKER),
        home_values=text.read_wide_delimited(spark, files.home_values, HOME_VALUE_IDS),
        postal=archives.read_zipped_delimited(spark, files.postal, POSTAL_CODES, sep="\t", header=False, quoting=False),
        manifest=manifest,
        landed=landed,
    )


def fetch_missing(
    manifest: DataFrame | None, landed: DataFrame | None, fetch: Fetch | None,
    options: Iterable[str] | None = None, presence_check: bool = True,
) -> list[int]:
    """Fetch the manifest entries not yet landed; returns their entry ids.

    The manifest is a short list of files, so its pending entries are
    brought to the driver, which performs the downloads.
    """
    if manifest is None or fetch is None:
        return []
    if options is not None:
        manifest = manifest.where(manifest.option.isin(list(options)))
    if landed is None:
        landed = manifest.sparkSession.createDataFrame([], "path string")
    todo = pending_downloads(manifest, landed, presence_check).orderBy("entry_id").collect()
    first = {row.target_path: row for row in reversed(todo)}  # a file that two entries name is fetched once
    fetched = sorted(first.values(), key=lambda row: row.entry_id)
    for row in fetched:
        fetch(row)
    return [row.entry_id for row in fetched]


def into_landing(spark: SparkSession, landing: str, download: Download) -> Fetch:
    """A fetch that leaves no partial file: ``download(entry, path)`` writes to a hidden path first.

    Only a complete file takes its place in the landing area, so a download
    that breaks off counts as missing in the next run.
    """

    def fetch(entry: Row) -> None:
        target = f"{landing.rstrip('/')}/{entry.target_path}"
        staging = storage.staging_path(target.rsplit("/", 1)[0])
        try:
            download(entry, staging)
            storage.put_in_place(spark, staging, target)
        finally:
            storage.remove_own_staging(spark, staging)

    return fetch


def refetch_incomplete(
    spark: SparkSession, manifest: DataFrame, landing: str, sizes: DataFrame, fetch: Fetch
) -> DataFrame:
    """Fetch the files that are missing, empty or of another size than the remote one; leave all others untouched.

    ``sizes`` holds the entry_id and size_bytes of each remote file.  Returns
    the state in which each target path was found, and whether it was fetched.
    """
    states = landing_states(manifest, list_landed_files(spark, landing), sizes).collect()
    found = spark.createDataFrame(states, "target_path string, found string")
    fetch_missing(manifest, found.where("found = 'complete'").select(F.col("target_path").alias("path")), fetch)
    return found.withColumn("fetched", F.col("found") != "complete")


def fetch_then_read(
    spark: SparkSession, manifest: DataFrame, landing: str, files: DeliveredFiles, fetch: Fetch, presence_check: bool = True
) -> Sources:
    """The sources read from a landing area, after fetching what it lacks.

    ``files`` may name files that do not exist yet: they are read only after
    ``fetch`` has put them there.  Without ``presence_check`` every file is
    fetched again.  The entries fetched are listed in ``fetched``.
    """
    fetched = fetch_missing(manifest, list_landed_files(spark, landing), fetch, presence_check=presence_check)
    sources = read_delivered(spark, files)
    sources.fetched += fetched
    return sources


def _saved_count(spark: SparkSession, root: str, table: str, stamp: str) -> int:
    return spark.read.parquet(snapshot_path(root, table, stamp)).count()


def appraisal_table_etl(
    spark: SparkSession, src: Sources, out_root: str, fetch: Fetch | None = None,
    at: dt.datetime | str | None = None, presence_check: bool = True,
) -> DataFrame:
    """Fetch the appraisal inputs if missing, build the ZIP-year appraisal table,
    save it as a new snapshot of zip_uad_table and return the saved rows."""
    src.fetched += fetch_missing(src.manifest, src.landed, fetch, APPRAISAL_INPUT_OPTIONS, presence_check)
    t1 = appraisal.appraisal_by_zip_year(src.appraisals, src.tract_map, src.tract_zip)
    stamp = write_snapshot(t1, out_root, APPRAISAL_TABLE, at)
    return spark.read.parquet(snapshot_path(out_root, APPRAISAL_TABLE, stamp))


def build_house_price_tables(
    spark: SparkSession, src: Sources, out_root: str, fetch: Fetch | None = None,
    at: dt.datetime | str | None = None, validate: bool = False, presence_check: bool = True,
) -> DataFrame:
    """Build and save the appraisal table, the fact table and the ZIP dimension.

    All three snapshots carry the run's stamp.  The appraisal table is built
    once and read back from its snapshot for the fact table.  With
    ``validate`` the key and date checks run first and any format failure
    stops the build before anything is written.  Returns one row per saved
    table with its row count.
    """
    src.fetched += fetch_missing(src.manifest, src.landed, fetch, presence_check=presence_check)
    if validate:
        raise_on_format_failures(source_key_validation(
            src.listings, src.tracker, src.postal, src.appraisals, src.tract_map, src.tract_zip
        ))
    stamp = at if isinstance(at, str) else snapshot_stamp(at)
    t1 = appraisal.appraisal_by_zip_year(src.appraisals, src.tract_map, src.tract_zip)
    write_snapshot(t1, out_root, APPRAISAL_TABLE, stamp)
    t1_saved = spark.read.parquet(snapshot_path(out_root, APPRAISAL_TABLE, stamp))
    t7 = fact.house_price_table(
        t1_saved,
        sales.sales_by_zip_year(src.tracker),
        listings.listings_by_zip_year(src.listings),
        home_values.home_value_by_zip_year(src.home_values),
    )
    write_snapshot(t7, out_root, FACT_TABLE, stamp)
    t8 = fact.zipcode_table(
        postal.us_postal_codes(src.postal),
        home_values.zip_metro_lookup(src.home_values),
    )
    write_snapshot(t8, out_root, ZIPCODE_TABLE, stamp)
    counts = [(t, _saved_count(spark, out_root, t, stamp)) for t in (APPRAISAL_TABLE, FACT_TABLE, ZIPCODE_TABLE)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def house_price_table_with_quarantine(
    spark: SparkSession, src: Sources, out_root: str, quarantine_root: str, at: dt.datetime | str | None = None
) -> DataFrame:
    """Build and save the fact table from the rows whose keys and dates can be read.

    Other listing and tracker rows never stop the run: they go to the quarantine,
    with the checks they failed, and add nothing to the table.
    """
    listed = listings.without_summary_rows(src.listings).withColumn(FAILED, failed_checks(listing_checks()))
    tracked = src.tracker.withColumn(FAILED, failed_checks(tracker_checks()))
    quarantine(listed.drop(KEPT, FILE, POS), f"{quarantine_root}/listing_metrics")
    quarantine(tracked, f"{quarantine_root}/market_tracker")
    readable = F.size(FAILED) == 0
    table = fact.house_price_table(
        appraisal.appraisal_by_zip_year(src.appraisals, src.tract_map, src.tract_zip),
        sales.sales_by_zip_year(tracked.where(readable)),
        listings.rollup(listings.typed_rows(listed.withColumn(KEPT, F.col(KEPT) & readable).where(KEPT))),
        home_values.home_value_by_zip_year(src.home_values),
    )
    stamp = write_snapshot(table, out_root, FACT_TABLE, at)
    return spark.read.parquet(snapshot_path(out_root, FACT_TABLE, stamp))


PUBLISHED_TABLES = [ZIPCODE_TABLE, APPRAISAL_TABLE]
LOADED_TABLES = [ZIPCODE_TABLE, FACT_TABLE]


def house_price_etl(
    spark: SparkSession, src: Sources, out_root: str, bucket_root: str | None, warehouse: str | None,
    publish: bool = True, load: bool = True, fetch: Fetch | None = None,
    at: dt.datetime | str | None = None,
    published: Iterable[str] = PUBLISHED_TABLES, loaded: Iterable[str] = LOADED_TABLES,
    presence_check: bool = True,
) -> DataFrame:
    """The whole flow: build and save, then publish and load as flagged.

    Publishing copies every saved snapshot of the ``published`` tables to
    ``bucket_root`` under the same relative path; loading appends the
    distinct rows over all snapshots of the ``loaded`` tables to the
    warehouse.  Returns, per destination table, the rows it holds afterwards.
    """
    build_house_price_tables(spark, src, out_root, fetch, at, presence_check=presence_check)
    report: list[tuple[str, str, int]] = []
    if publish and bucket_root is not None:
        for table in published:
            publish_table(spark, out_root, table, bucket_root)
            report.append(("bucket", table, read_snapshots(spark, bucket_root, table).count()))
    if load:
        for table in loaded:
            load_warehouse(spark, out_root, table, warehouse)
            report.append(("warehouse", table, read_table(spark, table, warehouse).count()))
    schema = T.StructType([
        T.StructField("destination", T.StringType()), T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ])
    return spark.createDataFrame(report, schema)


def house_price_etl_from_manifest(
    spark: SparkSession, manifest: DataFrame, landing: str, out_root: str, fetch: Fetch,
    presence_check: bool = True, appraisal_presence_check: bool | None = None,
    bucket_root: str | None = None, warehouse: str | None = None, publish: bool = False, load: bool = False,
    at: dt.datetime | str | None = None,
) -> list[int]:
    """The whole flow in one call: fetch what the landing area lacks, build the tables from its files, save them.

    A rerun fetches nothing that has landed.  Without ``presence_check`` every
    file is fetched again; ``appraisal_presence_check`` decides for the three
    appraisal inputs alone.  Publishing and loading follow as in
    :func:`house_price_etl`.  Returns the manifest entries that were fetched.
    """
    landed = list_landed_files(spark, landing)
    appraisal_check = presence_check if appraisal_presence_check is None else appraisal_presence_check
    others = [o for o in MANIFEST_OPTIONS if o not in APPRAISAL_INPUT_OPTIONS]
    fetched = fetch_missing(manifest, landed, fetch, APPRAISAL_INPUT_OPTIONS, appraisal_check)
    fetched += fetch_missing(manifest, landed, fetch, others, presence_check)
    sources = read_delivered(spark, delivered_in(manifest, landing))
    house_price_etl(spark, sources, out_root, bucket_root, warehouse, publish, load, at=at)
    return fetched
