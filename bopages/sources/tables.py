"""Declared schemas of the stored tables and a reader that enforces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "captures": "nr bigint, url string, final_url string, status_code int, html string, "
    "fetched_at timestamp, run_id string, attempt int, error string",
    "outcomes": "run_id string, nr bigint, ts timestamp, status string, status_code int, gate_passed boolean",
    "progress": "nr bigint, status string, fetched_at timestamp, error string",
    "runs": "nr bigint, run_id string, gate_passed boolean, gate_reason string, status string, "
    "started_at timestamp, finished_at timestamp, error string, metrics string, "
    "created_at timestamp, updated_at timestamp",
    "stored_pages": "nr bigint, page_type string, run_id string, url string, final_url string, "
    "status_code int, html_hash string, content_length int, fetch_error string, stored_at timestamp",
    "errors": "run_id string, nr bigint, error_type string, error_message string, error_details string, "
    "page_type string, url string, occurred_at timestamp",
    "metrics": "ts timestamp, run_id string, processed bigint, gate_false bigint, ok bigint, failed bigint, "
    "error_403 bigint, error_429 bigint, rps double, eta double, avg_time_per_nr double",
    "spool_lines": "batch_id string, line_no int, line string",
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema.

    Columns are selected by name and cast to the declared type, so a missing column is an
    analysis error rather than a silent NULL, and storage types (for example a timestamp stored
    with or without zone) do not leak into the jobs.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(name).fields])


#: Micro-batches over which the files of a stream are spread by default. Each has fixed costs (state, commits, sales that
#: are rebuilt once more), so their number must not grow with that of the files.
MICRO_BATCHES = 2


def read_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet`` as a file stream with its declared schema.

    A table stored as one file is streamed from its folder, filtered to that file name, since a
    file stream source watches folders.  Unless ``files_per_trigger`` is given, the files that are there
    make at most ``MICRO_BATCHES`` micro-batches.
    """
    path = table_path(root, name)
    if files_per_trigger is None:
        files = len(spark.read.schema(schema(name)).parquet(path).inputFiles())
        files_per_trigger = max(1, -(-files // MICRO_BATCHES))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema(name)).option("maxFilesPerTrigger", files_per_trigger)
    if fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(str(jvm_path.getParent().toString()))
    return reader.parquet(path)


# Page kinds of a capture tree: file name stem -> URL path under the site base.
TREE_PAGES = {
    "view": "/digi/com/cto/view?nr={nr}",
    "logistic": "/digi/com/cto/viewLogistic?nr={nr}",
    "payment": "/digi/com/cto/viewPayment?nr={nr}",
    "infos": "/digi/com/cto/viewInfos?nr={nr}",
    "orders": "/digi/com/cto/viewOrders?nr={nr}",
}


def read_capture_tree(spark: SparkSession, root: str, run_id: str, base: str = "https://bo.example.test") -> DataFrame:
    """Read landed pages stored as ``{root}/{nr}/pages/{type}.html.gz`` as capture rows.

    Each file is one response body (gzip is decompressed by the reader); the sale number and
    page type come from the path, the fetch time from the file's modification time.  Files are
    read whole, one row per file, so the read is spread over the files.
    """
    raw = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(root)
    path = F.col("_metadata.file_path")
    nr = F.regexp_extract(path, r"/([0-9]+)/pages/[^/]+$", 1).try_cast("bigint")
    kind = F.regexp_extract(path, r"/pages/([A-Za-z]+)\.html(\.gz)?$", 1)
    template = F.element_at(F.create_map(*[x for k, v in TREE_PAGES.items() for x in (F.lit(k), F.lit(base + v))]), kind)
    url = F.replace(template, F.lit("{nr}"), nr.cast("string"))
    rows = raw.select(
        nr.alias("nr"),
        url.alias("url"),
        url.alias("final_url"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("html"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(run_id).alias("run_id"),
        F.lit(1).alias("attempt"),
        F.lit(None).cast("string").alias("error"),
    )
    return rows.filter(F.col("nr").isNotNull() & F.col("url").isNotNull()).select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema("captures").fields]
    )
