"""The JSON-lines spool: records that could not be written, read back, redacted and replayed.

Lines are parsed with ``from_json`` in strict mode; a line is a record only when it is exactly
one JSON object.  Nested ``data`` and ``raw`` objects stay JSON text (compact, key order kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bopages.functions import jsonvalues as J
from bopages.functions import redact as R
from bopages.plans import common

RECORD_FIELDS = ["nr", "fetched_at", "status", "data", "raw", "hash"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every spool line with ``valid`` (exactly one JSON object) and its top-level fields as text."""
    line = F.col("line")
    alone = J.elements(F.concat(F.lit("["), line, F.lit("]")))
    ok = F.coalesce((F.size(alone) == 1) & F.get(alone, 0)["is_object"], F.lit(False))
    record = J.strict(line, J.TEXTS)
    # The number and the nested objects count only if they are what they should be, not texts that look like it.
    typed = J.strict(line, "struct<nr:bigint,data:map<string,string>,raw:map<string,string>>")
    fields = {name: F.when(ok, F.try_element_at(record, F.lit(name))) for name in RECORD_FIELDS}
    fields |= {name: F.when(typed[name].isNotNull(), fields[name]) for name in ("nr", "data", "raw")}
    return lines.select(
        "batch_id",
        "line_no",
        "line",
        ok.alias("valid"),
        *[c.alias(f"_{n}") for n, c in fields.items()],
    )


def typed_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("valid").select(
        "batch_id",
        "line_no",
        F.col("_nr").try_cast("bigint").alias("nr"),
        F.col("_fetched_at").try_cast("timestamp").alias("fetched_at"),
        F.col("_status").alias("status"),
        F.col("_hash").alias("hash"),
        F.col("_data").alias("data"),
        F.col("_raw").alias("raw"),
        F.col("_fetched_at").alias("fetched_at_text"),
    )


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return common.table(spark, root, "spool_lines")


def jsonl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Spooled lines that are JSON objects, as typed record rows."""
    return typed_records(parse_lines(_lines(spark, root))).drop("fetched_at_text")


def skipped_lines(parsed: DataFrame) -> DataFrame:
    """Per batch: lines skipped because they are not one JSON object."""
    return parsed.groupBy("batch_id").agg(F.count_if(~F.col("valid")).alias("skipped"), F.count(F.lit(1)).alias("lines"))


def _quoted(c: Column) -> Column:
    """A JSON string literal of ``c`` (``null`` for NULL)."""
    return F.coalesce(F.regexp_replace(F.to_json(F.array(c)), r"^\[|\]$", ""), F.lit("null"))


def record_line(records: DataFrame) -> Column:
    """Compact JSON line of a record; secrets inside data and raw replaced at any depth."""
    data = R.redact_json(F.col("data"))["redacted"]
    raw = R.redact_json(F.col("raw"))["redacted"]
    return F.concat(
        F.lit('{"nr":'), F.coalesce(F.col("nr").cast("string"), F.lit("null")),
        F.lit(',"fetched_at":'), _quoted(F.col("fetched_at_text")),
        F.lit(',"status":'), _quoted(F.col("status")),
        F.lit(',"data":'), F.coalesce(data, F.lit("null")),
        F.lit(',"raw":'), F.coalesce(raw, F.lit("null")),
        F.lit(',"hash":'), _quoted(F.col("hash")),
        F.lit("}"),
    )


def spool_rows(records: DataFrame) -> DataFrame:
    """Rows to append to the spool: batch, sale and the redacted JSON line."""
    return records.select("batch_id", "nr", record_line(records).alias("line"))


def jsonl_sink(spark: SparkSession, root: str) -> DataFrame:
    """The spool lines written for the valid records of the spool table (redacted)."""
    return spool_rows(typed_records(parse_lines(_lines(spark, root))))


def append_spool(rows: DataFrame, path: str) -> None:
    """Append lines as JSON-lines text, one folder per batch_id."""
    rows.select("line", "batch_id").write.mode("append").partitionBy("batch_id").text(path)


def read_spool(spark: SparkSession, path: str) -> DataFrame:
    """Read a spool folder back as (batch_id, line); the partition folder names give the batch."""
    return spark.read.schema("line string, batch_id string").text(path).select("batch_id", "line")


def _valid_records(spark: SparkSession, root: str) -> DataFrame:
    return typed_records(parse_lines(_lines(spark, root))).filter(F.col("nr").isNotNull())


def spool_replay(spark: SparkSession, root: str) -> DataFrame:
    """Latest spooled record per sale (by fetched_at, then batch and line), with the number of lines."""
    records = _valid_records(spark, root)
    gate = J.strict(F.col("data"), "struct<gate_passed:boolean>")["gate_passed"]
    order = F.struct("fetched_at", "batch_id", "line_no")
    best = records.groupBy("nr").agg(
        F.max_by(F.struct("fetched_at", "status", "hash", gate.alias("gate_passed"), "batch_id"), order).alias("w"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return best.select(
        "nr", "w.fetched_at", "w.status", "w.hash", "w.gate_passed", "w.batch_id", "n_lines"
    )


def upsert_records(spark: SparkSession, root: str) -> DataFrame:
    """Whole records upserted on nr in batch and line order: the last applied record per sale."""
    records = _valid_records(spark, root)
    best = records.groupBy("nr").agg(
        F.max_by(F.struct("fetched_at_text", "status", "hash", "batch_id", "line_no"), F.struct("batch_id", "line_no")).alias("w")
    )
    return best.select(
        "nr", F.col("w.fetched_at_text").alias("fetched_at"), "w.status", "w.hash", "w.batch_id", "w.line_no"
    )


# --- reference SQL (DuckDB), used by the tests to check the jobs above --------------------------

_VALID_RECORDS_SQL = """
  SELECT batch_id, line_no, line,
         CAST(json_extract_string(line, '$.nr') AS BIGINT) AS nr,
         TRY_CAST(json_extract_string(line, '$.fetched_at') AS TIMESTAMP) AS fetched_at,
         json_extract_string(line, '$.fetched_at') AS fetched_at_text,
         json_extract_string(line, '$.status') AS status,
         json_extract_string(line, '$.hash') AS hash,
         CASE WHEN json_type(line, '$.data.gate_passed') = 'BOOLEAN'
              THEN CAST(json_extract_string(line, '$.data.gate_passed') AS BOOLEAN) END AS gate_passed
  FROM spool_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND (json_type(line, '$.nr') IN ('BIGINT', 'UBIGINT')
         OR (json_type(line, '$.nr') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.nr'), '-?[0-9]+')))"""

SPOOL_REPLAY_SQL = f"""
WITH v AS ({_VALID_RECORDS_SQL}),
r AS (SELECT *, count(*) OVER (PARTITION BY nr) AS n_lines,
             row_number() OVER (PARTITION BY nr ORDER BY fetched_at DESC NULLS LAST, batch_id DESC, line_no DESC) AS rn FROM v)
SELECT nr, fetched_at, status, hash, gate_passed, batch_id, n_lines FROM r WHERE rn = 1
"""

UPSERT_RECORDS_SQL = f"""
WITH v AS ({_VALID_RECORDS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY nr ORDER BY batch_id DESC, line_no DESC) AS rn FROM v)
SELECT nr, fetched_at_text AS fetched_at, status, hash, batch_id, line_no FROM r WHERE rn = 1
"""

JSONL_SCAN_SQL = """
SELECT batch_id, line_no,
       CASE WHEN json_type(line, '$.nr') IN ('BIGINT', 'UBIGINT')
                 OR (json_type(line, '$.nr') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.nr'), '-?[0-9]+'))
            THEN CAST(json_extract_string(line, '$.nr') AS BIGINT) END AS nr,
       TRY_CAST(json_extract_string(line, '$.fetched_at') AS TIMESTAMP) AS fetched_at,
       json_extract_string(line, '$.status') AS status,
       json_extract_string(line, '$.hash') AS hash,
       CASE WHEN json_type(line, '$.data') = 'OBJECT' THEN CAST(json_extract(line, '$.data') AS VARCHAR) END AS data,
       CASE WHEN json_type(line, '$.raw') = 'OBJECT' THEN CAST(json_extract(line, '$.raw') AS VARCHAR) END AS raw
FROM spool_lines
WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""
