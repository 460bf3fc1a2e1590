"""Mixtures of sources with given token shares, by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bopages.llm.common import read_documents, sized, stage

#: No document is taken more often than this.
MOST_COPIES = 3
#: Newton steps; the dual is convex and settles after about six.
STEPS = 12
#: Documents that are rounded together.
BUCKET = 500
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words of a text, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: shares of the whole by the weights 1, 2, 3, 1, 2, ...

    Sources are weighted in the order of their names, null last.  A target ends at ``MOST_COPIES`` times the
    size of its source; what is above goes to the others by their weights.
    """
    # One row for each source meets here, never documents.
    weighted = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
    most = MOST_COPIES * F.col("source_size")
    # By rising room for each weight, a source is full if its room is less than what the rest would get.
    before = Window.orderBy(most / F.col("weight"), "weight", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    filled = weighted.withColumn("full", most * weights <= left * F.col("weight"))
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), most).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), most).otherwise(rest * F.col("weight") / open_weight)
    return filled.select("source", "source_size", target.cast("double").alias("target"))


def balanced_rates(cells: DataFrame) -> DataFrame:
    """``cells`` (source, prior, size, target) with ``rate``, how often their documents are to be taken.

    Among all rates that give each source its target of tokens, these are nearest to the priors in relative
    entropy: ``prior * exp(tilt)`` up to ``MOST_COPIES``, with one tilt for each source.  The tilts solve the
    convex dual by Newton steps, each a sum over the cells of a source; all steps share one shuffle.
    """
    source = Window.partitionBy("source")
    highest = F.log(MOST_COPIES / F.min("prior").over(source))
    cells = cells.withColumn("tilt", F.lit(0.0)).withColumn("highest", highest)
    raw = F.col("prior") * F.exp("tilt")
    for _ in range(STEPS):
        cells = cells.withColumns(
            {
                "taken": F.sum(F.col("size") * F.least(raw, F.lit(float(MOST_COPIES)))).over(source),
                "slope": F.sum(F.when(raw <= MOST_COPIES * (1 + 1e-12), F.col("size") * raw)).over(source),
            }
        )
        step = F.coalesce((F.col("target") - F.col("taken")) / F.nullif(F.col("slope"), F.lit(0.0)), F.lit(0.0))
        cells = cells.withColumn("tilt", F.least("highest", F.col("tilt") + F.greatest(F.lit(-3.0), step)))
    return cells.withColumn("rate", F.least(raw, F.lit(float(MOST_COPIES)))).drop("tilt", "highest", "taken", "slope")


def _rounded(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, source, size, n, rate, bucket, ...) with whole ``copies`` near their rates.

    Within a bucket, from the longest document down, each takes its rate rounded down, and once more if the
    words still owed are at least half its own.  What is owed starts anywhere between plus and minus half the
    longest document, so that long ones are taken at their rate too; all but the longest eighth then make up
    for that start, and a bucket ends within a few words of its target.
    """
    item = F.struct((F.col("size") * F.col("n")).alias("words"), "doc_id", "size", "n", "rate")
    grouped = documents.groupBy("source", "source_size", "target", "bucket").agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
    kind = "array<struct<doc_id:bigint,size:bigint,n:bigint,copies:int>>"

    def take(done, x):
        whole = F.floor(x["rate"] + 1e-9)
        owed = done["owed"] + (x["rate"] - whole) * x["words"]
        more = F.when((owed >= x["words"] / 2) & (whole < MOST_COPIES), 1).otherwise(0)
        copies = F.when(x["words"] == 0, 1).otherwise(whole + more).cast("int")
        row = F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["n"].alias("n"), copies.alias("copies"))
        return F.struct((owed - more * x["words"]).cast("double").alias("owed"), F.concat(done["rows"], F.array(row)).cast(kind).alias("rows"))

    longest = F.ceil(F.size("items") / 8).cast("int")
    shorter = F.slice("items", longest + 1, F.size("items") - longest)
    part = F.col("items")[0]["rate"] % 1  # a bucket has one rate
    # The others can take no more, and give back no less, than this.
    room = 2 * F.least(part, 1 - part) * F.aggregate(shorter, F.lit(0).cast("long"), lambda total, x: total + x["words"])
    drawn = (F.pmod(F.xxhash64("source", "bucket", F.lit("start")), F.lit(1000)) / 999 - 0.5) * F.least(F.col("items")[0]["words"], room)
    longer = F.aggregate(F.slice("items", F.lit(1), longest), F.struct(F.col("drawn").alias("owed"), F.array().cast(kind).alias("rows")), take)
    rest = F.struct((F.col("longer.owed") - F.col("drawn")).alias("owed"), F.col("longer.rows").alias("rows"))
    grouped = grouped.withColumn("drawn", drawn).withColumn("longer", longer)
    rows = F.aggregate(shorter, rest, take, lambda done: done["rows"])
    return grouped.select("source", "source_size", "target", F.inline(rows))


def mixture(documents: DataFrame, prior: str | None = None) -> DataFrame:
    """Copies that a mixture of all sources takes of each document.

    Gives (doc_id, source, size, n, source_size, target, copies), a row for each distinct (doc_id, source,
    size), which ``n`` rows of ``documents`` share.  ``size`` counts words; ``prior`` may name a positive
    column of wanted rates within a source, used to two digits.

    A null source is a source of its own.  Texts without words (or null) take nothing from a target and are
    taken once.  Equal rows get equal copies, and reruns agree.  An empty table gives an empty result.
    """
    wanted = F.greatest(F.lit(0.01), F.round(F.coalesce(F.col(prior).cast("double"), F.lit(1.0)), 2)) if prior else F.lit(1.0)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size"), wanted.alias("prior"))
    rows = stage(rows.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n"), F.max("prior").alias("prior")), "document-sizes")

    words = (F.col("size") * F.col("n")).alias("words")
    cells = rows.groupBy("source", "prior").agg(F.sum(words).alias("size"), F.count("*").alias("documents"))
    cells = cells.withColumn("source_size", F.sum("size").over(Window.partitionBy("source")))
    cells = stage(cells, "source-sizes")
    targets = rotating_targets(cells.select("source", "source_size").distinct()).select(F.col("source").alias("name"), "target")
    rates = balanced_rates(cells.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    rates = stage(rates.withColumnsRenamed({"source": "name", "prior": "of_prior"}).drop("size"), "source-rates")

    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("prior") == F.col("of_prior"))
    buckets = F.ceil(F.col("documents") / BUCKET)
    rated = rows.join(sized(rates), same).withColumn("bucket", F.struct("prior", F.pmod(F.xxhash64("doc_id", "size"), buckets)))
    return _rounded(rated)


def mixed(documents: DataFrame) -> DataFrame:
    """``documents`` with each row as often as the mixture takes it."""
    copies = mixture(documents).select(F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("size").alias("mix_size"), F.col("copies").alias("mix_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("mix_id")) & F.col("source").eqNullSafe(F.col("mix_source")) & (word_count("text") == F.col("mix_size"))
    rows = documents.join(copies, same).filter("mix_copies > 0")
    columns = [f"`{c}`" for c in documents.columns]
    return rows.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("mix_copies"))).alias("mix_copy")).select(*columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mixture takes of every document, beside its source's size and target."""
    mix = mixture(read_documents(spark, root))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    rows = mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))))
    return rows.drop("col")
