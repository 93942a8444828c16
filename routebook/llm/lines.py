"""Delete runs of lines that occur earlier in the corpus, found with a suffix array over line ids.

The suffix array is built by prefix doubling: first every line gets a rank
among all lines, then every two neighbouring lines, four, eight and so on, each
time by sorting the pairs of ranks of the two halves. Suffixes that share a
rank form an interval with a common prefix of that many lines. Only suffixes
that still share theirs with another stay in the table.

A run counts when it has enough characters. The shortest such runs that start
or end at each line are looked up by the ranks of their first and last halves;
where one has an earlier copy its lines go. Together they make up the longest
repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routebook.llm.common import staged, table

LEAST_CHARS = 160
# A line counts for at least so many characters, which bounds the lines of a shortest run.
LEAST_LINE = 8
KEY = ["doc_id", "text_key"]


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with equal ids and texts are one document and share its fate."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def _at(line: str) -> F.Column:
    """Place of a line in the corpus: by document id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key", F.col(line).alias("line"))


def _line_table(docs: DataFrame, least_chars: int) -> DataFrame:
    """A row for each line: its hash and length, and the shortest runs (start, n) of enough characters that start or end there."""
    most = -(-least_chars // LEAST_LINE)
    grow = f"(a, y) -> IF(a.size >= {least_chars}, a, struct(a.n + 1 AS n, a.size + y AS size))"
    shortest = lambda part: f"aggregate({part}, struct(0 AS n, 0 AS size), {grow})"
    return (_keyed(docs.select("doc_id", "text").filter("text IS NOT NULL"))
            .select(*KEY, F.split("text", "\n").alias("lines"))
            .withColumn("sizes", F.expr(f"transform(lines, x -> greatest(length(x), {LEAST_LINE}))"))
            .select(*KEY, F.expr(f"""posexplode(transform(lines, (x, i) -> struct(
                xxhash64(x) AS hash, length(x) AS size,
                {shortest(f"slice(sizes, i + 1, {most})")} AS ahead,
                {shortest(f"reverse(slice(sizes, greatest(i + 2 - {most}, 1), least(i + 1, {most})))")} AS back)))""").alias("line", "x"))
            .select(*KEY, "line", "x.hash", "x.size", F.expr(f"""array_distinct(filter(array(
                struct(line AS start, IF(x.ahead.size >= {least_chars}, x.ahead.n, 0) AS n),
                struct(line - x.back.n + 1 AS start, IF(x.back.size >= {least_chars}, x.back.n, 0) AS n)), r -> r.n > 0))""").alias("runs")))


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Replace the columns ``by`` with their rank in sorted order, and drop rows that share theirs with no other line.

    Values are counted before they are sorted and joined, so one value may fill any share of the rows.
    """
    shared = (rows.groupBy(*by).agg(F.min(_at("line")).alias("first"), F.max(_at("line")).alias("last"))
              .filter("first != last").select(*by).orderBy(*by).withColumn("place", F.monotonically_increasing_id()))
    return rows.join(shared, by).drop(*by).withColumnRenamed("place", "rank")


def repeated_runs(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Longest runs of lines with an earlier copy: doc_id, text_key and ``runs``, an array of (start, end) line numbers."""
    lines = staged(_ranked(_line_table(docs, least_chars), ["hash", "size"]), "lines")
    runs = lines.select(*KEY, F.explode("runs").alias("run")).select(*KEY, "run.start", "run.n").distinct()
    ranks, span, found = lines.select(*KEY, "line", "rank"), 1, None
    longest = lines.agg(F.max(F.expr("array_max(transform(runs, r -> r.n))"))).first()[0] or 0
    while span <= longest:
        first = ranks.select(*KEY, F.col("line").alias("start"), F.col("rank").alias("first_half"))
        last = ranks.select(*KEY, F.col("line").alias("tail"), F.col("rank").alias("last_half"))
        named = (runs.filter(F.col("n").between(span, 2 * span - 1)).withColumn("tail", F.col("start") + F.col("n") - span)
                 .join(first, [*KEY, "start"]).join(last, [*KEY, "tail"]))
        same = ["n", "first_half", "last_half"]
        origin = named.groupBy(*same).agg(F.min(_at("start")).alias("origin"), F.max(_at("start")).alias("latest")).filter("origin != latest")
        # Written for each span, so that no plan holds the lookups of all of them.
        later = staged(named.join(origin, same).filter(_at("start") != F.col("origin"))
                       .select(*KEY, "start", (F.col("start") + F.col("n")).alias("end")), "line-runs")
        found = later if found is None else found.unionByName(later)
        if 2 * span <= longest:
            ahead = ranks.select(*KEY, (F.col("line") - span).alias("line"), F.col("rank").alias("next_rank"))
            ranks = staged(_ranked(ranks.join(ahead, [*KEY, "line"]), ["rank", "next_rank"]), "line-ranks")
        span *= 2
    if found is None:
        found = runs.select(*KEY, "start", F.col("n").alias("end"))
    order = Window.partitionBy(*KEY).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1))
            .withColumn("part", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*KEY, "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs")))


def without_repeats(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Documents as (row, kept_text, runs): ``row`` as it was, its text without repeated runs, and those runs.

    Null texts stay null. The first copy of a run, by doc_id, stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    runs = repeated_runs(docs, least_chars)
    joined = rows.join(runs, F.col("id").eqNullSafe(runs["doc_id"]) & (F.col("key") == runs["text_key"]), "left")
    kept = "array_join(filter(split(row.text, '\\n'), (x, i) -> NOT exists(runs, r -> i >= r.start AND i < r.end)), '\\n')"
    return joined.select("row", F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.expr(kept)).alias("kept_text"), "runs")


def deduplicate_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The documents without repeated runs, in the columns they had; ``n_chars``, if there, follows the text.

    Documents that had text and lose all of it are left out: an earlier one has every line.
    """
    done = without_repeats(docs, least_chars).filter("runs IS NULL OR trim(kept_text) != ''")
    new = {"text": F.col("kept_text"), "n_chars": F.coalesce(F.when(F.col("runs").isNotNull(), F.length("kept_text")), F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return done.select(*[(new[c].cast(docs.schema[c].dataType) if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: lines, lines deleted as later copies, the runs they form, and what is left."""
    gone = "aggregate(coalesce(runs, array()), 0, (n, r) -> n + r.end - r.start)"
    return without_repeats(table(spark, folder, "documents")).select(
        "row.doc_id", F.coalesce(F.size(F.split("row.text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.expr(gone).cast("long").alias("n_removed"), "runs", F.octet_length(F.coalesce("kept_text", F.lit(""))).cast("long").alias("kept_bytes"),
        F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
