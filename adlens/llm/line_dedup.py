"""Line dedup: remove lines that many documents share.

Line keys (trimmed, A-Z in lower case) are counted in levelled sorted runs:

* every batch of documents becomes one sorted run of key hashes with the number
  of documents that hold each key;
* a batch first anti-joins the runs, so keys already known to be common are
  not counted again;
* when a level has ``fanout`` runs they are merged into one run of the next
  level, so a key is rewritten once per level and not once per batch.

A key is a 64-bit and a 32-bit hash of the line, never the line itself.
The runs can outlive a job: new batches can be added to them later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.text import fold_ascii, let, lines, strip
from adlens.plans.workspace import fresh_dir

KEY = ["key", "key_check"]
SALTS = 8


def line_key(line: Column) -> Column:
    """What two lines must have in common to count as the same."""
    return fold_ascii(strip(line))


class LineRuns:
    """Document counts of line keys in levels of sorted runs under one folder."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-run{self._written}"
        self._written += 1
        counts.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key long, key_check int, n_docs long").parquet(*paths)

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one ``[key, key_check]`` row per document and distinct key."""
        counts = keys.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"))
        runs = [path for level in self.levels for path in level]
        if runs:
            common = self._read(runs).where(F.col("n_docs") >= self.min_docs)
            counts = counts.join(common, KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))

    def common(self) -> DataFrame:
        """``[key, key_check]`` of every key that ``min_docs`` documents hold."""
        runs = [path for level in self.levels for path in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs).select(*KEY)


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("key"), F.hash(key).alias("key_check")]


def count_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10,
                min_length: int = 1, batches: int = 4, fanout: int = 3) -> LineRuns:
    """The runs over all of ``docs``, added in ``batches`` parts.

    The texts are read once: their keys are staged by batch.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "line-runs")
    keys = F.array_distinct(F.filter(F.transform(lines(F.col(text_col)), line_key),
                                     lambda k: F.char_length(k) >= min_length))
    batch = F.pmod(F.xxhash64(F.col(id_col)), F.lit(batches)).cast("int").alias("batch")
    staged = f"{folder}/keys"
    (docs.select(batch, F.explode(keys).alias("line")).select("batch", *_hashes(F.col("line")))
     .write.partitionBy("batch").parquet(staged))
    runs = LineRuns(spark, folder, min_docs, fanout)
    rows = spark.read.schema("key long, key_check int, batch int").parquet(staged)
    for b in range(batches):
        runs.add(rows.where(F.col("batch") == b))
    return runs


def drop_lines(docs: DataFrame, common: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``[row, kept_text, n_lines, n_dropped]``: every line with a key in ``common`` removed.

    ``row`` is the whole input row, so its column names can't clash.  Rows
    stay apart by id and text; repeated rows are all returned, each cleaned
    alike.  A null or empty text is one empty line and comes back empty.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    each = (rows.select("id", "text_key", F.posexplode(lines(F.col("text"))).alias("pos", "line"))
            .select("id", "text_key", "pos", *_hashes(line_key(F.col("line")))))
    # A line that a large part of all documents hold is dealt to SALTS tasks.  Common keys
    # are at most one for every min_docs lines, so their copies stay few.
    each = each.withColumn("salt", F.pmod("text_key", F.lit(SALTS)).cast("int"))
    common = common.select(*KEY, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    hits = (each.join(common, [*KEY, "salt"]).groupBy(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"))
            .agg(F.collect_set("pos").alias("dropped")))
    joined = rows.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    none = F.array().cast("array<int>")
    kept = let(lines(F.col("text")), lambda ls: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), F.coalesce("dropped", none)),
        lambda i: F.get(ls, i)), "\n"))
    return joined.select(
        "row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
        F.size(lines(F.col("text"))).cast("long").alias("n_lines"),
        F.size(F.coalesce("dropped", none)).cast("long").alias("n_dropped"))


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """Remove from every document the lines whose key ``min_docs`` or more documents hold.

    Keys shorter than ``min_length`` characters are never removed.  Each
    input row counts as one document.  See :func:`drop_lines` for the result.
    """
    runs = count_lines(docs, id_col, text_col, min_docs, min_length)
    return drop_lines(docs, runs.common(), id_col, text_col)
