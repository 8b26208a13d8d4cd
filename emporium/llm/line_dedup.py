"""Lines that repeat across documents, kept in one document only.

The lines seen so far are an index of sorted runs: a run holds the hashes of
lines that no earlier run holds, each with the document that keeps the line.
Documents come in batches, by ascending id. The lines of a batch are merge-
anti-joined with every run, and what is left becomes a run of its own. Runs lie
in levels; when a level is full, its runs are merged into one of the next, so
that a batch meets few runs however many came before it.

All runs are cut into the same buckets by hash. Joining one reads it where it
lies, and only the lines of the new batch are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.stored import stored
from emporium.operators.ranking import ensure_checkpoint_dir

#: White space that is stripped from both ends of a line.
PADDING = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Batches that a whole table is taken in, and runs that a level holds.
BATCHES, FANOUT = 6, 3

#: Two 64-bit hashes, so that different lines do not meet even among trillions.
_HASHES = ["line", "check"]


class SeenLines:
    """The index: ``add`` takes the lines of a new batch, ``owners`` tells which document keeps each line."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark)}/lines-{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def _write(self, lines: DataFrame) -> str:
        run = f"lines_{uuid.uuid4().hex}"
        placed = lines.repartition(self.buckets, *_HASHES).write.bucketBy(self.buckets, *_HASHES).sortBy(*_HASHES)
        placed.option("path", f"{self.folder}/{run}").saveAsTable(run)
        return run

    def _compact(self) -> None:
        """Merge the runs of each full level, the lowest first."""
        for k, level in enumerate(self.levels):
            if len(level) < FANOUT:
                break
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(self._write(self._read(level)))
            self.levels[k] = []

    def _read(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for run in runs[1:]:
            rows = rows.union(self.spark.table(run))
        return rows

    def add(self, lines: DataFrame) -> None:
        """Take in a batch: ``line``, ``check`` and ``doc_id`` of each of its
        lines. Those that are new go to the smallest ``doc_id`` that holds them."""
        self._compact()
        new = lines.groupBy(*_HASHES).agg(F.min("doc_id").alias("doc_id"))
        for run in (run for level in self.levels for run in level):
            new = new.join(self.spark.table(run).select(*_HASHES).hint("merge"), _HASHES, "left_anti")
        self.levels[0].append(self._write(new))

    def owners(self) -> DataFrame:
        """``line``, ``check`` and the ``doc_id`` that keeps the line."""
        return self._read([run for level in self.levels for run in level])

    def close(self) -> None:
        """Take the runs out of the catalog; their files stay in the checkpoint folder."""
        for run in (run for level in self.levels for run in level):
            self.spark.sql(f"DROP TABLE {run}")


def _keys(text: Column) -> Column:
    """The lines of a text without white space at both ends and with A-Z in lower case."""
    bare = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(PADDING)))
    return F.transform(
        bare, lambda line: F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))
    )


def _lines_of(docs: DataFrame, least_chars: int) -> DataFrame:
    """Hashes and places of all lines of ``least_chars`` characters or more."""
    hashed = F.transform(_keys(F.col("text")), lambda key, place: F.struct(
        F.xxhash64(key).alias("line"), F.xxhash64(F.lit(1), key).alias("check"), place.alias("place"), F.char_length(key).alias("chars")
    ))
    return docs.select("batch", "doc_id", "part", F.inline(hashed)).where(F.col("chars") >= least_chars).drop("chars")


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shorter texts, ``n_lines`` (before dropping) and ``n_dropped``.

    Lines are what stands between line feeds. Two are the same if they agree
    without white space at both ends and with A-Z in lower case. A line of
    ``least_chars`` characters or more that several documents hold stays in the
    one with the smallest id, as often as it stands there, and goes from all
    others. Shorter and empty lines always stay.

    A null text is an empty one, and an empty text is one empty line. Rows that
    share an id are one document. Rows without an id lose no line and take none
    from others. Columns of ``docs`` named like the two counts are replaced."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    ids = docs.select(F.col(id_col).alias("doc_id")).where("doc_id is not null")
    cuts = ids.agg(F.percentile_approx("doc_id", [k / BATCHES for k in range(1, BATCHES)], 1000)).first()[0] or []
    cuts = sorted(set(cuts))
    batch = sum(((F.col(id_col) > cut).cast("int") for cut in cuts), F.lit(0))
    known = docs.where(F.col(id_col).isNotNull()).select(
        batch.alias("batch"), F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("part")
    )
    lines = stored(_lines_of(known, least_chars), "batch")
    seen = SeenLines(spark)
    for k in range(len(cuts) + 1):
        seen.add(lines.where(F.col("batch") == k))
    dropped = stored(
        lines.join(seen.owners().hint("merge"), [*_HASHES, "doc_id"], "left_anti")
        .groupBy("doc_id", "part").agg(F.collect_set("place").alias("dropped"))
    )
    seen.close()

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("part"))
    found = rows.join(dropped, ["doc_id", "part"], "left").withColumn("lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    shorter = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda place: F.get("lines", place)), "\n")
    )
    counts = {"n_lines": F.size("lines").cast("long"), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    return found.select(
        *(shorter.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in counts),
        *(n.alias(c) for c, n in counts.items()),
    )
