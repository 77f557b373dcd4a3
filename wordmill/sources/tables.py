"""Table access and the corpus view that every text job starts from.

A data folder holds one Parquet table per name (``<data_dir>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a data folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_web_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled documents, in the scan's own splits unless ``spark.wordmill.inputPartitions`` is set.

    A table stored as one large row group is read by a single task, and
    tokenizing runs where the rows are, before any shuffle.  For such tables
    set the option to the number of partitions to deal the rows to first.
    """
    df = read_table(spark, data_dir, "web_docs")
    partitions = spark.conf.get("spark.wordmill.inputPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def corpus(web_docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """One row per document with non-null text.

    Crawled rows may be replayed; rows sharing a ``doc_id`` are whole copies,
    so any one of them stands for the document.  Only the wanted columns are
    carried through the de-duplicating shuffle (column pruning reaches the
    Parquet scan), and replays collapse map-side before the shuffle.  The
    result is hash-partitioned by ``doc_id``, which later per-document
    aggregations reuse without another exchange.  Empty and blank texts stay.
    """
    cols = list(dict.fromkeys(["doc_id", *columns]))
    return (
        web_docs.select(*cols)
        .where(F.col("text").isNotNull())
        .dropDuplicates(["doc_id"])
    )


def per_document(rows: DataFrame, facts: list, with_text_only: bool = True) -> DataFrame:
    """One row per ``doc_id`` of small facts computed from each crawled row.

    Copies of a document are identical, so a fact computed from any copy is
    the document's fact.  Computing the facts before de-duplicating means the
    shuffle carries a few numbers or short strings per row instead of the
    whole text.  ``facts`` are column expressions over the crawled row.
    """
    base = rows.where(F.col("text").isNotNull()) if with_text_only else rows
    return base.select("doc_id", *facts).dropDuplicates(["doc_id"])


def distinct_terms_source(rows: DataFrame) -> DataFrame:
    """Crawled rows with text, for results that are sets of terms.

    Replays can add no new term, so set-valued results (vocabularies, bucket
    collisions) skip the de-duplicating shuffle altogether.
    """
    return rows.where(F.col("text").isNotNull())


def documents(web_docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """One row per ``doc_id``, null texts included (for crawl bookkeeping)."""
    cols = list(dict.fromkeys(["doc_id", *columns]))
    return web_docs.select(*cols).dropDuplicates(["doc_id"])
