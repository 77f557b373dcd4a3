"""Hash buckets of terms, exactly as ``HashingTF`` assigns them.

``HashingTF`` uses MurmurHash3 x86-32 with seed 42 over the UTF-8 bytes and
takes the non-negative remainder.  SQL ``hash()`` treats the trailing bytes
differently, so buckets always come from ``HashingTF`` itself.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_term_bucket(df: DataFrame, word_col: str, num_features: int, output_col: str = "bucket") -> DataFrame:
    """Add the ``HashingTF`` bucket of a single-term column."""
    tmp_in, tmp_out = "__term_list", "__term_tf"
    hashed = HashingTF(inputCol=tmp_in, outputCol=tmp_out, numFeatures=num_features).transform(
        df.withColumn(tmp_in, F.array(F.col(word_col)))
    )
    return hashed.withColumn(output_col, F.unwrap_udt(F.col(tmp_out)).getField("indices")[0]).drop(tmp_in, tmp_out)
