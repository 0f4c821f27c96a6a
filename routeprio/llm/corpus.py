"""Reading the corpus tables, and orderings and samples that several operators need."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeprio.sources.store import work_root


def read(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet").select(*columns)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors can write to."""
    return work_root(spark)


def one_at_a_time(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; memory freed from earlier ones goes back to the system, as a Python worker outlives its task."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


#: So many slices a shuffle partition at most, whatever the number of rows.
_SLICES_A_PARTITION = 8


def with_slices(frame: DataFrame, key: str, rows_per_slice: int) -> DataFrame:
    """Adds ``slice``, a number that never falls as ``key`` (integers) rises; null keys come first.

    Slices hold about ``rows_per_slice`` rows each, or more if there would be too
    many, so that work in ascending order of the key can run slice by slice.
    Only quantiles of the key reach the driver, as many as slices.
    """
    # Only the driver needs this; workers import the module without it.
    from pyspark.ml.feature import Bucketizer

    # As doubles, neighbouring large keys may fall together, but never change their order.
    place = frame.select(F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))).alias("place"))
    rows = place.count()
    most = _SLICES_A_PARTITION * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(-(-rows // rows_per_slice), most))
    bounds = sorted(set(place.where("place > double('-inf')").approxQuantile(
        "place", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    if not bounds:
        return frame.withColumn("slice", F.lit(0))
    slicer = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="place", outputCol="slice")
    placed = frame.withColumn("place", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf"))))
    return slicer.transform(placed).withColumn("slice", F.col("slice").cast("int")).drop("place")


def with_next_slice_row(frame: DataFrame, key: str) -> DataFrame:
    """Repeats the first rows of every slice behind the last row of the slice before.

    Adds ``own``: false for such repeated rows.  Sorted by slice, own rows
    first, and key, every own row is followed by its successor in the order of
    the key; after the last row of all comes the first.
    """
    firsts = frame.groupBy("slice").agg(F.min(F.struct(key)).alias("first"))
    # One row a slice, so a few for each shuffle partition: one task can sort them and a broadcast hold them.
    order = Window.partitionBy(F.lit(0)).orderBy("slice")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select("slice", F.col(f"first.{key}").alias("first_key"),
                           F.coalesce(F.lag("slice").over(order), F.last("slice").over(whole)).alias("before"))
    own = F.struct(F.col("slice"), F.lit(True).alias("own"))
    ahead = F.struct(F.col("before").alias("slice"), F.lit(False).alias("own"))
    is_first = F.col(key).eqNullSafe(F.col("first_key"))
    placed = (frame.join(F.broadcast(firsts), "slice")
              .withColumn("to", F.explode(F.when(is_first, F.array(own, ahead)).otherwise(F.array(own)))))
    return placed.select(*[c for c in frame.columns if c != "slice"], "to.slice", "to.own")


def bounded_sample(frame: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows of smallest key hash (fewer if there are fewer); the same rows on every run.

    Only hashes are ordered, so wide columns are read for the chosen rows alone.
    """
    hashed = frame.withColumn("_hash", F.xxhash64(key))
    last = hashed.select("_hash").orderBy("_hash").limit(most).agg(F.max("_hash")).first()[0]
    if last is None:
        return frame.limit(0)
    return hashed.where(F.col("_hash") <= last).drop("_hash")
