"""The products that wait in each shop user's cart, kept current as event files arrive in any order.

For each user and product, the latest event that fills or empties the cart decides. The stream's state holds that event, also where it
empties the cart, so that an older file that comes late changes nothing. Each batch writes only what it changed, to a folder of its own:
a batch that runs again after a failure replaces its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import shop as S
from quarry.streaming.wordcount import MAX_FILE_AGE

CHANGES = "user_id string, product_id string, latest struct<at: timestamp, is_out: boolean>"


def stream_shop_lines(spark: SparkSession, in_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines (``line``) of the shop files that arrive at any depth under ``in_dir``."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(in_dir).withColumnRenamed("value", "line")


def latest_cart_events(lines: DataFrame) -> DataFrame:
    """``(user_id, product_id, latest)`` of a batch or stream: the time of the deciding event, and whether it takes the product out.

    At equal times a removal or purchase decides. Lines with more than nine fields are left out: a comma in their price moves the user to
    another field.
    """
    parts = S.split_fields("line")
    kind = F.lower(S.field(parts, "event_type"))
    event = F.struct(S.parse_event_time(S.field(parts, "event_time")).alias("at"), (kind != "cart").alias("is_out"))
    events = lines.where((F.size(parts) <= len(S.SHOP_FIELDS)) & kind.isin("cart", "remove_from_cart", "purchase"))
    events = events.select(S.field(parts, "user_id").alias("user_id"), S.field(parts, "product_id").alias("product_id"), event.alias("event"))
    events = events.where("user_id != '' AND product_id != '' AND event.at IS NOT NULL")
    return events.groupBy("user_id", "product_id").agg(F.max("event").alias("latest"))


def start_open_carts(lines: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = False, trigger_seconds: float = 1.0) -> StreamingQuery:
    """Write the changes of each batch to ``out_dir``; :func:`read_open_carts` gives the list as of the last one."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = latest_cart_events(lines).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_open_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(user_id, product_id, added_at)`` of the products that wait in a cart."""
    latest = spark.read.schema(CHANGES).parquet(out_dir).groupBy("user_id", "product_id").agg(F.max("latest").alias("latest"))
    return latest.where("NOT latest.is_out").select("user_id", "product_id", F.col("latest.at").alias("added_at"))
