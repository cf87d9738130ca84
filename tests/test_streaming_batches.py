import os

from pyspark.sql import functions as F

from adlake.plans.cleaning_run import clean_messages
from adlake.streaming import cleaning_stream


def test_batches_with_retry_equal_one_run(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_events.parquet")
    times = sorted(r[0] for r in raw.select("kafka_timestamp").collect())
    cut = times[len(times) // 2]
    first = raw.filter(F.col("kafka_timestamp") <= F.lit(cut))
    second = raw.filter(F.col("kafka_timestamp") > F.lit(cut))
    out = os.path.join(scratch, "lake")
    cleaning_stream.process_batch(spark, first, 0, out)
    cleaning_stream.process_batch(spark, second, 1, out)
    # A retried batch rewrites its own rows and reads only earlier state.
    cleaning_stream.process_batch(spark, second, 1, out)
    streamed = cleaning_stream.read_routes(spark, out)
    whole = clean_messages(raw).route_table()
    assert streamed.count() == whole.count()
    assert streamed.exceptAll(whole).count() == 0 and whole.exceptAll(streamed).count() == 0
    silver = spark.read.parquet(os.path.join(out, "silver_ad_events"))
    assert silver.groupBy("event_id").count().filter("count > 1").count() == 0
