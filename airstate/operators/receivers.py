"""Receivers that hear mostly the same aircraft, so that one of them may be spared.

Similarity is the share of the aircraft heard by either receiver that both hear.
An aircraft that many receivers hear, such as a default address, would pair all of
them.  But two similar receivers must also share one of their rarer aircraft, so
only those are used to find pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.operators.gold import sensor_serials

# A busy receiver's aircraft are counted in so many shares.
SHARES = 16


def receiver_overlap(bronze: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of receivers whose similarity is at least ``min_similarity`` (above 0).

    ``bronze`` has icao24 and the sensors text.  Returns sensor_a (the smaller serial),
    sensor_b, shared_aircraft and similarity.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    heard = bronze.where("icao24 is not null").select("icao24", F.explode(sensor_serials("sensors")).alias("sensor"))
    heard = heard.where("sensor is not null").distinct()
    receivers = heard.groupBy("icao24").agg(F.count("*").alias("receivers"))
    sizes = heard.groupBy("sensor").agg(F.count("*").alias("size"))
    ranked = heard.join(receivers, "icao24").join(sizes, "sensor")
    rarest_first = Window.partitionBy("sensor").orderBy("receivers", "icao24")
    # If a pair shared none of these, too few aircraft would be left to share.
    needed = F.col("size") - F.ceil(F.col("size") * F.lit(min_similarity) - 1e-9) + 1
    rare = ranked.withColumn("place", F.row_number().over(rarest_first)).where(F.col("place") <= needed)
    rare = rare.select("icao24", "sensor", "size")

    a = rare.select("icao24", F.col("sensor").alias("sensor_a"), F.col("size").alias("size_a"))
    b = rare.select("icao24", F.col("sensor").alias("sensor_b"), F.col("size").alias("size_b"))
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * F.lit(min_similarity) - 1e-9
    pairs = a.join(b, "icao24").where((F.col("sensor_a") < F.col("sensor_b")) & alike).drop("icao24").distinct()

    share = F.pmod(F.xxhash64("icao24"), F.lit(SHARES))
    heard_a = heard.select("icao24", F.col("sensor").alias("sensor_a"), share.alias("share"))
    heard_b = heard.select("icao24", F.col("sensor").alias("sensor_b"))
    spread = pairs.withColumn("share", F.explode(F.array(*(F.lit(i).cast("long") for i in range(SHARES)))))
    both = spread.join(heard_a, ["sensor_a", "share"]).join(heard_b, ["sensor_b", "icao24"])
    shared = both.groupBy("sensor_a", "sensor_b", "size_a", "size_b").agg(F.count("*").alias("shared_aircraft"))
    similarity = F.col("shared_aircraft") / (F.col("size_a") + F.col("size_b") - F.col("shared_aircraft"))
    found = shared.select("sensor_a", "sensor_b", "shared_aircraft", similarity.alias("similarity"))
    return found.where(F.col("similarity") >= min_similarity)
