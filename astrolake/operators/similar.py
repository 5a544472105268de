"""Pictures that look alike, by the number of bits in which their perceptual hashes differ.

Copies are grouped first, so a picture stored many times takes part once. The nearest other hash is
then found by multi-index hashing. A hash is cut into parts; if two hashes differ in few bits, they
differ in very few within at least one part. Each side looks up its parts with some bits flipped,
so such a pair meets at a common value, and only pairs that meet are compared in full. The result
is exact: no pair within the distance can miss all parts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from astrolake.session import materialize

HASH_BITS = 64
#: Distinct hashes from which on longer parts pay: they take more look-ups, but fewer hashes meet.
MANY_HASHES = 1 << 22


def part_plan(within: int, parts: int) -> list[tuple[int, int, int]]:
    """``(shift, bits, radius)`` of each part. Hashes that differ in at most ``within`` bits differ
    in at most ``radius`` bits of one part: were it more everywhere, the sum would exceed
    ``within``. A negative radius means that the part is not needed."""
    edges = [HASH_BITS * i // parts for i in range(parts + 1)]
    return [(a, b - a, (within + 1 - parts + i) // parts) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def meeting_points(bits: Column, plan: list[tuple[int, int, int]], first: bool) -> Column:
    """The values under which a hash is looked up. The two sides share each part's radius."""
    points = []
    for i, (shift, size, radius) in enumerate(plan):
        if radius >= 0:
            flips = (radius + 1) // 2 if first else radius // 2
            masks = [sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(size), n)]
            part = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << size) - 1))
            points.append(F.transform(F.lit(np.array(masks, np.int64)), lambda m: part.bitwiseXOR(m) + F.lit(i << 32)))
    return F.concat(*points)


def nearest_hashes(wanted: DataFrame, hashes: DataFrame, within: int, parts: int) -> DataFrame:
    """For each ``bits`` of ``wanted``, the nearest other row of ``hashes`` (``bits``, ``first``) at most
    ``within`` bits away, as ``near``: ``distance``, ``first`` (the smallest of equally near ones), ``bits``."""
    plan = part_plan(within, parts)
    # Spark takes the look-ups for as few as the hashes; the merge join keeps it from holding them whole.
    left = wanted.select("bits", F.explode(meeting_points(F.col("bits"), plan, True)).alias("point"))
    right = hashes.select(F.col("bits").alias("other"), "first", F.explode(meeting_points(F.col("bits"), plan, False)).alias("point"))
    distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("other")))
    return (left.join(right.hint("merge"), "point").where((F.col("bits") != F.col("other")) & (distance <= within))
            .groupBy("bits").agg(F.min(F.struct(distance.alias("distance"), "first", F.col("other").alias("bits"))).alias("near")))


def similar_images(images: DataFrame, within: int = 10, parts: int | None = None) -> DataFrame:
    """Every picture that has another one at most ``within`` bits away, with the nearest.

    ``images`` has ``source`` and ``ref``, which name a picture, and ``image_hash`` (16 hex digits);
    pictures without a hash are left out. Of equally near pictures the smallest ``source``, then
    ``ref`` is named. Repeated rows are one picture and never match themselves.
    """
    name = F.struct("source", "ref")
    named = materialize(images.where("image_hash is not null").select(
        name.alias("name"), F.conv("image_hash", 16, -10).cast("long").alias("bits")).distinct())
    groups = materialize(named.groupBy("bits").agg(F.min("name").alias("first"), F.count("*").alias("copies")))
    parts = parts or (4 if groups.count() < MANY_HASHES else 3)
    near = nearest_hashes(groups.where("copies = 1"), groups, within, parts)
    copied = named.join(groups.where("copies > 1"), "bits")
    second = (copied.where(F.col("name") != F.col("first")).groupBy("bits").agg(F.min("name").alias("match"))
              .select("bits", "match", F.col("bits").alias("match_bits"), F.lit(0).alias("distance")))
    partner = second.unionByName(near.select("bits", F.col("near.first").alias("match"), F.col("near.bits").alias("match_bits"), "near.distance"))

    match = F.when(F.col("name") == F.col("first"), F.col("match")).otherwise(F.col("first"))
    text = {c: F.lower(F.lpad(F.hex(c), HASH_BITS // 4, "0")) for c in ("bits", "match_bits")}
    return (named.join(groups.join(partner, "bits"), "bits").withColumn("match", match)
            .select("name.source", "name.ref", text["bits"].alias("image_hash"), F.col("match.source").alias("match_source"),
                    F.col("match.ref").alias("match_ref"), text["match_bits"].alias("match_hash"), "distance"))
