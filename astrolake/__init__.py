"""astrolake: a Spark-native lake for public space feeds.

Three feeds arrive as landed JSON: the astronomy picture of the day (APOD), Mars rover
photos and near-Earth-object (NEO) close approaches. The library carries them through
bronze (validated raw records), silver (flat, typed, cleaned rows) and gold (rows with
image features or a threat score), loads serving tables, builds the unified view and the
image pool, and makes photo mosaics with a distributed nearest-colour join.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column`` function, so
jobs compose with ``DataFrame.transform`` and stay inside Catalyst.

Subpackages:

* ``functions``  column expressions (dates, URLs, threat score, canvas layout)
* ``sources``    readers and writers (landed tables, layers, archive, catalog, feeds, JDBC)
* ``operators``  the transforms of each feed, image decoding and features, mosaics, serving
* ``plans``      the jobs that answer one question each, from the landed tables
* ``streaming``  incremental runs over newly landed rows
"""

__version__ = "0.1.0"
