"""An archive of day documents that holds every distinct body once.

Each run fetches its whole look-back window again, so most bodies are ones
that an earlier run already brought.  The archive keeps a small reference per
response and the body itself under its digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import requests as R
from tidemark.session import new_work_dir
from tidemark.sinks.tables import path_exists, write_table


def digest(body: str = "body") -> F.Column:
    return F.sha2(F.col(body), 256)


#: Bits of a bitmap as Spark builds them, and the most bits for all ids together (32 MB).
BITMAP, MOST_BITS = 8 * 4096, 1 << 28


def likely_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` stands in ``ids``, and a few others, without moving any row.

    Every id sets one bit, found by its hash; sixteen bits an id let about one
    other row in sixteen through.  Past ``MOST_BITS`` more get through, but the
    bitmaps that every task receives grow no further.
    """
    bits = min(MOST_BITS, max(BITMAP, 16 * ids.count()))
    bit = F.pmod(F.xxhash64(F.col(key)), F.lit(bits))
    group, at = F.floor(bit / BITMAP), bit % BITMAP
    bitmaps = ids.groupBy(group.alias("bit_group")).agg(F.bitmap_construct_agg(at).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return rows.join(F.broadcast(bitmaps), (group == F.col("bit_group")) & is_set, "left_semi")


class BodyArchive:
    """Folders ``bodies`` (digest, n_bytes, body) and ``references`` (response_id, digest) below ``path``.

    Bodies are written before the references to them, so a stop in between
    leaves bodies that the next ``add`` finds and uses.  An archive has one writer
    at a time.
    """

    BODIES = "digest string, n_bytes bigint, body binary"
    REFERENCES = "response_id bigint, digest string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _read(self, folder: str, schema: str) -> DataFrame:
        where = f"{self.path}/{folder}"
        return self.spark.read.schema(schema).parquet(where) if path_exists(self.spark, where) else self.spark.createDataFrame([], schema)

    @property
    def bodies(self) -> DataFrame:
        return self._read("bodies", self.BODIES)

    @property
    def references(self) -> DataFrame:
        return self._read("references", self.REFERENCES)

    @staticmethod
    def covered(responses: DataFrame) -> DataFrame:
        """The responses that an archive holds: successful ones with a body, be it empty."""
        return responses.where(R.ok_filter(F.col("status")) & F.col("body").isNotNull())

    def add(self, responses: DataFrame) -> None:
        """Archive what isn't there yet; known responses and repeated deliveries change nothing.

        Responses are compared by digest, and only one of those that share a
        new body hands it over.  The others' bodies are left out where they are
        read, so what travels grows with the new bodies, not with the responses.
        """
        bodies = self.covered(responses).select("response_id", "body")
        new = bodies.select("response_id", digest().alias("digest")).distinct()
        new = new.join(self.references, "response_id", "left_anti")
        new = write_table(new, new_work_dir(self.spark, "archive-references"))
        givers = new.groupBy("digest").agg(F.min("response_id").alias("response_id")).join(self.bodies, "digest", "left_anti")
        givers = write_table(givers, new_work_dir(self.spark, "archive-givers"))
        given = likely_among(bodies, givers, "response_id").join(givers, "response_id").dropDuplicates(["response_id"])
        given.select("digest", F.length("body").cast("long").alias("n_bytes"), "body").write.mode("append").parquet(f"{self.path}/bodies")
        new.write.mode("append").parquet(f"{self.path}/references")

    def contents(self) -> DataFrame:
        """Every distinct body with the first and the number of the responses that have it."""
        uses = self.references.groupBy("digest").agg(
            F.min("response_id").alias("first_response_id"), F.count(F.lit(1)).alias("n_responses")
        )
        return uses.join(self.bodies, "digest").select("first_response_id", "body", "n_bytes", "n_responses")

    def restore(self) -> DataFrame:
        """The body of every archived response: response_id, body."""
        return self.references.join(self.bodies, "digest").select("response_id", "body")

    def differences(self, responses: DataFrame) -> DataFrame:
        """Ids of responses that the archive lacks or whose stored bytes aren't those of the log.

        The stored bytes are hashed anew, and only hashes travel.
        """
        stored = self.references.join(self.bodies.select("digest", digest().alias("now")), "digest").select("response_id", "now")
        log = self.covered(responses).select("response_id", digest().alias("was")).distinct()
        return log.join(stored, "response_id", "left").where(~F.col("was").eqNullSafe(F.col("now"))).select("response_id")
