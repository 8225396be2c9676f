"""Group WARC records into one nested row per capture.

Records from the same fetch reference each other through ``WARC-Concurrent-To``. The direction of
these references varies by crawler, and the records may be in different archives, so they are
joined on record ids and never matched by order or URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    md5,
    pmod,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)

from cartlens.llm.joins import skew_safe_join
from cartlens.sources.workspace import materialize

_RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Group records by ``capture_id`` into ``response``, ``requests``, ``metadata`` and ``others``.

    ``response`` is a response, revisit or resource record; the other three are arrays sorted by
    record id. Each record is a struct of all input columns, so drop the payload first if it is not
    needed. Only ``record_id``, ``type`` and ``concurrent_to`` are required.

    A record is assigned to a response that it references or is referenced by. Failing that, it
    inherits the response of a record linked to it in either direction. Ties go to the smallest
    response id. An unmatched record becomes its own capture with a null response. Records are
    deduplicated by id, or by content hash if the id is null. A capture with more than
    ``records_per_row`` records is split across rows numbered by ``part``, with the response in
    part 0. Empty input returns an empty DataFrame.
    """
    record_key = coalesce("record_id", md5(to_json(struct("*"))))
    records = materialize(
        records.select(
            record_key.alias("id"), "type", "concurrent_to", struct("*").alias("record")
        ),
        "warc-records",
    )
    capture_ids = materialize(_resolve_capture_ids(records), "capture-members")
    num_parts = ceil(count("*") / records_per_row).alias("parts")
    oversized_captures = (
        capture_ids.groupBy("capture_id").agg(num_parts).filter("parts > 1")
    )
    members = (
        records.select("id", "type", "record")
        .dropDuplicates(["id"])
        .join(
            skew_safe_join(capture_ids, oversized_captures, ["capture_id"]),
            "id",
            "left",
        )
        .withColumn("capture_id", coalesce("capture_id", "id"))
        .withColumn("part", coalesce(pmod(xxhash64("id"), "parts"), lit(0)))
    )
    sorted_members = array_sort(
        collect_list(struct("id", "type", "record")),
        lambda a, b: when(a["id"] < b["id"], -1).otherwise(
            (a["id"] > b["id"]).cast("int")
        ),
    )

    def filter_by_type(*types: str, include: bool = True) -> Column:
        filtered = F.filter(
            "members", lambda m: m["type"].isin(*types).eqNullSafe(True) == include
        )
        return filtered["record"]

    return (
        members.groupBy("capture_id", "part")
        .agg(sorted_members.alias("members"))
        .select(
            "capture_id",
            "part",
            get(filter_by_type(*_RESPONSE_TYPES), 0).alias("response"),
            filter_by_type("request").alias("requests"),
            filter_by_type("metadata").alias("metadata"),
            filter_by_type(
                "request", "metadata", *_RESPONSE_TYPES, include=False
            ).alias("others"),
        )
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture a revisit refers to.

    The column is null for non-revisits and when the original capture is not in the input.
    """
    captures = materialize(captures.drop("original"), "captures")
    keyed_captures = captures.withColumn("_referred", col("response.refers_to"))
    originals = captures.filter("response IS NOT NULL").select(
        col("capture_id").alias("_referred"),
        struct("response", "metadata").alias("original"),
    )
    referenced_ids = (
        keyed_captures.select("_referred").filter("_referred IS NOT NULL").distinct()
    )
    originals = skew_safe_join(originals, referenced_ids, ["_referred"], "left_semi")
    return skew_safe_join(keyed_captures, originals, ["_referred"]).drop("_referred")


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map the ``id`` of each record within two hops of a response to its ``capture_id``.

    Links are deduplicated first, and the right side of every join has one row per key, so Spark
    can split the skewed partitions caused by a heavily referenced record.
    """
    is_response = col("type").isin(*_RESPONSE_TYPES)
    response_ids = records.filter(is_response).select("id").distinct()
    references = records.select("id", explode("concurrent_to").alias("other"))
    links = references.select(
        stack(lit(2), "id", "other", "other", "id").alias("id", "other")
    )
    links = links.distinct().join(response_ids, "id", "left_anti")

    direct = links.join(response_ids.toDF("other"), "other", "left_semi")
    direct = direct.groupBy("id").agg(F.min("other").alias("capture_id"))
    unresolved = links.join(direct, "id", "left_anti")
    indirect = unresolved.join(direct.toDF("other", "capture_id"), "other")
    return direct.unionByName(
        indirect.groupBy("id").agg(F.min("capture_id").alias("capture_id"))
    )
