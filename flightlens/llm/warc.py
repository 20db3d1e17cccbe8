"""Web captures as WARC 1.1 archives: writing pages, reading records, assembling transactions.

A capture is three records: the response (or a revisit of an earlier equal
payload), the request and the metadata. The latter two name the first in
WARC-Concurrent-To, and reading joins them by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.sketch import key_sketch, split_by_sketch

VERSION_LINE = "WARC/1.1\r\n"
END = "\r\n\r\n"

#: Payloads from this size are stored once; smaller ones cost less than the reference to them.
REVISIT_FROM_BYTES = 100


def _record(kind: Column | str, record_id: Column, date: Column, block: Column, **fields: Column) -> Column:
    """A record without its closing blank lines; fields that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date}
    named |= {name.replace("_", "-"): value for name, value in fields.items()}
    named["Content-Length"] = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.lit(VERSION_LINE), F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_captures(pages: DataFrame, path: str, captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write one capture per row of ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives under ``path``.

    Of rows with equal payloads of 100 bytes or more, the one with the smallest
    ``page_id`` holds the payload and the others revisit it. Null html is an empty
    payload; a null url leaves the target out. Repeated rows are written as often
    as they occur. A payload that itself contains a record's first line is stored
    in segments cut inside that line, so that reading can split archives there.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    first = (
        rows.where(F.col("bytes") >= REVISIT_FROM_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Only payloads that may occur more than once are shuffled to find the first of them.
    repeated, single = split_by_sketch(rows, key_sketch(first, ["digest"]), ["digest"])
    rows = repeated.join(first, "digest", "left").unionByName(single, allowMissingColumns=True)
    rows = rows.withColumn("uuid", F.expr("uuid()"))
    revisit = F.col("page_id") != F.col("first_id")
    urn = lambda *part: F.concat(F.lit("<urn:uuid:"), F.col("uuid"), F.lit("#"), *part, F.lit(">"))
    main, date = urn(F.lit("capture")), F.lit(captured_at)
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit(END),
    )
    stored = F.when(F.coalesce(revisit, F.lit(False)), "").otherwise(F.col("payload"))
    # A block may end just before the line's end, which the blank lines after the record would complete.
    parts = F.split(F.concat(head, stored, F.lit("\r\n")), r"WARC/1\.1\r\n", -1)
    last = F.size(parts) - 1

    def segment(part: Column, i: Column) -> Column:
        block = F.concat(F.when(i > 0, "1.1\r\n").otherwise(""), part)
        return F.when(i < last, F.concat(block, F.lit("WARC/"))).otherwise(block.substr(F.lit(1), F.length(block) - 2))

    segments = F.transform(parts, segment)
    shared = {"WARC_Target_URI": F.col("url"), "WARC_Concurrent_To": main}
    refers_to = F.when(revisit, F.concat(F.lit("refers-to-page: "), F.col("first_id")))
    fields = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id")), refers_to)
    number = lambda i: F.when(last > 0, (i + 1).cast("string"))
    records = F.concat(
        F.transform(
            segments,
            lambda block, i: _record(
                F.when(i > 0, "continuation").when(revisit, "revisit").otherwise("response"),
                F.when(i > 0, urn(F.lit("segment-"), (i + 1).cast("string"))).otherwise(main),
                date,
                block,
                WARC_Target_URI=F.col("url"),
                WARC_Payload_Digest=F.when(i == 0, F.concat(F.lit("sha256:"), F.col("digest"))),
                WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                Content_Type=F.lit("application/http; msgtype=response"),
                WARC_Segment_Number=number(i),
                WARC_Segment_Origin_ID=F.when(i > 0, main),
            ),
        ),
        F.array(
            _record("request", urn(F.lit("request")), date, F.lit("GET / HTTP/1.1" + END),
                    Content_Type=F.lit("application/http; msgtype=request"), **shared),
            _record("metadata", urn(F.lit("metadata")), date, fields, Content_Type=F.lit("application/warc-fields"), **shared),
        ),
    )
    rows.select(F.explode(records)).write.option("lineSep", END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, with the usual fields and the block as bytes.

    Archives may be gzipped. A block that is shorter than its Content-Length says
    was cut off; ``complete`` is then false.
    """
    raw = spark.read.option("lineSep", VERSION_LINE).text(path).where(F.length("value") > 0)
    raw = raw.withColumn("head", F.substring_index("value", END, 1))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    length = field("Content-Length").cast("int")
    block = F.col("value").cast("binary").substr(F.octet_length("head") + 5, length)
    return raw.select(
        field("WARC-Type").alias("type"),
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Concurrent-To").alias("concurrent_to"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Date").alias("date"),
        field("WARC-Payload-Digest").alias("digest"),
        field("WARC-Segment-Number").cast("int").alias("segment"),
        field("WARC-Segment-Origin-ID").alias("origin_id"),
        block.alias("block"),
        F.coalesce(F.octet_length(block) == length, F.lit(False)).alias("complete"),
    )


def _joined_segments(records: DataFrame) -> DataFrame:
    """Responses and revisits, with the blocks of segmented ones put together again."""
    main = records.where(F.col("type").isin("response", "revisit"))
    rest = (
        records.where("type = 'continuation'")
        .groupBy(F.col("origin_id").alias("record_id"))
        .agg(F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("rest"))
    )
    # The zero-length start makes the fold's type binary.
    tail = F.aggregate("rest", F.lit(b""), lambda all_, part: F.concat(all_, part["block"]))
    return main.join(rest, "record_id", "left").withColumn(
        "block", F.when(F.col("rest").isNull(), F.col("block")).otherwise(F.concat("block", tail))
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its main record with payload, its request and its metadata.

    ``request`` or ``metadata`` is null where the archives have none. Of several
    records of one kind for a capture, the first by record id is taken.
    """
    def beside(kind: str) -> DataFrame:
        one = F.min(F.struct("record_id", "date", "block")).alias(kind)
        return records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id")).agg(one)

    main = _joined_segments(records)
    head = F.substring_index(F.col("block").cast("string"), END, 1)
    payload = F.col("block").substr(F.octet_length(head) + 5, F.octet_length("block"))
    return (
        main.join(beside("request"), "record_id", "left")
        .join(beside("metadata"), "record_id", "left")
        .select(
            "record_id",
            "type",
            "url",
            "date",
            F.regexp_replace("digest", "^sha256:", "").alias("digest"),
            head.alias("http_head"),
            payload.alias("payload"),
            "request",
            "metadata",
        )
    )


def capture_report(captures: DataFrame) -> DataFrame:
    """Per captured page: size and digest of its payload, and which page's response a revisit refers to."""
    note = F.col("metadata.block").cast("string")
    number = lambda name: F.nullif(F.regexp_extract(note, rf"(?m)^{name}: (-?\d+)", 1), F.lit("")).cast("long")
    size = F.regexp_extract("http_head", r"(?im)^Content-Length: *(\d+)", 1).cast("long")
    revisit = F.col("type") == "revisit"
    return captures.select(
        number("page-id").alias("page_id"),
        F.when(revisit, size).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        number("refers-to-page").alias("refers_to"),
    )
