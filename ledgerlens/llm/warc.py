"""Web pages to WARC archives and back, one nested row per capture.

Each capture is a transaction of three records: the request, the response (or a revisit that
points to an earlier capture of the same payload) and metadata. Request and metadata name the
response as WARC-Concurrent-To; reading joins them again over these identifiers.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.shared import kept, with_possible

END = "\r\n"
VERSION = "WARC/1.1"
# What each record begins with. Nothing else in an archive holds it: see _body() and write_archives().
BEGIN = VERSION + END
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest, from ten hex digits at a time."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(**fields: Column) -> Column:
    """Header lines; those with null values are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string"), F.lit(END)), F.lit(""))
                      for name, value in fields.items()], F.lit(END))


def _record(kind: Column, record_id: Column, content_type: Column, body: Column, **fields: Column) -> Column:
    return F.concat(F.lit(VERSION + END), _header(
        WARC_Type=kind, WARC_Record_ID=record_id, WARC_Date=F.lit("1970-01-01T00:00:00Z"), **fields,
        Content_Type=content_type, Content_Length=F.octet_length(body)), body)


def _body(html: Column) -> Column:
    """An HTTP response with the page as payload. A page that holds the text at which records begin is sent in
    chunks that break it, so that no record ever contains it."""
    broken = F.lit(VERSION[:3]), F.lit(VERSION[3:])
    pieces = F.split(html, r"WARC/1\.1")
    last = F.size(pieces) - 1
    framed = F.transform(pieces, lambda piece, i: F.concat(
        F.when(i > 0, broken[1]).otherwise(""), piece, F.when(i < last, broken[0]).otherwise("")))
    chunks = F.array_join(F.transform(framed, lambda c: F.concat(
        F.lower(F.hex(F.octet_length(c))), F.lit(END), c, F.lit(END))), "")
    plain = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"), html)
    chunked = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                             f"Transfer-Encoding: chunked{END}{END}"), chunks, F.lit("0" + END + END))
    return F.when(F.contains(html, F.lit(VERSION)), chunked).otherwise(plain)


def _urn(kind: str, name: Column) -> Column:
    return F.concat(F.lit(f"<urn:page:{kind}:"), name, F.lit(">"))


def _named(page: DataFrame) -> DataFrame:
    """Add `name`, which no two rows share: the page's id, after a digest and the copy's number where ids come again.

    Copies combine before they are shuffled, so an id of very many rows meets in no task.
    """
    again = kept(page.groupBy("page").agg(F.count("*").alias("n")).where("n > 1").select("page"), "repeated-ids")
    own = F.coalesce(F.col("page").cast("string"), F.lit(""))
    if again.isEmpty():
        return page.withColumn("name", own)
    page = with_possible(page, again, ["page"], "possible")
    copies = page.where("possible").groupBy("page", "url", "html").agg(F.count("*").alias("n"))
    copies = copies.select("page", "url", "html", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    digest = F.sha1(F.to_json(F.struct("url", "html")))
    return page.where("not possible").select("page", "url", "html", own.alias("name")).unionByName(
        copies.select("page", "url", "html", F.concat_ws(":", digest, "copy", own).alias("name")))


def write_archives(pages: DataFrame, path: str, *, min_payload_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write a transaction per row of pages to gzipped archives under path.

    Of pages with equal payloads of at least min_payload_bytes, the one with the largest id becomes the
    response and the others revisit it. A null html is an empty payload; a null url has no target URI; a null id
    is left out of the metadata and counts as the smallest. Repeated rows and ids are captures of their own.
    Equal payloads are found by digest. The pages themselves are only shuffled if very many share payloads or ids, and
    then the copies of one payload can be dealt to several tasks.
    """
    page = _named(pages.select(
        pages[id_col].alias("page"), F.regexp_replace(F.regexp_replace(pages[url_col], r"\s", "%20"), r"WARC/1\.1", "WARC%2F1.1").alias("url"),
        F.coalesce(pages[html_col], F.lit("")).alias("html")))
    page = page.withColumn("key", F.when(F.octet_length("html") >= min_payload_bytes, F.sha2("html", 256)))
    shared = page.where("key is not null").groupBy("key").agg(
        F.max(F.struct("page", "name"))["name"].alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    page = page.join(kept(shared, "shared-payloads"), "key", "left").withColumn("digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html"))))
    html, own, url = F.col("html"), _urn("response", F.col("name")), F.col("url")
    revisit = F.coalesce(F.col("name") != F.col("original"), F.lit(False))
    request = F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{END}{END}"))
    body = F.when(revisit, F.lit(f"HTTP/1.1 200 OK{END}{END}")).otherwise(_body(html))
    records = F.array(
        _record(F.lit("request"), _urn("request", F.col("name")), F.lit("application/http; msgtype=request"), request,
                WARC_Concurrent_To=own, WARC_Target_URI=url),
        _record(F.when(revisit, "revisit").otherwise("response"), own, F.lit("application/http; msgtype=response"), body,
                WARC_Target_URI=url, WARC_Payload_Digest=F.col("digest"),
                WARC_Refers_To=F.when(revisit, _urn("response", F.col("original"))),
                WARC_Profile=F.when(revisit, F.lit(SAME_PAYLOAD))),
        _record(F.lit("metadata"), _urn("metadata", F.col("name")), F.lit("application/warc-fields"),
                F.coalesce(F.concat(F.lit("page-id: "), F.col("page"), F.lit(END)), F.lit("")), WARC_Concurrent_To=own, WARC_Target_URI=url))
    (page.select(F.explode(records).alias("value"))
     .write.option("lineSep", END + END).option("compression", "gzip").text(path))


def _unchunked(body: bytes | None) -> bytes | None:
    if body is None:
        return None
    out, at = [], 0
    while at < len(body):
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            break
        out.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
    return b"".join(out)


@F.pandas_udf(T.BinaryType())
def _whole(bodies: pd.Series) -> pd.Series:
    return bodies.map(_unchunked, na_action="ignore")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record: its named fields and its block of Content-Length bytes."""
    value = spark.read.option("lineSep", BEGIN).text(path).where(F.octet_length("value") > 0)
    value = value.select("value", F.instr("value", END + END).alias("gap"))
    head = F.concat(F.col("value").substr(F.lit(1), F.col("gap") - 1), F.lit(END))

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))

    parts = value.select(head.alias("head"), F.col("value").substr(F.col("gap") + 4, F.length("value")).alias("rest"))
    length = field("Content-Length").cast("int")
    return parts.select(field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"),
                        field("WARC-Concurrent-To").alias("concurrent_to"), field("WARC-Refers-To").alias("refers_to"),
                        field("WARC-Target-URI").alias("url"), field("WARC-Payload-Digest").alias("digest"),
                        F.substring(F.col("rest").cast("binary"), F.lit(1), length).alias("block"))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture: record_id, type, url, refers_to and digest of its response or revisit record, its payload
    with payload_bytes and payload_digest, and the request and metadata records as structs (null where an archive
    has none).

    The payload is the HTTP body without transfer coding. A revisit has none of its own; see payload_facts().
    The archives are read once, into a table from which each kind of record takes only the columns it needs.
    """
    records = read_records(spark, path)
    gap = F.instr(F.col("block").cast("string"), END + END)
    http = F.col("block").cast("string").substr(F.lit(1), gap)
    body = F.substring("block", F.octet_length(http) + 4, F.octet_length("block"))
    response = F.col("type") == "response"
    chunked = response & http.rlike("(?i)transfer-encoding: *chunked")
    names = ["type", "record_id", "concurrent_to", "refers_to", "url", "digest"]
    parsed = records.select(*names, F.when(F.col("type").isin("request", "metadata"), F.col("block").cast("string")).alias("block"),
                            F.when(response, body).alias("body"), chunked.alias("chunked"))
    payload = F.when(F.col("chunked"), _whole(F.when(F.col("chunked"), F.col("body")))).otherwise(F.col("body"))
    parsed = parsed.select(*names, "block", payload.alias("payload"))
    parsed = kept(parsed.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                base32_sha1(F.col("payload")).alias("payload_digest")), "records")

    def beside(kind: str) -> DataFrame:
        return parsed.where(F.col("type") == kind).select(
            F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "block").alias(kind))

    captured = parsed.where(F.col("type").isin("response", "revisit")).drop("concurrent_to", "block")
    return captured.join(beside("request"), "record_id", "left").join(beside("metadata"), "record_id", "left")


def payload_facts(captures: DataFrame) -> DataFrame:
    """(record_id, page, type, refers_to, payload_bytes, payload_digest) per capture; for a revisit, those of the
    payload it refers to. page is the page-id of the metadata record, if it has one."""
    facts = kept(captures.select(
        "record_id", F.nullif(F.regexp_extract("metadata.block", r"page-id: *([^\r\n]+)", 1), F.lit("")).alias("page"), "type", "refers_to",
        "payload_bytes", "payload_digest"), "captures")
    own = facts.where("type = 'response'")
    original = own.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest")
    again = facts.where("type = 'revisit'").drop("payload_bytes", "payload_digest").join(original, "refers_to", "left")
    return own.unionByName(again)
