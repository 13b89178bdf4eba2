"""Mail files of a weekly run: every message of the outbox with its HTML body and its detail export attached.

The exports are read as files and joined with their messages, so attachments
are the exported bytes. Executors put the messages together and write one file for each.
"""

from __future__ import annotations

import csv
import datetime as dt
import email
import hashlib
import io
from collections.abc import Iterator
from email import encoders, policy
from email.header import Header, decode_header, make_header
from email.mime.base import MIMEBase
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText
from email.utils import format_datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarline.config import ReportConfig, to_date
from radarline.functions.text import header_value, recipient_header
from radarline.plans.reports import export_folders, report_run
from radarline.session import job_root
from radarline.sources import sinks

MAIL_FORMAT = policy.compat32.clone(linesep="\r\n")
READ_BACK = "arquivo string, from_header string, to_header string, subject string, attachment_name string, n_detail_rows long"


def _header(value: str) -> Header:
    """Plain where that is possible; other texts, and those that look encoded, are encoded."""
    plain = value.isascii() and value.isprintable() and "=?" not in value
    return Header(value, "us-ascii" if plain else "utf-8")


def mail_text(as_of: dt.date, name: str, sender: str, to: str, subject: str, body: str, attachment_name: str, content: bytes) -> str:
    """A complete mail file. Equal messages give equal files."""
    mark = hashlib.sha256("\0".join((as_of.isoformat(), name, subject, body)).encode("utf-8", "replace")).hexdigest()[:32]
    message = MIMEMultipart("mixed", boundary=f"=_{mark}")
    headers = {"From": sender, "To": to, "Subject": subject, "Date": format_datetime(dt.datetime.combine(as_of, dt.time())), "Message-ID": f"<{mark}@radarline>"}
    for key, value in headers.items():
        if value:
            message[key] = _header(value)
    message.attach(MIMEText(body, "html", "utf-8"))
    attached = MIMEBase("text", "csv", charset="utf-8")
    attached.set_payload(content)
    encoders.encode_base64(attached)
    attached.add_header("Content-Disposition", "attachment", filename=attachment_name if attachment_name.isascii() else ("utf-8", "", attachment_name))
    message.attach(attached)
    return message.as_bytes(policy=MAIL_FORMAT).decode("ascii").removesuffix("\r\n")


def read_mail(name: str, content: bytes) -> tuple[str, str, str, str, str | None, int]:
    """Name, decoded headers, attachment name and number of the attachment's data rows."""
    message = email.message_from_bytes(content)
    decoded = lambda key: str(make_header(decode_header("".join((message[key] or "").splitlines()))))
    attached = next(part for part in message.walk() if part.get_content_disposition() == "attachment")
    table = io.StringIO(attached.get_payload(decode=True).decode("utf-8"), newline="")
    rows = sum(1 for _ in csv.reader(table, escapechar="\\", doublequote=False))
    return name, decoded("From"), decoded("To"), decoded("Subject"), attached.get_filename(), rows - 1


def mail_file_name(attachment: Column) -> Column:
    """Attachment names are unique within a run, and so are the mail files named after them."""
    return F.concat(F.regexp_replace(attachment, "[.]csv$", ""), F.lit(".eml"))


def _file_name() -> Column:
    return F.element_at(F.split("path", "/"), -1)


def write_mail_files(outbox: DataFrame, exports: DataFrame, folder: str) -> None:
    """Replace ``folder`` with one mail file for each row of ``outbox``; ``exports`` has the columns of Spark's ``binaryFile`` source."""
    attached = exports.select(_file_name().alias("attachment_name"), "content")
    rows = outbox.select("as_of", mail_file_name(F.col("attachment_name")).alias("arquivo"), header_value("sender").alias("sender"),
                         header_value(recipient_header("recipients")).alias("to"), header_value("subject").alias("subject"), "body_html", "attachment_name")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if row[-1] is None:
                    raise ValueError(f"the detail export {row[-2]} is missing")
                yield pd.DataFrame({"value": [mail_text(*row)], "arquivo": [row[1]]})

    mails = rows.join(attached, "attachment_name", "left").select(*rows.columns, "content").repartition("arquivo").mapInPandas(build, "value string, arquivo string")
    mails.write.mode("overwrite").option("partitionOverwriteMode", "static").option("lineSep", "\r\n").partitionBy("arquivo").text(folder)
    sinks.name_files_by_partition(outbox.sparkSession, folder, "arquivo")


def read_mail_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per mail file of ``folder``, decoded."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([read_mail(n, c) for n, c in zip(batch["arquivo"], batch["content"])], columns=[c.split()[0] for c in READ_BACK.split(", ")])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.eml").load(folder)
    return files.select(_file_name().alias("arquivo"), "content").mapInPandas(parse, READ_BACK)


# ---------------------------------------------------------------- job entry points

def weekly_mail_files_job(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, output_dir: str | None = None,
                          cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Write every message of a weekly run as a mail file that a mail server can send; returns what the files say."""
    day = to_date(as_of)
    root = output_dir.rstrip("/") if output_dir else job_root(spark, "weekly-mail-files", tables_dir)
    outbox = report_run(spark, tables_dir, day, cfg, root)
    exports = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(export_folders(root, day))
    folder = f"{root}/mail/as_of={day.isoformat()}"
    write_mail_files(outbox, exports, folder)
    messages = outbox.select("as_of", "scope", "obra", mail_file_name(F.col("attachment_name")).alias("arquivo"))
    return messages.join(read_mail_files(spark, folder), "arquivo").select(
        "as_of", "scope", "obra", "arquivo", "from_header", "to_header", "subject", "attachment_name", "n_detail_rows")
