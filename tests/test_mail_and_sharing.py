"""Mail files, the supplement of late violations, and exports without people's names."""

from __future__ import annotations

import datetime as dt
import email
import glob
import os

import pytest
from comparison import assert_same

from radarline.functions.text import header_value, recipient_header
from radarline.plans import late, mail
from radarline.plans import reference_sql as R

AS_OF = "2024-01-29"


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir", "edge_dir"])
def test_late_violations(spark, request, tables, out_dir):
    folder = request.getfixturevalue(tables)
    for day in (AS_OF, "2024-02-26"):
        rows = late.late_violation_supplement_job(spark, folder, day, out_dir)
        assert_same(rows, folder, R.fill(R.LATE_VIOLATION_SUPPLEMENT, as_of=day))
        (path,) = glob.glob(f"{out_dir}/as_of={day}/*.csv")
        with open(path, encoding="utf-8") as f:
            assert f.readline().startswith("nm_colaborador,cd_placa,")
        times = [r["dh_excesso_velocidade"] for r in rows.collect()]
        assert times == sorted(times, reverse=True)


def test_mail_files(spark, sf_dir, out_dir):
    """Files say what the outbox says, carry the exports byte for byte, and a rerun replaces those of its date only."""
    other = os.path.join(out_dir, "mail", "as_of=2024-01-22")
    os.makedirs(other)
    open(os.path.join(other, "kept.eml"), "w").close()
    for _ in range(2):
        assert_same(mail.weekly_mail_files_job(spark, sf_dir, AS_OF, out_dir), sf_dir, R.fill(R.WEEKLY_MAIL_FILES, as_of=AS_OF))
    files = glob.glob(f"{out_dir}/mail/as_of={AS_OF}/*.eml")
    exports = {os.path.basename(p): open(p, "rb").read() for p in glob.glob(f"{out_dir}/exports/**/*.csv", recursive=True)}
    sent = {}
    for path in files:
        with open(path, "rb") as f:
            message = email.message_from_binary_file(f)
        for part in message.walk():
            if part.get_filename():
                sent[part.get_filename()] = part.get_payload(decode=True)
    assert sent == exports and len(files) == len(exports) and os.listdir(other) == ["kept.eml"]


@pytest.mark.parametrize("subject", ["plain", "Relatório  de  Obras " * 12, "=?utf-8?q?no?=", "a, b; c " * 60 + "end", ""])
def test_mail_headers_read_back(subject):
    """Made-up message texts."""
    text = mail.mail_text(dt.date(2024, 1, 29), "m.eml", "a@example.com", "b@example.com, c@example.com", subject.strip(), "<p>é</p>", "d.csv", b'x,y\n"1\n2",3\n')
    assert mail.read_mail("m.eml", text.encode()) == ("m.eml", "a@example.com", "b@example.com, c@example.com", subject.strip(), "d.csv", 1)
    assert max(map(len, text.splitlines())) <= 998


def test_header_columns(spark):
    """A made-up site name that tries to add a header."""
    row = spark.createDataFrame([(["a@example.com", "b@example.com"], " Site\r\nBcc: x@example.com\n")], "r array<string>, s string")
    assert tuple(row.select(recipient_header("r"), header_value("s")).first()) == ("a@example.com, b@example.com", "Site Bcc: x@example.com")
