"""Small hand-built input tables covering the report's boundary cases.

All rows are made up for the tests. The report date is 2024-01-29, so the
window is 2024-01-22 to 2024-01-28 inclusive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from radarline.schemas import CATEGORY_HISTORY, DRIVER_SESSIONS, SITE_CONTACTS, SPEED_EVENTS

AS_OF = dt.date(2024, 1, 29)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def hms(seconds: int | None) -> str | None:
    if seconds is None:
        return None
    return f"{seconds // 3600:02d}:{seconds % 3600 // 60:02d}:{seconds % 60:02d}"


# (id, name, plate, site, time, duration s, speed, category)
EVENTS = [
    (1, "Ana", "P9", "A", "2024-01-22 00:00:00", 30, 88.0, "CAMINHAO"),
    (2, "Ana", "P9", "A", "2024-01-21 23:59:59", 60, 100.0, "CAMINHAO"),
    (3, "Ana", "P9", "A", "2024-01-28 23:59:59", 60, 100.0, "CAMINHAO"),
    (4, "Ana", "P9", "A", "2024-01-29 00:00:00", 60, 100.0, "CAMINHAO"),
    (5, "Ana", "P9", "A", "2024-01-24 12:00:00", 29, 100.0, "CAMINHAO"),
    (6, "Ana", "P9", "A", "2024-01-24 12:00:00", None, 100.0, "CAMINHAO"),
    (7, "Ana", "P9", "A", "2024-01-24 12:00:00", 60, 87.9, "CAMINHAO"),
    (8, "Ana", "P9", "A", "2024-01-24 12:00:00", 60, 120.0, "VEICULO LEVE"),
    (9, "Ana", "P9", "A", "2024-01-24 12:00:00", 60, 121.0, "veiculo leve"),
    (10, "Ana", "P9", "A", "2024-01-24 12:00:00", 60, 121.0, "PICKUP MEDIA 4X4"),
    (11, "Ana", "P9", "A", "2024-01-24 12:00:00", 60, 100.0, "PICKUP MÉDIA"),
    (12, "Ana", "P9", "A", "2024-01-24 12:00:00", 60, 150.0, "MOTO"),
    (13, "Ana", "P9", "A", "2024-01-24 12:00:00", 60, 150.0, None),
    (14, None, "P1", "A", "2024-01-23 08:00:00", 60, 100.0, "CAMINHAO"),
    (15, "", "P1", "A", "2024-01-23 10:00:00", 60, 100.0, "CAMINHAO"),
    (16, "Ana", "P1", "A", "2024-01-23 10:00:00", 60, 100.0, "CAMINHAO"),
    (17, "", "P2", "A", "2024-01-23 09:00:00", 60, 100.0, "CAMINHAO"),
    (18, "Ana", "P9", "B", "2024-01-24 12:00:00", 60, 100.0, "CAMINHAO"),
    (19, "Ana", "P9", None, "2024-01-24 12:00:00", 60, 100.0, "CAMINHAO"),
    (20, None, "P9", "D'OESTE", "2024-01-24 12:00:00", 60, 100.0, "CAMINHAO"),
]

SESSIONS = [
    ("P1", "Bia", "KB", "2024-01-23 08:00:00", "2024-01-23 10:00:00"),
    ("P1", "Caio", "KC", "2024-01-23 10:00:00", "2024-01-23 12:00:00"),
    ("P2", "Davi", "KD", "2024-01-23 08:00:00", None),
]

CATEGORIES = ["CAMINHAO", "CAMINHAO", "VEICULO LEVE", "PICKUP MÉDIA", None]

# Made-up addresses.
CONTACTS = [
    (1, "A", "b@example.com", "a@example.com", "b@example.com"),
    (2, "A", None, "c@example.com, a@example.com", ""),
    (3, "B", None, None, None),
    (4, "C", "d@example.com", None, None),
    (5, None, "e@example.com", None, None),
    (6, "D'OESTE", "f@example.com", None, None),
]


def event_rows() -> list[tuple]:
    out = []
    for i, name, plate, site, t, dur, speed, cat in EVENTS:
        when = ts(t)
        out.append((i, when.strftime("%Y%m"), None, name, plate, "T" + plate, None, when, hms(dur), 100.0, speed,
                    "RUA " + str(i), "CIDADE", "UF", cat, site, None, None, None, None, when))
    return out


def write_edge_tables(spark: SparkSession, folder: str) -> str:
    spark.createDataFrame(event_rows(), SPEED_EVENTS).write.mode("overwrite").parquet(f"{folder}/speed_events.parquet")
    sess = [(p, n, k, ts(a), ts(b) if b else None) for p, n, k, a, b in SESSIONS]
    spark.createDataFrame(sess, DRIVER_SESSIONS).write.mode("overwrite").parquet(f"{folder}/driver_sessions.parquet")
    hist = [("X" + str(i), c, "A", dt.date(2023, 1, 1), None) for i, c in enumerate(CATEGORIES)]
    spark.createDataFrame(hist, CATEGORY_HISTORY).write.mode("overwrite").parquet(f"{folder}/category_history.parquet")
    cont = [(i, s, "R", e1, "G", e2, "T", e3) for i, s, e1, e2, e3 in CONTACTS]
    spark.createDataFrame(cont, SITE_CONTACTS).write.mode("overwrite").parquet(f"{folder}/site_contacts.parquet")
    return folder
