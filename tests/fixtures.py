"""Small hand-made inputs. All rows are invented for the tests."""

import datetime as dt

from regscope.sources.schemas import API_REQUESTS, API_RESPONSES, INPUT_EVENTS, REGISTRY_RECORDS

from .conftest import at_ms

# Registry rows: a re-delivered copy, NULL and '' values, case, ё against е,
# '_' and '%' inside values, a NULL date and a year (2022) without records.
RECORDS = [
    (1, "100-01", "Манометр", "МП-100", "М1", 2020),
    (1, "100-01", "Манометр", "МП-100", "М1", 2020),
    (2, "100-01", "Манометр", "МП-100", "М1", 2020),
    (3, "100-01", "Манометр", "МП-100", "М2", 2021),
    (4, "100-02", "манометр цифровой", "МП-200", None, 2021),
    (5, "200-01", "Термометр", "ТЛ_4", "", 2021),
    (6, "200-01", "Термометр", "ТЛ-4", "50%", 2023),
    (7, "300-01", "Счётчик воды", "СВ-15", "М1", 2023),
    (8, "300-02", "Счетчик воды", "СВ-15", "М1", None),
    (9, None, None, None, None, 2020),
]


def records_df(spark):
    rows = [(rid, a, b, c, d, "s", dt.date(y, 6, 1) if y else None,
             dt.datetime(2024, 1, 1) + dt.timedelta(days=rid)) for rid, a, b, c, d, y in RECORDS]
    return spark.createDataFrame(rows, REGISTRY_RECORDS)


# (client, seq, ms after 2024-01-01, field, value)
EDITS = [
    (1, 1, 0, "mit_title", "м"), (1, 2, 200, "mit_title", "ма"), (1, 3, 500, "mit_title", "ман"),
    (2, 4, 0, "mit_title", "тер"), (2, 5, 300, "mit_number", "200"),
    (3, 6, 0, "mit_title", "с"), (3, 7, 100, "mit_title", ""),
    (4, 8, 0, "mit_title", "a"), (4, 9, 600, "mit_title", "ab"),
    (5, 10, 0, "mit_title", "a"), (5, 11, 601, "mit_title", "ab"),
    (6, 12, 0, "mit_title", " "),
]

# (seq, fire_ts in ms) expected at a 600 ms gap
FIRED = {(3, 1100), (5, 900), (9, 1200), (10, 600), (11, 1201), (12, 600)}


def edits_df(spark, rows=EDITS, delay_ms=50):
    return spark.createDataFrame(
        [(seq, c, seq, at_ms(ms), at_ms(ms + delay_ms), f, v) for c, seq, ms, f, v in rows], INPUT_EVENTS)


def requests_df(spark, rows):
    """rows: (request_id, client_id, ms, endpoint, body)."""
    return spark.createDataFrame([(r, c, at_ms(ms), e, b) for r, c, ms, e, b in rows], API_REQUESTS)


def responses_df(spark, rows):
    """rows: (request_id, ms, status, body)."""
    return spark.createDataFrame([(r, at_ms(ms), s, b) for r, ms, s, b in rows], API_RESPONSES)
