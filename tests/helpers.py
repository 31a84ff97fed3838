"""Small helpers shared by the tests: building raw rows and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from deedflow.schemas import BRONZE_SCHEMA, SOURCE_COLUMNS

LOADED = dt.datetime(2024, 1, 1)


def raw_rows(spark, rows: list[dict]):
    """A raw table from partial rows; unspecified source fields are NULL."""
    data = [tuple([r.get(c) for c in SOURCE_COLUMNS] + [LOADED, r.get("source_file", "f.csv")]) for r in rows]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, "%.6g" % x if isinstance(x, float) else str(x)) for x in row)


def same_bag(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> list[tuple]:
    """Rows that differ between two bags (floats compared with a relative tolerance)."""
    a = sorted((tuple(norm(x) for x in r) for r in left), key=_sort_key)
    b = sorted((tuple(norm(x) for x in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = []
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if abs(u - v) > rel * max(1.0, abs(v)):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
    return bad


def lenient_records(text):
    """The declared lenient dialect, tokenized by hand: quotes, doubled quotes, line breaks in
    quotes, ASCII white space around unquoted fields and outside quotes dropped.  A line with
    nothing but white space is not a record; a quoted empty field is."""
    records, fields, i, n = [], [], 0, len(text)
    quoted_in_record = False
    while i < n:
        while i < n and text[i] in " \t":
            i += 1
        if i < n and text[i] == '"':
            quoted_in_record = True
            i += 1
            buf = []
            while i < n:
                if text[i] == '"' and i + 1 < n and text[i + 1] == '"':
                    buf.append('"')
                    i += 2
                elif text[i] == '"':
                    i += 1
                    break
                else:
                    buf.append(text[i])
                    i += 1
            value = "".join(buf).replace("\r\n", "\n")
            while i < n and text[i] in " \t":
                i += 1
        else:
            start = i
            while i < n and text[i] not in ",\r\n":
                i += 1
            value = text[start:i].strip(" \t")
        fields.append(value)
        if i < n and text[i] == ",":
            i += 1
            continue
        if i < n and text[i] == "\r":
            i += 1
        if i < n and text[i] == "\n":
            i += 1
        if fields != [""] or quoted_in_record:
            records.append(fields)
        fields, quoted_in_record = [], False
    return records
