import datetime as dt
import os

from deedflow.schemas import SOURCE_HEADERS
from deedflow.sources.landing_audit import landing_audit

HEADER = ",".join(SOURCE_HEADERS)


def test_faults_of_small_files(spark):
    bodies = {
        "whole": f"﻿{HEADER}\r\n{',' * 13}\r\n\r\n\"a\r\n\"\"b\",{',' * 12}\r\n1,2\r\n{',' * 14}\r\n",
        "other": 'OPM Remarks,Town,Town,"Serial\nNumber",Serial Number\n1,2,3,4,5\n',
        "header": HEADER, "again": HEADER, "empty": "",
    }
    rows = [(name, dt.datetime(2024, 1, 9 - i), body) for i, (name, body) in enumerate(bodies.items())]
    found = {r.file_name: tuple(r)[1:] for r in landing_audit(spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")).collect()}
    assert found == {
        "whole": (4, 1, 1, [], 0, None),
        "other": (1, 0, 0, [h for h in SOURCE_HEADERS if h not in ("Town", "Serial Number")], 3, None),
        "header": (0, 0, 0, [], 0, "again"),
        "again": (0, 0, 0, [], 0, None),
        "empty": (0, 0, 0, SOURCE_HEADERS, 0, None),
    }
