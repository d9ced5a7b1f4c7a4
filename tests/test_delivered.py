"""Delivered CSV files: encodings, over-long and short lines, line breaks inside fields."""

from __future__ import annotations

import os

import pytest

from orglink.plans import panel as P

# Invented lines; the last one of each file is short, the one before has an empty field too many.
FILES = {
    2013: ("utf-8", "NPI, org_nm,zip\n1,Clínica Łódź,02139\n2,\"A, \"\"B\"\"\nC\",\n3,too long,1,\n4,short\n"),
    2014: ("iso-8859-1", "NPI,Facility Name, org_nm,zip\n5,ignored,Año,NA\n6,x,, 1 \n7,a,b,c,\n8\n"),
}


def test_files_are_read_by_header(spark, scratch):
    for year, (encoding, text) in FILES.items():
        with open(os.path.join(scratch, f"directory_{year}.csv"), "wb") as out:
            out.write(text.encode(encoding))
    with pytest.warns(RuntimeWarning, match="2015"):
        rows = P.panel_of_files(spark, scratch, [2013, 2014, 2015]).select("year", "npi", "org_name", "zip").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (2013, "1", "Clínica Łódź", "02139"), (2013, "2", 'A, "B"\nC', None), (2013, "4", "short", None),
        (2014, "5", "Año", None), (2014, "6", None, " 1 "), (2014, "8", None, None),
    ]
