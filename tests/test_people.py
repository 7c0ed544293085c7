"""The table of people against plain Python.  All credits are made up for the test."""

from __future__ import annotations

import json

from reelgraph.operators.people import build_people, credit_entries


def test_people(spark):
    def entry(pid, name, job=None):
        return {"id": pid, "name": name} | ({"job": job} if job else {})

    credits = [
        (1, [entry(7, "Ann Lee"), entry(7, "Ann Lee"), entry(8, "Ann Lee")], [entry(7, "A. Lee", "Director"), entry(9, "Bo", "Editor")]),
        (2, [entry(7, "A. Lee"), entry(None, "Nobody")], "not a list"),
        (3, "[{'id': 8, 'name': 'Zed'}]", [entry(8, None, "director"), entry(10, None, "Director")]),
        (4, "", []), (5, [entry(7, "Gone")], []),
    ]
    text = lambda entries: entries if isinstance(entries, str) else json.dumps(entries)
    raw = spark.createDataFrame([(m, text(a), text(b)) for m, a, b in credits], "movie_id long, cast string, crew string")
    catalog = spark.createDataFrame([(1, 1990, 8.0), (2, None, 5.0), (3, 2001, 6.0), (4, 1950, 1.0)], "movie_id long, year int, vote_average double")
    found = {r.person_id: tuple(r)[1:] for r in build_people(credit_entries(catalog, raw), catalog).collect()}
    assert found == {
        # "A. Lee" and "Ann Lee" occur twice each: the first in code-point order counts.
        7: ("A. Lee", 2, 2, 1, 1990, 1990, 6.5),
        8: ("Ann Lee", 2, 2, 0, 1990, 2001, 7.0),
        9: ("Bo", 1, 0, 0, 1990, 1990, 8.0),
        10: (None, 1, 0, 1, 2001, 2001, 6.0),
    }
