"""CSV exports read back exactly, quoted JSON and newlines included."""

from __future__ import annotations

import os
from datetime import datetime

from reelgraph.operators.catalog import clean_catalog
from reelgraph.sources.tables import read_catalog_csv, read_ratings_csv, read_table
from reelgraph.sources.user_files import rating_entries


def test_catalog_csv_round_trip(spark, sf001, scratch):
    movies = read_table(spark, sf001, "movies")
    credits = read_table(spark, sf001, "credits")
    out = os.path.join(scratch, "csv-export")
    opts = {
        "header": "true", "escape": '"', "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }
    movies.coalesce(1).write.mode("overwrite").options(**opts).csv(f"{out}/movies")
    credits.coalesce(1).write.mode("overwrite").options(**opts).csv(f"{out}/credits")
    m2, c2 = read_catalog_csv(spark, f"{out}/movies", f"{out}/credits")
    assert sorted(map(tuple, m2.collect())) == sorted(map(tuple, movies.collect()))
    assert sorted(map(tuple, c2.collect())) == sorted(map(tuple, credits.collect()))


def test_ratings_csv(spark, scratch):
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w") as f:
        f.write("userId,movieId,rating\n1,10,4.5\n1,11,\n2,10,3\n")
    rows = [tuple(r) for r in read_ratings_csv(spark, path).collect()]
    assert rows == [(1, 10, 4.5), (1, 11, None), (2, 10, 3.0)]


def test_csv_columns_are_found_by_name(spark, scratch):
    path = os.path.join(scratch, "shuffled.csv")
    with open(path, "w") as f:
        f.write("rating,note,movieId,userId\n4.5,x,10,1\nbad,y,11,2\n")
    rows = [tuple(r) for r in read_ratings_csv(spark, path).collect()]
    assert rows == [(1, 10, 4.5), (2, 11, None)]


def test_a_repeated_key_counts_with_its_last_value(spark):
    rows = [("feedback/ann_ratings.json", '{"Up": 2, "Heat": 4, "Up": 5}', datetime(2026, 1, 1))]
    files = spark.createDataFrame(rows, "path string, body string, modified timestamp")
    found = {r.title: r.rating for r in rating_entries(files).collect()}
    assert found == {"Up": 5.0, "Heat": 4.0}


def test_whole_credits_stay_below_the_join(spark, sf001):
    catalog = clean_catalog(read_table(spark, sf001, "movies"), read_table(spark, sf001, "credits"))
    above = catalog._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]
    assert "director#" in above and "crew#" not in above and "cast#" not in above
