"""People and their careers from the nested credits, told apart by person id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.json import is_array_text


def _people(text: Column, columns: str) -> Column:
    """The entries of a credits list; anything but an array gives none."""
    return F.when(is_array_text(text), F.from_json(text, f"array<struct<id:bigint,name:string{columns}>>"))


def credit_entries(catalog: DataFrame, credits: DataFrame) -> DataFrame:
    """(person_id, name, movie_id, acted, directed): one row per cast or crew entry of a
    catalog movie.  Entries without an integer id are left out."""
    cast = F.transform(_people(F.col("cast"), ""), lambda p: F.struct(
        p["id"].alias("person_id"), p["name"].alias("name"), F.lit(True).alias("acted"), F.lit(False).alias("directed")))
    crew = F.transform(_people(F.col("crew"), ",job:string"), lambda p: F.struct(
        p["id"].alias("person_id"), p["name"].alias("name"), F.lit(False).alias("acted"),
        F.coalesce(p["job"] == "Director", F.lit(False)).alias("directed")))
    lists = credits.join(catalog.select("movie_id"), "movie_id", "left_semi")
    # Either list may be unreadable; the other still counts.
    both = F.flatten(F.filter(F.array(cast, crew), lambda entries: entries.isNotNull()))
    return lists.select("movie_id", F.inline(both)).where("person_id is not null")


def build_people(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per person.  The name is the most frequent one, ties by code points; every
    movie counts once, however often it credits the person."""
    named = entries.where("name is not null").groupBy("person_id", "name").agg(F.count("*").alias("n")).groupBy(
        "person_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("name"))
    films = entries.groupBy("person_id", "movie_id").agg(F.max("acted").alias("acted"), F.max("directed").alias("directed"))
    careers = films.join(catalog.select("movie_id", "year", "vote_average"), "movie_id").groupBy("person_id").agg(
        F.count("*").alias("n_movies"), F.count_if("acted").alias("n_acted"), F.count_if("directed").alias("n_directed"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.avg("vote_average").alias("avg_rating"))
    return careers.join(named, "person_id", "left").select(
        "person_id", "name", "n_movies", "n_acted", "n_directed", "first_year", "last_year", "avg_rating")
