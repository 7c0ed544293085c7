"""User state from the action log: watchlists, ratings and likes.

The app changed one JSON file per click.  Here a whole log of actions is
applied for all users in one batch.  The effect of an action depends on
the actions before it, so each (user, title) history is ordered by
``(ts, action_id)`` with stored lists placed first; the small state
machines are then expressed with window functions (``lag`` and running
maxima) partitioned by user and title, and with one per-user aggregate
for ``clear_history``.  No user's history is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.functions.keys import normalized_action, user_key

ACTION_KINDS = (
    "add_watchlist", "remove_watchlist", "mark_watched", "clear_history",
    "rate", "onboard_rate", "like", "dislike",
)


def known_actions(actions: DataFrame) -> DataFrame:
    """Actions of the known kinds, with ``user_key`` and a trimmed, lower-cased ``action``."""
    return actions.select(
        "action_id", "ts", user_key(F.col("user_name")).alias("user_key"),
        normalized_action(F.col("action")).alias("action"), "title", "rating", "review",
    ).where(F.col("action").isin(list(ACTION_KINDS)))


def normalize_actions(actions: DataFrame) -> DataFrame:
    """``known_actions``, one row per ``action_id``.

    Rows sharing an ``action_id`` are copies of one action, so removing
    repeated rows is removing repeated ids; ``distinct`` does it with a hash
    aggregate (keeping the first of each id would need a sort-based one)."""
    return known_actions(actions).distinct()


def _order(phase: Column, ts: Column, seq: Column) -> Column:
    return F.struct(phase.cast("int").alias("phase"), ts.alias("ts"), seq.cast("bigint").alias("seq"))


def watchlist_events(actions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Watchlist events ``(user_key, title, kind, o)`` in one table; ``o``
    orders them, stored list entries first (phase 0, in list order)."""
    acts = actions.where(
        F.col("action").isin("add_watchlist", "remove_watchlist", "mark_watched", "clear_history")
    ).select(
        "user_key", "title",
        F.when(F.col("action") == "add_watchlist", "add")
        .when(F.col("action") == "remove_watchlist", "remove")
        .when(F.col("action") == "mark_watched", "mark")
        .otherwise("clear").alias("kind"),
        _order(F.lit(1), F.col("ts"), F.col("action_id")).alias("o"),
        "rating", "review", "action_id", "ts",
    ).where((F.col("kind") == "clear") | F.col("title").isNotNull())
    if stored is None:
        return acts
    st = stored.where(F.col("title").isNotNull()).select(
        "user_key", "title",
        F.when(F.col("list") == "to_watch", "add").otherwise("stored_watched").alias("kind"),
        _order(F.lit(0), F.lit(None).cast("timestamp_ntz"), F.col("pos")).alias("o"),
        F.lit(None).cast("double").alias("rating"), F.lit(None).cast("string").alias("review"),
        F.lit(None).cast("bigint").alias("action_id"), F.lit(None).cast("timestamp_ntz").alias("ts"),
    )
    return acts.unionByName(st)


def mark_outcomes(events: DataFrame) -> DataFrame:
    """Each add / remove / mark event with ``prev_kind`` (the event before it
    for the same user and title) and whether a mark succeeded: a mark
    counts only when the title is in ``to_watch`` at that moment, which is
    exactly when the previous event of the title was an add."""
    w = Window.partitionBy("user_key", "title").orderBy("o")
    seq = events.where(F.col("kind").isin("add", "remove", "mark"))
    seq = seq.withColumn("prev_kind", F.lag("kind").over(w))
    return seq.withColumn(
        "entered", (F.col("kind") == "add") & (F.coalesce(F.col("prev_kind"), F.lit("")) != "add")
    ).withColumn("mark_ok", (F.col("kind") == "mark") & (F.col("prev_kind") == "add"))


def title_states(events: DataFrame) -> DataFrame:
    """What the watchlist events of each (user, title) come to: ``entered_at``, since when it
    is in ``to_watch`` (null: it isn't), and ``watched_at``, every time it entered ``watched``."""
    # Titles of the stored ``watched`` list are no moves, so the event before one is looked up
    # without them.  Window and groups have the same key, so the events are shuffled once.
    before = Window.partitionBy("user_key", "title").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    move = F.when(F.col("kind") != "stored_watched", F.col("kind"))
    seq = events.where(F.col("kind") != "clear").select(
        "user_key", "title", "kind", "o", F.coalesce(F.last(move, ignorenulls=True).over(before), F.lit("")).alias("prev_kind"))
    entered = (F.col("kind") == "add") & (F.col("prev_kind") != "add")
    entered_watched = (F.col("kind") == "stored_watched") | ((F.col("kind") == "mark") & (F.col("prev_kind") == "add"))
    history = seq.groupBy("user_key", "title").agg(
        F.max_by("kind", F.when(F.col("kind") != "stored_watched", F.col("o"))).alias("last_kind"),
        F.max(F.when(entered, F.col("o"))).alias("entered_at"),
        F.collect_list(F.when(entered_watched, F.col("o"))).alias("watched_at"),
    )
    return history.select(
        "user_key", "title", F.when(F.col("last_kind") == "add", F.col("entered_at")).alias("entered_at"), "watched_at")


def clear_times(events: DataFrame) -> DataFrame:
    """``(user_key, cleared_at)``: each user's last clearing of ``watched``."""
    return events.where(F.col("kind") == "clear").groupBy("user_key").agg(F.max("o").alias("cleared_at"))


def final_watchlists(titles: DataFrame, clears: DataFrame) -> DataFrame:
    """Watchlists ``(user_key, list, title, pos)`` from ``title_states`` and ``clear_times``.
    Only entries into ``watched`` after the user's last clearing count."""
    since = titles.join(clears, "user_key", "left").select(
        "user_key", "title", "entered_at",
        F.array_min(
            F.filter("watched_at", lambda o: F.col("cleared_at").isNull() | (o > F.col("cleared_at")))
        ).alias("watched_since"),
    )
    state = since.select(
        "user_key", "title",
        F.explode(
            F.array(
                F.struct(F.lit("to_watch").alias("list"), F.col("entered_at").alias("at")),
                F.struct(F.lit("watched").alias("list"), F.col("watched_since").alias("at")),
            )
        ).alias("e"),
    ).select("user_key", "title", "e.list", "e.at").where(F.col("at").isNotNull())
    w = Window.partitionBy("user_key", "list").orderBy("at", "title")
    return state.select("user_key", "list", "title", F.row_number().over(w).cast("int").alias("pos"))


def apply_user_actions(actions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Final watchlists ``(user_key, list, title, pos)`` after the log.

    * add puts a title in ``to_watch`` unless it is there; remove takes it out;
    * mark moves it from ``to_watch`` to ``watched`` only when it is in ``to_watch``;
    * clear empties ``watched``.

    ``pos`` is the order of entry into the list (the last time the title
    entered it).  ``actions`` are ``known_actions``; copies of an action may be
    among them, as a second one right after the first changes nothing.
    ``stored`` is the table of stored lists (user_key, list, pos, title).
    """
    events = watchlist_events(actions, stored)
    return final_watchlists(title_states(events), clear_times(events))


def watched_ratings(actions: DataFrame, stored: DataFrame | None = None, default_rating: float = 3.0) -> DataFrame:
    """Ratings and reviews carried by successful marks: (user_key, title, rating, review, ts, action_id)."""
    seq = mark_outcomes(watchlist_events(actions, stored)).where(F.col("mark_ok"))
    return seq.select(
        "user_key", "title",
        F.coalesce(F.col("rating"), F.lit(default_rating)).alias("rating"),
        F.when(F.trim(F.coalesce("review", F.lit(""))) != "", F.col("review")).alias("review"),
        "ts", "action_id",
    )


def rating_saves(actions: DataFrame, stored: DataFrame | None = None, default_rating: float = 3.0) -> DataFrame:
    """Every action that saves a rating: rates with a rating and successful marks, where a
    missing one counts as ``default_rating``.  Returns (user_key, title, action, rating, ts,
    action_id)."""
    columns = ("user_key", "title", "action", "rating", "ts", "action_id")
    rates = actions.where(
        F.col("action").isin("rate", "onboard_rate") & F.col("rating").isNotNull() & F.col("title").isNotNull())
    marks = watched_ratings(actions, stored, default_rating).withColumn("action", F.lit("mark_watched"))
    return rates.select(*columns).unionByName(marks.select(*columns))


def rating_upserts(actions: DataFrame, stored: DataFrame | None = None, default_rating: float = 3.0) -> DataFrame:
    """Latest rating per (user, title) of ``rating_saves``.  ``watched`` is true when any
    of them was an onboarding rating or a mark."""
    o = F.struct("ts", "action_id")
    return rating_saves(actions, stored, default_rating).groupBy("user_key", "title").agg(
        F.max_by("rating", o).alias("rating"),
        F.max(o)["ts"].alias("last_ts"),
        F.bool_or(F.col("action") != "rate").alias("watched"),
    )


def rating_history(actions: DataFrame, stored: DataFrame | None = None, default_rating: float = 3.0) -> DataFrame:
    """Every saved rating, numbered by user and title, with the one before it."""
    w = Window.partitionBy("user_key", "title").orderBy("ts", "action_id")
    return rating_saves(actions, stored, default_rating).select(
        "user_key", "title", F.row_number().over(w).cast("int").alias("seq"), "action_id", "ts", "action", "rating",
        F.lag("rating").over(w).alias("previous_rating"))


def watchlist_stays(actions: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """(title, outcome, hours): every stay of a title in a user's ``to_watch`` list.

    A stay begins when the title enters the list and ends with the next mark or removal;
    ``outcome`` is mark, remove or null while it lasts.  ``hours`` is how long a watched
    one took, null if it comes from a stored list, which has no start time."""
    w = Window.partitionBy("user_key", "title").orderBy("o")
    # Adding a title that is in the list changes nothing.
    moves = mark_outcomes(watchlist_events(actions, stored)).where(F.col("entered") | (F.col("kind") != "add"))
    paired = moves.select("title", "entered", "ts", F.lead("kind").over(w).alias("outcome"), F.lead("ts").over(w).alias("end"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("end")) / 1e6
    return paired.where("entered").select("title", "outcome", F.when(F.col("outcome") == "mark", seconds / 3600).alias("hours"))


def watchlist_outcomes(stays: DataFrame) -> DataFrame:
    """What became of each title's stays, with the exact median of the hours to watch it.

    The median is found in two steps: counts by full hours tell in which hour the middle
    falls, and only the times within that hour are put in order.  So a title that everybody
    watches is never gathered as a whole."""
    counts = stays.groupBy("title").agg(
        F.count("*").alias("n_stays"), F.count_if(F.col("outcome") == "mark").alias("n_watched"),
        F.count_if(F.col("outcome") == "remove").alias("n_removed"), F.count_if(F.col("outcome").isNull()).alias("n_open"))
    times = stays.where("hours is not null").groupBy("title", F.floor("hours").alias("hour"), "hours").agg(F.count("*").alias("n"))
    titles = Window.partitionBy("title")
    by_hour = times.groupBy("title", "hour").agg(F.sum("n").alias("n")).select(
        "title", "hour", "n", F.sum("n").over(titles).alias("total"),
        (F.sum("n").over(titles.orderBy("hour")) - F.col("n")).alias("before"))
    # The middle places, which are the same one for an odd number.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = by_hour.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("title", "hour").orderBy("hours"))
    placed = times.join(middle, ["title", "hour"]).withColumn("upto", upto)
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("n") < place)
    medians = placed.groupBy("title").agg(
        ((F.max(F.when(holds(low), F.col("hours"))) + F.max(F.when(holds(high), F.col("hours")))) / 2).alias("median_hours"))
    return counts.join(medians, "title", "left").select(
        "title", "n_stays", "n_watched", "n_removed", "n_open",
        (F.col("n_watched") / F.col("n_stays")).alias("watched_share"), "median_hours")


def item_feedback_state(actions: DataFrame) -> DataFrame:
    """Current like or dislike per (user, title): the latest signal wins."""
    rows = actions.where(F.col("action").isin("like", "dislike") & F.col("title").isNotNull())
    o = F.struct("ts", "action_id")
    return rows.groupBy("user_key", "title").agg(
        F.max_by("action", o).alias("signal"), F.max(o)["ts"].alias("last_ts")
    )


def user_counters(watchlists: DataFrame, ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Per user: watched and to-watch counts and the mean current rating."""
    lists = watchlists.groupBy("user_key").agg(
        F.count_if(F.col("list") == "watched").alias("n_watched"),
        F.count_if(F.col("list") == "to_watch").alias("n_to_watch"),
    )
    mean = ratings.groupBy("user_key").agg(F.avg("rating").alias("mean_rating"))
    keys = lists.select("user_key").unionByName(mean.select("user_key"))
    if users is not None:
        keys = keys.unionByName(users.select("user_key"))
    return (
        keys.distinct()
        .join(lists, "user_key", "left")
        .join(mean, "user_key", "left")
        .select(
            "user_key",
            F.coalesce("n_watched", F.lit(0)).cast("bigint").alias("n_watched"),
            F.coalesce("n_to_watch", F.lit(0)).cast("bigint").alias("n_to_watch"),
            "mean_rating",
        )
    )


def _last_by_name(entries: Column, value: str) -> Column:
    """A list of (name, value) as a map: entries with a null are left out, and the
    last one of a repeated name counts."""
    kept = F.filter(entries, lambda e: e["name"].isNotNull() & e[value].isNotNull())
    names = F.reverse(F.transform(kept, lambda e: e["name"]))
    return F.map_from_entries(F.filter(kept, lambda e, i: F.array_position(names, e["name"]) == F.size(kept) - i))


def latest_profiles(edits: DataFrame, saves: DataFrame) -> DataFrame:
    """One row per user with the latest saved value of each profile field.

    ``saves`` are the stored files (``user_files.profile_saves``).  A null field
    was not part of a save.  On equal times an edit beats a file, and a higher
    ``edit_id`` a lower one, so neither the order nor repeats of edits matter.
    ``pref_timestamp`` belongs to the attribute preferences that count."""
    edited = edits.select(
        user_key(F.col("user_name")).alias("user_key"),
        "ts",
        F.filter("liked_movies", lambda t: t.isNotNull()).alias("liked_movies"),
        F.filter("favorite_genres", lambda t: t.isNotNull()).alias("favorite_genres"),
        "onboarding_complete",
        _last_by_name(F.col("attribute_preferences"), "score").alias("attribute_preferences"),
        _last_by_name(F.col("mood_preferences"), "chosen").alias("mood_preferences"),
        F.date_trunc("second", "ts").cast("timestamp_ntz").alias("pref_timestamp"),
        "edit_id",
    )
    # Files have no edit_id: null comes before any other.
    every = edited.unionByName(saves, allowMissingColumns=True)

    def latest(field: str, value: Column | None = None) -> Column:
        order = F.when(F.col(field).isNotNull(), F.struct("ts", "edit_id"))
        return F.max_by(F.col(field) if value is None else value, order)

    no_strings = F.array().cast("array<string>")
    return every.groupBy("user_key").agg(
        F.coalesce(latest("liked_movies"), no_strings).alias("liked_movies"),
        F.coalesce(latest("favorite_genres"), no_strings).alias("favorite_genres"),
        F.coalesce(latest("onboarding_complete"), F.lit(False)).alias("onboarding_complete"),
        F.coalesce(latest("attribute_preferences"), F.create_map().cast("map<string,bigint>")).alias("attribute_preferences"),
        F.coalesce(latest("mood_preferences"), F.create_map().cast("map<string,boolean>")).alias("mood_preferences"),
        latest("attribute_preferences", F.col("pref_timestamp")).alias("pref_timestamp"),
    )


FEEDBACK_COLUMNS = ("user_key", "section", "title", "rating", "text", "review_date")


def current_feedback(
    ratings: DataFrame, signals: DataFrame, reviews: DataFrame, actions: DataFrame, lists: DataFrame | None = None
) -> DataFrame:
    """Stored ratings, likes, dislikes and reviews brought up to date from the log.

    The first three tables are the entries of the stored files, ``lists`` the stored
    watchlists.  Per title, the log's latest rating and signal win, and so does its latest
    review that isn't blank.  Returns (user_key, section, title, rating, text, review_date)
    with the sections ratings, liked, disliked and reviews; values that a section lacks
    are null."""
    key = ["user_key", "title"]

    def over(stored: DataFrame, logged: DataFrame) -> DataFrame:
        return stored.where("title is not null").join(logged, key, "left_anti").unionByName(logged, allowMissingColumns=True)

    rated = over(ratings.select(*key, "rating"), rating_upserts(actions, lists).select(*key, "rating"))
    liked = over(signals.select(*key, "signal").distinct(), item_feedback_state(actions).select(*key, "signal"))
    written = watched_ratings(actions, lists).where(F.col("review").rlike(r"\S")).groupBy(*key).agg(
        F.max_by(F.struct(F.col("review").alias("text"), "rating", F.to_date("ts").alias("review_date")), F.struct("ts", "action_id")).alias("r"))
    reviewed = over(reviews.select(*key, "text", "rating", "review_date"), written.select(*key, "r.*"))
    parts = (
        rated.withColumn("section", F.lit("ratings")),
        liked.select(*key, F.concat("signal", F.lit("d")).alias("section")),
        reviewed.withColumn("section", F.lit("reviews")),
    )
    whole = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return whole.select(*FEEDBACK_COLUMNS)


def feedback_documents(feedback: DataFrame) -> DataFrame:
    """(path, body): the entries of ``current_feedback`` as the app's JSON documents, one
    per user and kind.  A document is as long as its user's history."""
    entry = {
        "_ratings": F.to_json(F.map_from_entries(F.collect_list(F.struct("title", "rating")))),
        "_reviews": F.to_json(F.map_from_entries(F.collect_list(
            F.struct(F.col("title"), F.struct("text", "rating", F.col("review_date").alias("date")).alias("review"))))),
        "_movie_feedback": F.to_json(F.struct(*[
            F.array_sort(F.collect_list(F.when(F.col("section") == s, F.col("title")))).alias(s) for s in ("liked", "disliked")])),
    }
    body = F.when(F.col("kind") == "_ratings", entry["_ratings"]).when(
        F.col("kind") == "_reviews", entry["_reviews"]).otherwise(entry["_movie_feedback"])
    return feedback.groupBy("user_key", feedback_kind().alias("kind")).agg(body.alias("body")).select(
        feedback_path().alias("path"), "body")


def feedback_kind() -> Column:
    """The document kind that holds a section."""
    return F.when(F.col("section") == "ratings", "_ratings").when(F.col("section") == "reviews", "_reviews").otherwise("_movie_feedback")


def feedback_path() -> Column:
    return F.concat(F.lit("feedback/"), "user_key", "kind", F.lit(".json"))
