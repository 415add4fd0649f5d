"""Exploration queries: validation, enrichment, profiles, extremes and drill-downs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import utc_date, utc_year
from reelstat.operators import approx, catalogue, cleaning, profiles
from reelstat.operators.common import join_on
from reelstat.plans.workspace import RATING_COLUMNS, workspace

# Activity threshold: a user is active with strictly more ratings than this.
ACTIVE_MIN_RATINGS = 200
# Seed of the repeatable active-user draw.
ACTIVE_USER_SEED = 23
# Group means strictly outside these bounds are outliers.
OUTLIER_LOW, OUTLIER_HIGH = 2.0, 4.2
TOP_N = 10


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid ratings, written as a table; rejected rows go to a quarantine table with their reason."""
    ws = workspace(spark, data_dir)
    ws.persist("quarantine_ratings", cleaning.rejected_ratings(ws.ratings()))
    return ws.persist("valid_ratings", ws.valid())


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per kind of problem in the rating log (all nine kinds, 0 when absent)."""
    ws = workspace(spark, data_dir)
    return cleaning.quality_report(ws.ratings(), ws.movies())


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid rating of each movie, written as a table."""
    ws = workspace(spark, data_dir)
    return ws.persist("latest_ratings", cleaning.latest_ratings(ws.valid()))


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue movie's release year from the ``(dddd)`` in its title."""
    return workspace(spark, data_dir).attributes().select("movie_id", "release_year")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings with title, genres and release year; unknown movies keep NULLs."""
    return workspace(spark, data_dir).enriched()


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per genre string (exact strings, NULL as one group)."""
    return profiles.profile(workspace(spark, data_dir).enriched(), ["genres"])


def year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per release year (NULL year as one group)."""
    return profiles.profile(workspace(spark, data_dir).enriched(), ["release_year"])


def outlier_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre strings with a mean strictly above 4.2 or strictly below 2."""
    return profiles.outliers(genre_profile(spark, data_dir), "mean_rating", OUTLIER_LOW, OUTLIER_HIGH)


def lowest_rated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lowest-mean genre strings, ties kept."""
    return profiles.lowest(genre_profile(spark, data_dir), "mean_rating", TOP_N)


def highest_rated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-mean genre strings, ties kept."""
    return profiles.highest(genre_profile(spark, data_dir), "mean_rating", TOP_N)


def lowest_rated_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lowest-mean release years, ties kept."""
    return profiles.lowest(year_profile(spark, data_dir), "mean_rating", TOP_N)


def highest_rated_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-mean release years, ties kept."""
    return profiles.highest(year_profile(spark, data_dir), "mean_rating", TOP_N)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than 200 valid ratings, with their counts."""
    return profiles.active_users(workspace(spark, data_dir).valid(), ACTIVE_MIN_RATINGS)


def sample_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One active user, drawn repeatably with seed 23."""
    return profiles.pick_by_seed(active_users(spark, data_dir), "user_id", ACTIVE_USER_SEED)


def user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All enriched valid ratings of the sampled active user."""
    ws = workspace(spark, data_dir)
    chosen = F.broadcast(sample_active_user(spark, data_dir).select("user_id"))
    return ws.enriched().join(chosen, "user_id", "left_semi")


def sampled_user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled user's mean rating and count per genre string."""
    return profiles.profile(user_ratings(spark, data_dir), ["user_id", "genres"])


def sampled_user_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled user's mean rating and count per release year."""
    return profiles.profile(user_ratings(spark, data_dir), ["user_id", "release_year"])


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's mean rating and count per genre string."""
    return profiles.profile(workspace(spark, data_dir).enriched(), ["user_id", "genres"])


def user_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's mean rating and count per release year."""
    return profiles.profile(workspace(spark, data_dir).enriched(), ["user_id", "release_year"])


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-rated movies with title and mean rating, ties kept."""
    ws = workspace(spark, data_dir)
    per_movie = profiles.profile(ws.valid(), ["movie_id"], count_name="n_ratings")
    top = profiles.highest(per_movie, "n_ratings", TOP_N)
    titled = join_on(top, ws.movies().select("movie_id", "title"), ["movie_id"], "left")
    return titled.select("movie_id", "title", "n_ratings", "mean_rating")


def catalogue_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies per genre string with their valid-rating volume and unrated count."""
    ws = workspace(spark, data_dir)
    per_movie = ws.valid().groupBy("movie_id").agg(F.count(F.lit(1)).alias("__n"))
    movies = join_on(ws.movies().select("movie_id", "genres"), per_movie, ["movie_id"], "left")
    return movies.groupBy("genres").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_ratings"),
        F.count_if(F.col("__n").isNull()).alias("n_unrated"),
    )


def rating_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating, count and share of half-star ratings per UTC month of rating time."""
    rows = workspace(spark, data_dir).valid().where(F.col("rated_at").isNotNull())
    half = F.when(F.col("rating") != F.floor(F.col("rating")), F.lit(1.0)).otherwise(F.lit(0.0))
    return (
        rows.withColumn("month", F.trunc(utc_date("rated_at"), "month"))
        .groupBy("month")
        .agg(
            F.avg("rating").alias("mean_rating"),
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg(half).alias("half_star_share"),
        )
    )


def movie_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating by the movie's age in years when it was rated."""
    rows = workspace(spark, data_dir).enriched().where(
        F.col("rated_at").isNotNull() & F.col("release_year").isNotNull()
    )
    age = (utc_year("rated_at") - F.col("release_year").cast("int")).cast("int")
    return rows.withColumn("age_years", age).groupBy("age_years").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")
    )


def ratings_with_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with its movie's mean rating, count and the rating's deviation.

    The per-movie table is aggregated (map-side combined, so a very popular
    movie is no hot spot) and written first; joining it back is then a
    broadcast of a catalogue-sized table instead of a shuffle of all ratings.
    """
    ws = workspace(spark, data_dir)
    stats = ws.persist(
        "movie_rating_stats",
        ws.valid().groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"), F.count(F.lit(1)).alias("movie_n")),
    )
    return ws.valid().join(stats, "movie_id").select(
        *RATING_COLUMNS, "movie_mean", "movie_n", (F.col("rating") - F.col("movie_mean")).alias("deviation")
    )


def ratings_with_user_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched rating with the user's mean and count for its genre string."""
    ws = workspace(spark, data_dir)
    rows = ws.enriched()
    stats = profiles.profile(rows, ["user_id", "genres"], "user_genre_mean", "user_genre_n")
    joined = join_on(rows, stats, ["user_id", "genres"], "left", null_safe=["genres"])
    return joined.select("user_id", "movie_id", "rating", "genres", "user_genre_mean", "user_genre_n")


def unknown_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that valid ratings name but the catalogue lacks, and whether the new release adds them."""
    ws = workspace(spark, data_dir)
    unknown = ws.valid().join(ws.movies().select("movie_id"), "movie_id", "left_anti")
    per_pair = unknown.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    per_movie = per_pair.groupBy("movie_id").agg(
        F.sum("c").cast("long").alias("n_ratings"), F.count(F.lit(1)).alias("n_users")
    )
    released = (
        catalogue.parse_movie_lines(ws.movie_lines())
        .where(F.col("movie_id").isNotNull())
        .select("movie_id")
        .distinct()
        .withColumn("__in", F.lit(True))
    )
    return join_on(per_movie, released, ["movie_id"], "left").select(
        "movie_id", "n_ratings", "n_users", F.col("__in").isNotNull().alias("in_new_release")
    )


def approx_rating_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles in one pass (rank error well under 1%)."""
    return approx.approx_cuts(workspace(spark, data_dir).valid())


def approx_distinct_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct raters and exact ratings per genre string."""
    return approx.approx_distinct_users(workspace(spark, data_dir).enriched(), ["genres"])


def approx_movie_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """An approximate median rating of every movie, always one of its own ratings."""
    return approx.approx_median(workspace(spark, data_dir).valid(), ["movie_id"])


def explore_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration run as one report table.

    Sections: genre outliers and the ten lowest and highest genre strings and
    release years; the randomly drawn active user; that user's genre and year
    profiles. Columns: ``section, user_id, group_key, mean_rating, n``.
    """
    ws = workspace(spark, data_dir)

    def part(section: str, df: DataFrame, key: str | None, user: bool = False) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            (F.col("user_id") if user else F.lit(None).cast("long")).alias("user_id"),
            (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("group_key"),
            F.col("mean_rating").cast("double").alias("mean_rating"),
            F.col("n").cast("long").alias("n"),
        )

    genres = ws.persist("explore_genre_profile", genre_profile(spark, data_dir))
    years = ws.persist("explore_year_profile", year_profile(spark, data_dir))
    chosen = ws.persist("explore_sampled_user", sample_active_user(spark, data_dir))
    mine = ws.enriched().join(F.broadcast(chosen.select("user_id")), "user_id", "left_semi")
    user_row = chosen.select("user_id", F.lit(None).cast("double").alias("mean_rating"), F.col("n_ratings").alias("n"))
    sections = [
        part("outlier_genres", profiles.outliers(genres, "mean_rating", OUTLIER_LOW, OUTLIER_HIGH), "genres"),
        part("lowest_rated_genres", profiles.lowest(genres), "genres"),
        part("highest_rated_genres", profiles.highest(genres), "genres"),
        part("lowest_rated_years", profiles.lowest(years), "release_year"),
        part("highest_rated_years", profiles.highest(years), "release_year"),
        part("sampled_user", user_row, None, user=True),
        part("sampled_user_genres", profiles.profile(mine, ["user_id", "genres"]), "genres", user=True),
        part("sampled_user_years", profiles.profile(mine, ["user_id", "release_year"]), "release_year", user=True),
    ]
    report = sections[0]
    for s in sections[1:]:
        report = report.unionByName(s)
    return ws.persist("exploration_report", report)
