"""Ratings (``user::movie::stars::time``) and movies (``movie::title::genre|genre``).

Stars are summed as decimals, so whether a mean is above a limit never depends on the order of the additions.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.functions.numbers import mean_sort_key
from flowtable.functions.text import split_fields, format_tuple
from flowtable.jobs.payments import PAYMENT_LAYOUT
from flowtable.operators.grouping import cogroup, cogroup_in_pages
from flowtable.operators.joins import join_by_key, lookup_join
from flowtable.operators.ordering import get_top_n_per_group
from flowtable.plans.storage import Location
from flowtable.plans.workspace import materialize
from flowtable.sources.records import RecordLayout
from flowtable.sources.text import read_lines, write_lines
from flowtable.streaming.control import Run, StreamingJob
from flowtable.streaming.sinks import upsert_changes

RATING_LAYOUT = RecordLayout("user string, movie_id bigint, stars decimal(18,9)", "::")
MOVIE_LAYOUT = RecordLayout(
    "movie_id bigint, title string, genres string", "::", optional_fields=1
)

_RATED_MOVIE_LAYOUT = RecordLayout("user_id bigint, movie_id bigint", "::")
_USER_RATING_LAYOUT = RecordLayout(
    "user_id bigint, movie_id bigint, stars decimal(18,9)", "::"
)


def aggregate_ratings(rating_lines: DataFrame) -> DataFrame:
    """Compute ``total_stars``, ``n_ratings`` and ``mean_stars`` per ``movie_id`` from batch or streaming input."""
    ratings = RATING_LAYOUT.parse(rating_lines.select("line"))
    totals = ratings.groupBy("movie_id").agg(
        F.sum("stars").alias("total_stars"), F.count("*").alias("n_ratings")
    )
    return totals.withColumn(
        "mean_stars", F.col("total_stars").cast("double") / F.col("n_ratings")
    )


def build_movie_catalogue(movie_lines: DataFrame) -> DataFrame:
    """Deduplicate movies by ``movie_id``, keeping the ``title`` and ``genres`` with the lowest ``line_id``."""
    movies = MOVIE_LAYOUT.parse(movie_lines.select("line_id", "line"))
    return movies.groupBy("movie_id").agg(
        *(F.min_by(name, "line_id").alias(name) for name in ("title", "genres"))
    )


def save_top_rated(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    above: Decimal | int = 4,
) -> DataFrame:
    """Write ``(movie_id,mean_stars,title)`` to a new directory for each movie line whose mean exceeds ``above``.

    Ratings are aggregated per movie and filtered before the join. Returns the written rows.
    """
    Location(spark, output_path).require_absent()
    top_rated = aggregate_ratings(read_lines(spark, ratings_path)).filter(
        _is_mean_above(above)
    )
    joined = lookup_join(
        MOVIE_LAYOUT.parse(read_lines(spark, movies_path)),
        top_rated,
        ["movie_id"],
        "inner",
    )
    result = materialize(joined.select("movie_id", "mean_stars", "title"))
    write_lines(result, output_path, format_tuple(*result.columns))
    return result


def join_ratings_with_titles(
    rating_lines: DataFrame, movie_lines: DataFrame
) -> DataFrame:
    """Join each rating's ``stars`` with every ``title`` listed for its movie."""
    ratings = RATING_LAYOUT.parse(rating_lines.select("line")).select(
        "movie_id", F.col("stars").cast("double")
    )
    titles = MOVIE_LAYOUT.parse(movie_lines.select("line")).select("movie_id", "title")
    return join_by_key(ratings, titles, ["movie_id"])


def get_top_movies_per_genre(
    rating_lines: DataFrame, movie_lines: DataFrame, places: int
) -> DataFrame:
    """Return the top movies per genre, ranked by exact mean rating, then by rating count, then by id."""
    movies = build_movie_catalogue(movie_lines).join(
        aggregate_ratings(rating_lines), "movie_id"
    )
    genres = F.array_remove(F.array_distinct(split_fields("genres", "|")), "")
    exploded = movies.withColumn(
        "merit", mean_sort_key("total_stars", "n_ratings")
    ).withColumn("genre", F.explode(genres))
    ranked = get_top_n_per_group(
        exploded, ["genre"], places, F.desc("merit"), F.desc("n_ratings"), "movie_id"
    )
    return ranked.select(
        "genre", "place", "movie_id", "title", "mean_stars", "n_ratings"
    )


def aggregate_user_activity(
    payment_lines: DataFrame, rating_lines: DataFrame
) -> DataFrame:
    """Collect sorted lists of ``payments`` and rated ``movies`` for each ``user_id`` in either input."""
    payments = PAYMENT_LAYOUT.parse(payment_lines.select("line")).select(
        "user_id", "payment"
    )
    return cogroup(
        ["user_id"],
        {
            "payments": payments,
            "movies": _RATED_MOVIE_LAYOUT.parse(rating_lines.select("line")),
        },
    )


def group_users_by_preference(
    rating_lines: DataFrame, liked_from: Decimal | int, page_size: int
) -> DataFrame:
    """Collect sorted lists of the users who ``liked`` and ``disliked`` each ``movie_id``, based on their ratings.

    A popular movie has too many raters to fit in one row, so the lists are paginated by ``page_no``.
    """
    ratings = materialize(_USER_RATING_LAYOUT.parse(rating_lines.select("line")))
    is_liked = F.col("stars") >= liked_from
    groups = {
        "liked": ratings.filter(is_liked).drop("stars"),
        "disliked": ratings.filter(~is_liked).drop("stars"),
    }
    return cogroup_in_pages(["movie_id"], groups, page_size)


def materialize_titles(movie_lines: DataFrame) -> DataFrame:
    """Materialize a ``movie_id`` to ``title`` lookup table that a stream can read in every micro-batch."""
    return materialize(build_movie_catalogue(movie_lines).select("movie_id", "title"))


def track_top_rated(
    rating_lines: DataFrame, run: Run, titles: DataFrame, above: Decimal | int = 4
) -> StreamingJob:
    """Upsert the movies whose mean rating exceeds ``above`` into a table, and delete those that no longer qualify.

    ``titles`` must have one ``title`` per ``movie_id``, as returned by :func:`materialize_titles`.
    """

    def with_titles(updates: DataFrame) -> DataFrame:
        # Movies that are unknown or not above the threshold get a null title, which marks them for deletion.
        title = F.when(_is_mean_above(above), F.col("title")).alias("title")
        return updates.join(titles, "movie_id", "left").select(
            "movie_id", title, "mean_stars", "n_ratings"
        )

    return upsert_changes(
        aggregate_ratings(rating_lines),
        run,
        ["movie_id"],
        with_titles,
        F.col("title").isNull(),
    )


def _is_mean_above(threshold: Decimal | int) -> Column:
    return F.col("total_stars") > F.col("n_ratings") * F.lit(threshold)
