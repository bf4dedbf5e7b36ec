"""Joining ratings with movies, and ranking the movies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowtable.jobs import movies
from flowtable.plans.workspace import new_scratch_path
from flowtable.queries import sql_fragments as sql
from flowtable.queries.tables import export_text_files, load, replay_stream

_RATING_FIELDS = f"""(
    SELECT {sql.number("f[1]")} AS user_id, {sql.number("f[2]")} AS movie_id,
           {sql.number("f[3]", "DECIMAL(18, 9)", sql.DECIMAL_PATTERN)} AS stars
    FROM (SELECT string_split(line, '::') AS f FROM rating_lines)
)"""

_RATING_TOTALS = f"""(
    SELECT movie_id, sum(stars)::DOUBLE / count(*) AS mean_stars, count(*) AS n_ratings,
           sum(stars) > 4 * count(*) AS above_four
    FROM {_RATING_FIELDS} WHERE movie_id IS NOT NULL AND stars IS NOT NULL GROUP BY movie_id
)"""

_MOVIES = f"""(
    SELECT line_id, {sql.number("f[1]")} AS movie_id, f[2] AS title, f[3] AS genres
    FROM (SELECT line_id, {sql.fields("line", "::")} AS f FROM movie_lines)
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
)"""

_CATALOGUE = f"(SELECT * FROM {_MOVIES} QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id) = 1)"


def top_rated_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average each movie's ratings, join its title, and write those above four stars to a text folder."""
    ratings_path = export_text_files(load(spark, sf_dir, "rating_lines"))
    movies_path = export_text_files(load(spark, sf_dir, "movie_lines"))
    return movies.save_top_rated(
        spark, ratings_path, movies_path, new_scratch_path(spark, "top-rated")
    )


TOP_RATED_MOVIES_SQL = f"""
    SELECT movie_id, mean_stars, title FROM {_RATING_TOTALS} JOIN {_MOVIES} USING (movie_id) WHERE above_four
"""


def mean_stars_by_movie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean rating and rating count per movie, including movies missing from the movie files."""
    return movies.aggregate_ratings(load(spark, sf_dir, "rating_lines")).select(
        "movie_id", "mean_stars", "n_ratings"
    )


MEAN_STARS_BY_MOVIE_SQL = (
    f"SELECT movie_id, mean_stars, n_ratings FROM {_RATING_TOTALS}"
)


def join_ratings_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each rating with every title listed for its movie."""
    return movies.join_ratings_with_titles(
        load(spark, sf_dir, "rating_lines"), load(spark, sf_dir, "movie_lines")
    )


JOIN_RATINGS_TITLES_SQL = f"""
    SELECT movie_id, stars::DOUBLE AS stars, title
    FROM {_RATING_FIELDS} JOIN {_MOVIES} USING (movie_id) WHERE stars IS NOT NULL
"""


def top_movies_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five highest-rated movies in each genre."""
    return movies.get_top_movies_per_genre(
        load(spark, sf_dir, "rating_lines"),
        load(spark, sf_dir, "movie_lines"),
        places=5,
    )


TOP_MOVIES_PER_GENRE_SQL = f"""
    SELECT genre, (row_number() OVER best_first)::INT AS place, movie_id, title, mean_stars, n_ratings
    FROM (SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre FROM {_CATALOGUE})
    JOIN {_RATING_TOTALS} USING (movie_id)
    WHERE genre <> ''
    WINDOW best_first AS (PARTITION BY genre ORDER BY mean_stars DESC, n_ratings DESC, movie_id)
    QUALIFY place <= 5
"""


def cogroup_user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cogroup payments and rated movies by user."""
    return movies.aggregate_user_activity(
        load(spark, sf_dir, "payment_lines"), load(spark, sf_dir, "rating_lines")
    )


COGROUP_USER_ACTIVITY_SQL = f"""
    SELECT user_id, coalesce(payments, []) AS payments, coalesce(movies, []) AS movies
    FROM (SELECT user_id, list(payment ORDER BY payment) AS payments FROM {sql.PAYMENTS} GROUP BY user_id)
    FULL JOIN (
        SELECT user_id, list(movie_id ORDER BY movie_id) AS movies
        FROM {_RATING_FIELDS} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id
    ) USING (user_id)
"""


def cogroup_movie_raters_in_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cogroup by movie the users who gave three stars or more and those who gave fewer, in pages of 1,000."""
    return movies.group_users_by_preference(
        load(spark, sf_dir, "rating_lines"), liked_from=3, page_size=1_000
    )


COGROUP_MOVIE_RATERS_IN_PAGES_SQL = f"""
    SELECT movie_id, page_no, coalesce(list(user_id ORDER BY user_id) FILTER (stars >= 3), []) AS liked,
           coalesce(list(user_id ORDER BY user_id) FILTER (stars < 3), []) AS disliked
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY movie_id, stars >= 3 ORDER BY user_id) - 1) // 1000 AS page_no
        FROM {_RATING_FIELDS} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND stars IS NOT NULL
    )
    GROUP BY movie_id, page_no
"""


def stream_top_rated_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of the movies averaging above four stars from a ratings stream, with a restart midway."""
    titles = movies.materialize_titles(load(spark, sf_dir, "movie_lines"))
    ratings = load(spark, sf_dir, "rating_lines", "line_id", "line")
    return replay_stream(
        ratings, "line_id", partial(movies.track_top_rated, titles=titles)
    )


STREAM_TOP_RATED_MOVIES_SQL = f"""
    SELECT movie_id, title, mean_stars, n_ratings
    FROM {_RATING_TOTALS} JOIN {_CATALOGUE} USING (movie_id) WHERE above_four
"""
