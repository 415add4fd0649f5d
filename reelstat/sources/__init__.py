"""Readers for the rating log, the catalogue and landed text lines; the table store."""

from reelstat.sources.tables import (
    MOVIE_LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATING_LINES_SCHEMA,
    RATINGS_SCHEMA,
    read_movie_lines,
    read_movie_text,
    read_movies,
    read_rating_lines,
    read_rating_text,
    read_ratings,
)
from reelstat.sources.store import TableStore

__all__ = [
    "MOVIE_LINES_SCHEMA",
    "MOVIES_SCHEMA",
    "RATING_LINES_SCHEMA",
    "RATINGS_SCHEMA",
    "TableStore",
    "read_movie_lines",
    "read_movie_text",
    "read_movies",
    "read_rating_lines",
    "read_rating_text",
    "read_ratings",
]
