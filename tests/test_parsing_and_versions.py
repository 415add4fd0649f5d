"""Strict parsing of landed lines, results that stay readable, and stages that follow their source files."""

import datetime as dt

import pytest

from reelstat.operators import additive, catalogue, ingest
from reelstat.plans import ingestion, modeling, retraining
from reelstat.plans.workspace import workspace


@pytest.mark.parametrize(
    "line, reason",
    [
        ("1::2::3.5::946684800", None),
        (" 1 :: 2 :: 3.5 :: 946684800 \r\n", None),
        ("1\r::2::3.5::946684800", "bad_user"),
        ("1::2\n::3.5::946684800", "bad_movie"),
        ("1::2::3.5\n::946684800", "bad_rating"),
        ("1::2::3.5d::946684800", "bad_rating"),
        ("1::2::4::946684800\t::", "field_count"),
    ],
)
def test_line_breaks_inside_fields_are_rejected(spark, line, reason):
    lines = spark.createDataFrame([("a", 1, line)], "file_name string, line_no bigint, line string")
    assert ingest.parse_rating_lines(lines).first()["reason"] == reason


def test_movie_ids_are_plain_numbers(spark):
    texts = ["12", "12.0", "12d", "12f", "0x1p3", "x12", "12.5", "9007199254740993", "1e2", "NaN", "", "12.0000000001", "1e-12", "120e-1", "12.", ".5"]
    lines = spark.createDataFrame([(i, f"{t}::T::G") for i, t in enumerate(texts)], "line_no bigint, line string")
    found = [r["movie_id"] for r in catalogue.parse_movie_lines(lines).orderBy("line_no").collect()]
    assert found == [12, 12, None, None, None, None, None, 9007199254740993, 100, None, None, None, None, 12, 12, None]


def _write(spark, folder, rows):
    at = dt.datetime(2001, 2, 3)
    ratings = spark.createDataFrame([(u, m, r, at.replace(year=y)) for u, m, r, y in rows], "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    ratings.write.mode("overwrite").parquet(f"{folder}/ratings.parquet")
    movies = [(m, f"Film {m} (1999)", "Drama" if m % 2 else None) for m in range(1, 31)]
    spark.createDataFrame(movies, "movie_id bigint, title string, genres string").write.mode("overwrite").parquet(f"{folder}/movies.parquet")
    lines = [("f", 1, "1::1::4::946684800"), ("f", 2, "1::1::4::946684800"), ("f", 3, "bad")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.mode("overwrite").parquet(f"{folder}/rating_lines.parquet")
    spark.createDataFrame([(1, "1::New (1999)::Drama")], "line_no bigint, line string").write.mode("overwrite").parquet(f"{folder}/movie_lines.parquet")


def _ratings():
    return [(u, m, 1.0 + (u * m) % 5 * 0.5 + (u % 3) * 0.5, 2000 + (u + m) % 4) for u in range(1, 13) for m in range(1, 31) if (u + 2 * m) % 3]


def test_earlier_results_stay_readable_and_new_ratings_count(spark, tmp_path):
    _write(spark, tmp_path, _ratings())
    for query in (ingestion.append_rating_files, ingestion.refresh_movie_catalogue, ingestion.score_rating_files):
        first = query(spark, str(tmp_path))
        assert query(spark, str(tmp_path)).count() == first.count()
    before = modeling.global_mean(spark, str(tmp_path)).first()["mu"]
    _write(spark, tmp_path, [(u, m, 5.0, y) for u, m, _, y in _ratings()])
    assert modeling.global_mean(spark, str(tmp_path)).first()["mu"] == 5.0 != before


def test_append_adds_each_new_row_once(spark, tmp_path):
    _write(spark, tmp_path, _ratings())
    merged = ingestion.append_rating_files(spark, str(tmp_path))
    assert merged.count() == len(_ratings()) + 1
    assert ingest.missing_ratings(merged, ingestion.load_ratings(spark, str(tmp_path))).count() == 0


def test_backtest_uses_earlier_years_only(spark, tmp_path):
    _write(spark, tmp_path, _ratings())
    rows = {r["rated_year"]: r for r in modeling.yearly_backtest(spark, str(tmp_path)).collect()}
    assert sorted(rows) == [2001, 2002, 2003]
    for year, row in rows.items():
        train = [(u, m, r) for u, m, r, y in _ratings() if y < year]
        test = [(u, m, r) for u, m, r, y in _ratings() if y == year]
        mu = sum(r for *_, r in train) / len(train)
        effect = lambda key, rest: {k: sum(rest(x) for x in train if key(x) == k) / (sum(key(x) == k for x in train) + 0.3) for k in {key(x) for x in train}}
        movie = effect(lambda x: x[1], lambda x: x[2] - mu)
        rest = lambda x: x[2] - mu - movie[x[1]]
        user, genre, release = effect(lambda x: x[0], rest), effect(lambda x: x[1] % 2, rest), effect(lambda x: 0, rest)
        scored = [(r, min(5, max(0.5, mu + movie[m] + user[u] + genre[m % 2] + release[0]))) for u, m, r in test if m in movie and u in user]
        assert (row["n_train"], row["n_ratings"], row["n_scored"]) == (len(train), len(test), len(scored))
        assert row["rmse"] == pytest.approx((sum((r - p) ** 2 for r, p in scored) / len(scored)) ** 0.5)


def test_recommendations_are_the_best_unrated_movies(spark, tmp_path):
    _write(spark, tmp_path, _ratings())
    found = modeling.recommend_movies(spark, str(tmp_path)).collect()
    model = workspace(spark, str(tmp_path)).model()
    items = {r["movie_id"]: r["item_b"] for r in model.items.collect()}
    for user in range(1, 13):
        rated = {m for u, m, *_ in _ratings() if u == user}
        best = sorted((m for m in items if m not in rated), key=lambda m: (-round(items[m], 9), m))[:10]
        assert [r["movie_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["user_id"] == user] == best
    assert all(additive.RATING_MIN <= r["prediction"] <= additive.RATING_MAX for r in found)


def test_nightly_update_is_read_back_and_repeatable(spark, tmp_path):
    _write(spark, tmp_path, _ratings())
    found = retraining.update_and_recommend(spark, str(tmp_path)).collect()
    current = retraining.current_tables(spark, str(tmp_path))  # knows the folder alone, as a later session does
    log, movies, model = current.ratings().collect(), {r["movie_id"]: r for r in current.movies().collect()}, current.model()
    assert len(log) == len(_ratings()) + 1 and movies[1]["title"] == "New (1999)" and len(movies) == 30
    of = lambda table, key, value: {r[key]: r[value] for r in table.collect()}
    movie, genre, year = of(model.movie, "movie_id", "movie_b"), of(model.genre, "genres", "genre_b"), of(model.year, "release_year", "relyr_b")
    user, mu = of(model.user, "user_id", "user_b"), model.mu.first()["mu"]
    item = {m: movie[m] + genre[movies[m]["genres"]] + year["1999"] for m in movies if m in movie and movies[m]["genres"] in genre}
    expected = []
    for u, effect in user.items():
        free = set(item) - {r["movie_id"] for r in log if r["user_id"] == u}
        best = sorted(free, key=lambda m: (-round(item[m], 9), m))[:10]
        expected += [(u, i, m, movies[m]["title"], pytest.approx(min(5, max(0.5, mu + item[m] + effect)))) for i, m in enumerate(best, 1)]
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected, key=lambda r: r[:2])
    result = retraining.retrain_with_new_files(spark, str(tmp_path)).collect()  # the same files once more
    assert {r["model"] for r in result if r["published"]} == {r["model"] for r in found}
    assert current.ratings().count() == len(log) and sorted(current.movies().collect()) == sorted(movies.values())
    new = ingestion.load_ratings(spark, str(tmp_path))
    assert retraining.score_with_published(new, current).count() == new.count() == 2


def test_backtest_counts_years_in_utc(spark, tmp_path):
    _write(spark, tmp_path, [(u, m, 3.0, 2001) for u in (1, 2) for m in (1, 2)])
    spark.sql("SELECT user_id, movie_id, rating, timestamp '2001-12-31 23:30:00Z' + make_interval(0, 0, 0, 0, movie_id - 1) AS rated_at FROM {r}", r=spark.read.parquet(f"{tmp_path}/ratings.parquet")).write.parquet(f"{tmp_path}/late/ratings.parquet")
    spark.read.parquet(f"{tmp_path}/movies.parquet").write.parquet(f"{tmp_path}/late/movies.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = modeling.yearly_backtest(spark, f"{tmp_path}/late").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r["rated_year"], r["n_train"], r["n_ratings"]) for r in rows] == [(2002, 2, 2)]
