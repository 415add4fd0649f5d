"""Text sources, saved models, and draws and sums that must not depend on how they are computed."""

from pyspark.sql import functions as F

from reelstat.operators import additive, ingest, splits
from reelstat.sources import read_movie_text, read_rating_text
from reelstat.streaming import jobs

# Lines made up for the test; the third and the last are not ratings.
RATING_FILES = {
    "a.dat": "1::10::3.5::946684800\n2::10::4::946684801\nnot a rating\n",
    "b.dat": "1::11::5::946684802\r\n\r\n",
}


def compact_ratings(spark):
    rows = [(u, m, float(1 + (u * m) % 5), u % 3 + 1) for u in range(1, 40) for m in range(1, 12) if (u + m) % 3]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, w long")
    return df.withColumn("rated_at", F.timestamp_seconds(F.col("user_id") * 1000 + F.col("movie_id")))


def test_text_files_in_batch_and_as_a_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, text in RATING_FILES.items():
        (landing / name).write_bytes(text.encode())
    parsed = ingest.parse_rating_lines(read_rating_text(spark, str(landing)))
    columns = ["file_name", "user_id", "movie_id", "rating"]
    expected = [("a.dat", 1, 10, 3.5), ("a.dat", 2, 10, 4.0), ("b.dat", 1, 11, 5.0)]
    assert sorted(map(tuple, ingest.loaded_ratings(parsed).select(columns).collect())) == expected

    paths = jobs.StreamPaths(*(str(tmp_path / x) for x in ("checkpoint", "ratings", "quarantine")))
    for _ in range(2):  # the second run finds nothing new
        jobs.ingest_rating_files(spark, str(landing), paths, text=True)
        assert sorted(map(tuple, jobs.ingested_ratings(spark, paths).select(columns).collect())) == expected
    assert "not a rating" in [r.line for r in jobs.quarantined_lines(spark, paths).collect()]


def test_line_numbers_follow_the_file(spark, tmp_path):
    (tmp_path / "movies.dat").write_text("1::One (1990)::Drama\n2::Two (1991)::Comedy\n")
    lines = read_movie_text(spark, str(tmp_path / "movies.dat")).orderBy("line_no").collect()
    assert [r.line[0] for r in lines] == ["1", "2"]


def test_saved_model_predicts_the_same(spark, tmp_path):
    rows = compact_ratings(spark)
    keys = spark.createDataFrame([(m, "AB"[m % 2], 1990 + m % 3) for m in range(1, 12)], "movie_id long, genres string, release_year int")
    for name, mu in (("fitted", None), ("given", 3.0)):
        model = additive.fit_additive(rows, keys, mu=mu)
        additive.save_model(model, str(tmp_path / name))
        loaded = additive.load_model(spark, str(tmp_path / name))
        before, after = (
            {(r.user_id, r.movie_id): r.prediction for r in additive.predict(rows, m).collect()} for m in (model, loaded)
        )
        assert before.keys() == after.keys() and len(before) == rows.count()
        assert all(abs(before[k] - after[k]) < 1e-12 for k in before)


def test_draw_takes_the_first_rows_at_any_prefix_length(spark):
    rows = compact_ratings(spark).withColumn("g", F.lit(1)).withColumn("key", F.md5(F.concat_ws(":", "user_id", "movie_id")))
    local = sorted(rows.collect(), key=lambda r: r.key)
    k, left, expected = 77, 77, {}
    for r in local:
        expected[r.key] = min(r.w, left)
        left -= expected[r.key]
    quotas = spark.createDataFrame([(1, sum(r.w for r in local), k)], "g int, n long, k long")
    for length in (1, 2, 5):
        drawn = {r.key: r.drawn for r in splits.draw_first(rows, ["g"], "key", "w", quotas, length).collect()}
        assert drawn == expected
        only = {r.key: r.drawn for r in splits.draw_first(rows, ["g"], "key", "w", quotas, length, drawn_only=True).collect()}
        assert only == {x: n for x, n in expected.items() if n}


def test_sums_without_the_taken_rows(spark):
    rows, ids = compact_ratings(spark), splits.resample_ids(spark, 3)
    draws = splits.stratified_resamples(rows, times=3)
    # every rating of movie 5 is taken in resample 2, so it has no sum there
    draws = draws.where("resample != 2 or movie_id != 5").unionByName(
        rows.where("movie_id = 5").withColumns({"resample": F.lit(2), "n_drawn": F.col("w")}).drop("w")
    )
    taken = draws.withColumn("w", F.col("n_drawn"))
    found = {tuple(r) for r in additive.totals_without(rows, taken, ids, "resample").select("resample", "movie_id", "S", "Q", "N").collect()}
    copied = additive.movie_totals(splits.training_sides(rows, draws, ids), ["resample"])
    assert found == {tuple(r) for r in copied.select("resample", "movie_id", "S", "Q", "N").collect()}
    assert (2, 5) not in {x[:2] for x in found} and len(found) == 32
