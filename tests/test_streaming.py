"""Streaming jobs: results after several arrivals and restarts equal a brute-force batch computation."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelstat.operators import ingest
from reelstat.streaming import jobs, sinks

UTC = dt.timezone.utc
HALF = {0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0}


def ts(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


# Small invented rating events. The second and third files hold late rows for
# days the first file already covered, a repeated row, and rows that fail
# validation (unknown movie id, off-grid and NULL ratings, NULL time).
FILES = [
    [
        (1, 10, 4.0, ts(2001, 3, 1)),
        (1, 11, 3.5, ts(2001, 3, 1, 23)),
        (2, 10, 5.0, ts(2001, 3, 2)),
        (3, 12, 2.0, None),
        (3, None, 4.0, ts(2001, 3, 2)),
    ],
    [
        (2, 10, 5.0, ts(2001, 3, 2)),
        (4, 13, 0.5, ts(1999, 1, 1, 0)),
        (4, 10, 4.7, ts(2001, 3, 1)),
        (1, 12, 1.0, ts(2001, 3, 1, 0)),
    ],
    [
        (5, 99, 3.0, ts(1998, 6, 30, 23)),
        (2, 11, None, ts(2001, 3, 2)),
        (None, 10, 2.5, ts(2001, 3, 1)),
        (3, 13, 4.5, None),
    ],
]

MOVIES = {10: "Drama", 11: "Comedy|Drama", 12: None, 13: "Drama"}


def valid_rows(files):
    return [r for f in files for r in f if r[1] is not None and r[2] in HALF]


def write_file(folder, i, rows):
    table = pa.table(
        {
            "user_id": pa.array([r[0] for r in rows], pa.int64()),
            "movie_id": pa.array([r[1] for r in rows], pa.int64()),
            "rating": pa.array([r[2] for r in rows], pa.float64()),
            "rated_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def run_in_arrivals(spark, maintain, result, *args):
    """Land the files one by one, restarting the job after each, and return the final result."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(root, "in")
    os.makedirs(source)
    paths = jobs.StreamPaths(checkpoint=os.path.join(root, "cp"), output=os.path.join(root, "out"))
    for i, rows in enumerate(FILES):
        write_file(source, i, rows)
        maintain(jobs.rating_stream(spark, source), *args, paths)
    # A restart with nothing new must not change anything.
    maintain(jobs.rating_stream(spark, source), *args, paths)
    return result(spark, paths)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_user_activity_after_restarts(spark):
    out = by_key(run_in_arrivals(spark, jobs.maintain_user_activity, jobs.user_activity_result), "user_id")
    expect = defaultdict(list)
    for r in valid_rows(FILES):
        expect[r[0]].append(r)
    assert set(out) == set(expect)
    for user, rows in expect.items():
        got = out[user]
        times = [r[3] for r in rows if r[3] is not None]
        assert got["n_ratings"] == len(rows)
        assert got["mean_rating"] == pytest.approx(sum(r[2] for r in rows) / len(rows))
        assert (got["first_rated_at"] is None) == (not times)
        if times:
            assert got["first_rated_at"].timestamp() == min(times).timestamp()
            assert got["last_rated_at"].timestamp() == max(times).timestamp()
        assert got["is_active"] is False


def test_daily_counts_count_late_rows_in_their_own_day(spark):
    out = by_key(run_in_arrivals(spark, jobs.maintain_daily_counts, jobs.daily_counts_result), "day")
    expect = defaultdict(list)
    for r in valid_rows(FILES):
        if r[3] is not None:
            expect[r[3].astimezone(UTC).date()].append(r)
    assert set(out) == set(expect)
    for day, rows in expect.items():
        assert out[day]["n_ratings"] == len(rows)
        assert out[day]["mean_rating"] == pytest.approx(sum(r[2] for r in rows) / len(rows))
        assert out[day]["n_users"] == len({r[0] for r in rows})
    # 1998-06-30 arrived in the last file, long after later days.
    assert out[dt.date(1998, 6, 30)]["n_ratings"] == 1


def test_genre_profile_with_unknown_movies(spark):
    movies = spark.createDataFrame(list(MOVIES.items()), "movie_id long, genres string")
    out = run_in_arrivals(spark, jobs.maintain_genre_profile, jobs.genre_profile_result, movies)
    got = {r["genres"]: (r["mean_rating"], r["n"]) for r in out.collect()}
    expect = defaultdict(list)
    for r in valid_rows(FILES):
        expect[MOVIES.get(r[1])].append(r[2])
    assert set(got) == set(expect)
    for genres, ratings in expect.items():
        assert got[genres][1] == len(ratings)
        assert got[genres][0] == pytest.approx(sum(ratings) / len(ratings))


# Invented landed lines: valid ones, and ones failing each check.
LINE_FILES = {
    "a.dat": ["7::42::3.5::946684800", "  8::42::4::946684800\r", "", "1::2::3"],
    "b.dat": ["9::x::3.5::946684800", "9::43::3.7::946684800", "10::43::5.0::946684800"],
    "c.dat": ["11::44::2.5::700000000", "12::44::0.5::1200000000", "0::44::1.0::946684800"],
}


def test_ingest_rating_files_restart_neither_loses_nor_repeats(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    paths = jobs.StreamPaths(
        checkpoint=os.path.join(root, "cp"), output=os.path.join(root, "out"), quarantine=os.path.join(root, "q")
    )
    for name, lines in LINE_FILES.items():
        table = pa.table(
            {
                "file_name": pa.array([name] * len(lines), pa.string()),
                "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
                "line": pa.array(lines, pa.string()),
            }
        )
        pq.write_table(table, os.path.join(landing, f"{name}.parquet"))
        jobs.ingest_rating_files(spark, landing, paths)
    jobs.ingest_rating_files(spark, landing, paths)

    all_lines = spark.createDataFrame(
        [(n, i + 1, l) for n, ls in LINE_FILES.items() for i, l in enumerate(ls)],
        "file_name string, line_no long, line string",
    )
    parsed = ingest.parse_rating_lines(all_lines)
    expect_loaded = sorted(ingest.loaded_ratings(parsed).collect())
    expect_rejected = sorted(ingest.rejected_lines(parsed).collect())
    got_loaded = jobs.ingested_ratings(spark, paths)
    got_rejected = jobs.quarantined_lines(spark, paths)
    assert sorted(got_loaded.select(*ingest.LOADED_COLUMNS).collect()) == expect_loaded
    assert sorted(got_rejected.select("file_name", "line_no", "line", "reason").collect()) == expect_rejected
    assert len(expect_loaded) == 4
    assert {r["reason"] for r in expect_rejected} == {"empty", "field_count", "bad_movie", "bad_rating", "bad_time", "bad_user"}


def test_snapshots_keep_the_newest_versions(spark, tmp_path):
    path, state = str(tmp_path / "log"), {}
    for batch in range(7):
        changed = {f"k{batch % 3}": batch, "all": batch * 10}
        state |= changed
        sinks.write_batch(spark.createDataFrame(list(changed.items()), "k string, v long"), batch, path)
        assert sinks.compact(spark, path, ["k"], after=3) == (batch in (2, 5))
        assert {r.k: r.v for r in sinks.read_latest(spark, path, ["k"]).collect()} == state
    assert spark.read.parquet(f"{path}/_snapshots/upto-5-*").count() == 4
