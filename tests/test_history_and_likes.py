"""Jobs that look back and titles liked together, on small made-up tables."""

from __future__ import annotations

import glob
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelstats.operators import history, spans, spelling
from reelstats.plans import history as history_jobs

RATINGS = "user_id long, movie_id long, rating decimal(2,1), submit_time_epoch string"


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def ratings(spark, rows):
    frame = spark.createDataFrame([(u, m, None if r is None else str(r), None if t is None else str(t)) for u, m, r, t in rows],
                                  "user_id long, movie_id long, rating string, submit_time_epoch string")
    return frame.withColumn("rating", F.col("rating").cast("decimal(2,1)"))


def test_history_across_days_and_within_a_second(spark):
    day = history.DAY_SECONDS
    rows = [(1, 7, 4.0, day - 1), (2, 7, None, day), (3, 7, 1.0, day), (3, 7, 1.0, day), (1, 7, 5.0, 3 * day + 5),
            (1, 8, 2.0, -5), (1, 7, 3.0, None)]
    found = rows_of(history.with_history(ratings(spark, rows)).select(
        "user_id", "movie_id", "submit_time_epoch", "movie_prior_ratings", "movie_prior_mean", "user_prior_ratings", "user_prior_mean"))
    assert found == sorted([
        (1, 7, str(day - 1), 0, None, 1, 2.0), (2, 7, str(day), 1, 4.0, 0, None),
        (3, 7, str(day), 1, 4.0, 0, None), (3, 7, str(day), 1, 4.0, 0, None),
        (1, 7, str(3 * day + 5), 4, 2.0, 2, 3.0), (1, 8, "-5", 0, None, 0, None), (1, 7, None, None, None, None, None)], key=str)


@pytest.mark.parametrize("most_together", [0, 90, 10_000])  # all keys by period, some, none
def test_history_over_months_needs_no_stored_totals(spark, scratch_dir, most_together):
    draw, stored = random.Random(3), f"{scratch_dir}/reelstats"
    # made-up ratings in a few seconds of several months, around 1970 too
    times = [m * history.PERIOD_SECONDS + s for m in (-2, -1, 0, 1, 5) for s in (-1, 0, 1)]
    rows = [(draw.randrange(4), draw.randrange(3), draw.choice([None, 0.5, 3.0, 4.5]), draw.choice(times)) for _ in range(300)]
    before = set(os.listdir(stored)) if os.path.isdir(stored) else set()
    found = history.with_history(ratings(spark, rows), most_together).collect()
    assert (set(os.listdir(stored)) if os.path.isdir(stored) else set()) == before

    def prior(key: int, value: int, time: int) -> tuple:
        earlier = [r[2] for r in rows if r[key] == value and r[3] < time]
        rated = [x for x in earlier if x is not None]
        return len(earlier), sum(rated) / len(rated) if rated else None

    assert len(found) == len(rows)
    for r in found:
        time = int(r.submit_time_epoch)
        assert (r.movie_prior_ratings, r.movie_prior_mean) == prior(1, r.movie_id, time)
        assert (r.user_prior_ratings, r.user_prior_mean) == prior(0, r.user_id, time)


def test_only_keys_with_many_ratings_are_taken_by_period(spark, monkeypatch):
    rows = [(u, None, 3.0, t) for u, n in ((1, 4), (2, 2), (3, 3), (4, 3), (None, 9)) for t in range(n)]
    assert rows_of(history.busiest_keys(ratings(spark, rows), "user_id", 2)) == [(1,), (3,), (4,)]
    monkeypatch.setattr(history, "MOST_BUSY_KEYS", 2)
    assert rows_of(history.busiest_keys(ratings(spark, rows), "user_id", 2)) == [(1,), (3,)]


@pytest.mark.parametrize("most_together", [0, 10_000])
def test_history_of_rows_without_a_key_is_null(spark, most_together):
    rows = [(1, None, 4.0, 5), (1, None, 2.0, 9), (None, 7, 3.0, 7), (None, 7, None, 8)]
    found = history.with_history(ratings(spark, rows), most_together).select(
        "submit_time_epoch", "movie_prior_ratings", "movie_prior_mean", "user_prior_ratings", "user_prior_mean")
    assert rows_of(found) == [("5", None, None, 0, None), ("7", 0, None, None, None), ("8", 1, 3.0, None, None), ("9", None, None, 1, 4.0)]


def test_a_title_leaves_the_cohort_and_enters_again(spark):
    yearly = [("a", 2000, 5), ("b", 2000, 1), ("b", 2002, 9), ("a", 2005, 20)]
    found = rows_of(history.cohort_changes(spark.createDataFrame(yearly, "title string, submit_year int, rows long"), 0.9))
    assert [(y, t, c, change) for y, t, c, _, change in found] == [
        (2000, "a", 5, "entered"), (2002, "a", 5, "left"), (2002, "b", 10, "entered"),
        (2005, "a", 25, "entered"), (2005, "b", 10, "left")]


def test_rater_estimates_and_untouched_summaries(spark, scratch_dir):
    table = spark.read.parquet(f"{data_dir('sf0.01')}/ratings.parquet")
    active = defaultdict(set)
    for r in table.where("submit_time_epoch is not null").selectExpr(
            "user_id", "date_format(timestamp_seconds(bigint(submit_time_epoch)), 'yyyy-MM') m").distinct().collect():
        active[r.m].add(r.user_id)
    found = {(r.first_month, r.last_month): r.raters for r in
             history_jobs.active_raters_any_span(spark, data_dir("sf0.01")).collect()}
    assert len(found) == len(active) * (len(active) + 1) // 2
    errors = []
    for first in list(active)[::9]:
        seen = set()
        for last in sorted(m for m in active if m >= first):
            seen |= active[last]
            errors.append(abs(found[first, last] - len(seen)) / len(seen))
    assert max(errors) <= 0.1 and np.quantile(errors, 0.95) <= 0.05

    path = f"{scratch_dir}/test-monthly-raters"
    spans.summarise_months(ratings(spark, [(1, 1, 3.0, 0), (2, 1, 3.0, 0), (1, 1, 3.0, 40 * 86_400)]), path)

    def january() -> set[str]:
        return {f for f in spans.read_summaries(spark, path).inputFiles() if "month=1970-01" in f}

    files = january()
    spans.summarise_months(ratings(spark, [(3, 1, 3.0, 40 * 86_400)]), path)
    summaries = spans.read_summaries(spark, path)
    assert january() == files
    assert rows_of(spans.raters_in_spans(summaries)) == [("1970-01", "1970-01", 2), ("1970-01", "1970-02", 3), ("1970-02", "1970-02", 1)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_all_titles_within_two_edits_are_found(spark):
    draw = random.Random(4)
    titles = {"", "a", "é", "🎬", "ab", "Crash (1999)", "Crash (1998)", "Crahs (1999)", "rash (1999)!"}
    for _ in range(60):  # made-up titles over few letters, and changed copies of them
        title = "".join(draw.choice("aé🎬 ") for _ in range(draw.randrange(14)))
        titles.add(title)
        for _ in range(4):
            at = draw.randrange(len(title) + 1)
            title = title[:at] + draw.choice(["", "b", "é"]) + title[at + draw.randrange(2):]
            titles.add(title)
    found = rows_of(spelling.near_equal_titles(spark.createDataFrame([(t,) for t in [*titles, "a", None]], "title string")))
    expected = [(*sorted(pair), n) for pair in combinations(titles, 2) if (n := edits(*pair)) <= 2]
    assert found == sorted(expected, key=str)


def test_keys_of_titles_are_not_sent_whole_to_every_task(spark, scratch_dir):
    path = f"{scratch_dir}/test-few-titles"  # a stored table, so that Spark knows how small it is
    spark.createDataFrame([("Crash (1999)",), ("Crash (1998)",)], "title string").write.parquet(path)
    found = spelling.near_equal_titles(spark.read.parquet(path))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert rows_of(found) == [("Crash (1998)", "Crash (1999)", 1)]


@pytest.fixture(scope="module")
def liked_titles() -> dict[str, set[int]]:
    """Made-up likers: titles of very different popularity, with ties."""
    draw = random.Random(6)
    found = {f"t{i}": {int(draw.random() ** 2 * 300) for _ in range(draw.choice([1, 2, 3, 20, 40, 200]))} for i in range(70)}
    return found | {"alone": {999}, "twin": set(found["t3"]), "all": set(range(300))}


def expected_neighbours(liked: dict[str, set[int]], k: int) -> set[tuple]:
    found = set()
    for a in liked:
        similar = {b: len(liked[a] & liked[b]) / len(liked[a] | liked[b]) for b in liked if b != a and liked[a] & liked[b]}
        for b, s in similar.items():
            rank = 1 + sum(other > s for other in similar.values())
            if rank <= k:
                found.add((a, b, len(liked[a] & liked[b]), s, rank))
    return found
