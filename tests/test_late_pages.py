"""Late pages against a replay of the landing runs one by one; the log is made up for the test."""

import random
from datetime import datetime, timedelta

import pytest

from geoledger.streaming.arrivals import ARRIVAL_SCHEMA, ArrivalStream, late_pages

START, LATENESS = datetime(2026, 3, 1), timedelta(hours=6)


def replay(rows):
    """Judge extracts run by run, as they land."""
    pages, newest, judged, late = {}, {}, {}, []
    for batch in sorted({row[5] for row in rows}):
        landed = [row for row in rows if row[5] == batch]
        for number, source, extract, file, fetched, _ in landed:
            if (source, extract) in judged:
                late.append((number, source, extract, file, fetched, batch, judged[source, extract]))
            pages.setdefault((source, extract), []).append(fetched)
            newest[source] = max(newest.get(source, fetched), fetched)
        for (source, extract), times in pages.items():
            if (source, extract) not in judged and newest[source] - LATENESS > max(times):
                judged[source, extract] = batch
    return sorted(late)


def made_log(seed):
    random.seed(seed)
    rows = []
    for extract in range(25):
        begun = START + timedelta(hours=random.randint(0, 90))
        for page in range(random.randint(1, 5)):
            fetched = begun + timedelta(minutes=random.choice([page, 60 * page, 360]))
            for _ in range(random.choice([1, 1, 2])):
                landed = (fetched + timedelta(hours=random.choice([1, 1, 2, 9, 40]))).replace(minute=0)
                rows.append((len(rows), random.choice("ab") if extract == 0 else "ab"[extract % 2], f"e{extract}", f"p{page}", fetched, landed))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_replay(spark, seed):
    rows = made_log(seed)
    wanted = replay(rows)
    assert wanted and sorted(map(tuple, late_pages(spark.createDataFrame(rows, ARRIVAL_SCHEMA)).collect())) == wanted


def test_restarts_and_file_splits_change_nothing(spark, scratch):
    rows = made_log(4)
    random.shuffle(rows)
    for part in range(3):
        spark.createDataFrame(rows[part::3], ARRIVAL_SCHEMA).repartition(part + 1).write.mode("append").parquet(f"{scratch}/log")
        stream = ArrivalStream(spark, f"{scratch}/log", f"{scratch}/state", max_files_per_trigger=1)  # each time a new one
        stream.run_available()
    stream.run_available()
    assert sorted(map(tuple, stream.late_pages().collect())) == replay(rows)


def test_empty_log(spark):
    assert late_pages(spark.createDataFrame([], ARRIVAL_SCHEMA)).count() == 0
