"""Location history from scans that arrive late, twice and over several runs.  The scans are made up for the tests."""

import datetime as dt
import random

from cartonyard.streaming import locations

from .helpers import rows_of

SCHEMA = "event_id long, serial_no string, event_ts timestamp_ntz, shelve string"


def at(hour):
    return dt.datetime(2022, 5, 1) + dt.timedelta(hours=hour)


def history(events, known):
    """Event by event in order of time."""
    rows = {}
    for event_id, serial, when, shelf in sorted(set(events), key=lambda e: (e[2], e[0])):
        if serial in known and shelf is not None:
            own = rows.setdefault(serial, [])
            if own and own[-1][2] == shelf:
                own[-1][5] += 1
            else:
                if own:
                    own[-1][4] = when
                own.append([serial, len(own) + 1, shelf, when, None, 1])
    return rows_of(row for own in rows.values() for row in own)


def test_late_scans_correct_stored_stays(spark, scratch):
    cartons = spark.createDataFrame([("C1",), ("C2",), ("C3",)], "runningno string")
    random_ = random.Random(5)
    others = [(i, random_.choice(["C2", "C3", "unknown"]), at(random_.randrange(30)), random_.choice(["A1", "B2", None])) for i in range(10, 90)]
    first = [(1, "C1", at(1), "A1"), (2, "C1", at(5), "A1"), (3, "C1", at(6), "B2"), (4, "C1", at(7), "A1"), *others[:50]]
    late = [(5, "C1", at(3), "B2"), (2, "C1", at(5), "A1"), *others[40:]]
    seen = []
    for events, stays_of_c1 in ((first, 3), (late, 5)):
        random_.shuffle(events)
        for part in range(3):
            spark.createDataFrame(events[part::3], SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/events")
        seen += events
        got = locations.carton_location_history(spark, scratch + "/events", cartons, scratch + "/state", files_per_batch=1)
        rows = rows_of(got.collect())
        assert rows == history(seen, {"C1", "C2", "C3"})
        assert sum(row[0] == "C1" for row in rows) == stays_of_c1
    again = locations.replayed_history(spark, spark.read.parquet(scratch + "/events"), cartons, scratch + "/state", at(4), at(20))
    assert rows_of(again.collect()) == rows
