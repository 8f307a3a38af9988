"""Templates, anomalies and the level classifier on small built logs with known answers.

The built log lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from loglens.operators import anomalies, classifier, incidents
from loglens.operators.structure import structure_log_lines

LINES_SCHEMA = "host string, file_path string, byte_offset long, line string, received_at timestamp_ntz"
FILES_SCHEMA = "file_path string, host string, service string, log_date date, rotation int, codec string, arrived_at timestamp_ntz"


def _lines(spark, rows):
    return structure_log_lines(spark.createDataFrame(rows, LINES_SCHEMA))


def _row(i, text, host="h1", path="/logs/h1/app.2026-03-02.0.log"):
    return (host, path, i * 100, text, dt.datetime(2026, 3, 2, 12, 0))


def test_anomalies_flag_the_planted_storm_only(spark):
    rows, files, i = [], [], 0
    for day in range(1, 8):
        path = f"/logs/h1/app.2026-03-0{day}.0.log"
        files.append((path, "h1", "api", dt.date(2026, 3, day), 0, "none", None))
        errors = 30 if day == 5 else 1
        for k in range(40):
            level = "ERROR" if k < errors else "INFO "
            rows.append(("h1", path, i, f"10:0{k % 10}:{k:02d}.000 [t-1] {level} a.B$ - event {k}",
                         dt.datetime(2026, 3, day, 11, 0)))
            i += 1
    logs = _lines(spark, rows)
    files_df = spark.createDataFrame(files, FILES_SCHEMA)
    flagged = anomalies.error_rate_anomalies(logs, files_df, interval_s=600).collect()
    assert [(r["host"], r["log_date"], r["n_errors"]) for r in flagged] == [("h1", dt.date(2026, 3, 5), 30)]


def test_classifier_learns_levels_from_words(spark):
    rows, i = [], 0
    vocab = {"ERROR": "failed crashed exception", "WARN ": "slow retrying degraded", "INFO ": "started served ok"}
    for rep in range(60):
        for level, words in vocab.items():
            rows.append(_row(i, f"10:00:00.000 [t-1] {level} a.B$ - request {words} {rep}"))
            i += 1
    rows.append(_row(i, "10:00:00.000 [t-1] FATAL a.B$ - request failed exception"))
    rows.append(_row(i + 1, "\tat request crashed exception"))
    logs = _lines(spark, rows)
    model, accuracy = classifier.train_level_classifier(logs)
    assert accuracy > 0.95
    got = {r["byte_offset"]: r["predicted_level"] for r in classifier.predict_levels(model, logs).collect()}
    assert got == {i * 100: "ERROR", (i + 1) * 100: "ERROR"}


EVENTS_SCHEMA = "event_id long, host string, logged_at timestamp_ntz, level string, message string"


def made_up_events():
    """Twelve days of two hosts with one error an hour; host h1 has a storm over midnight and one a day later."""
    storms = {dt.datetime(2026, 3, 5, 23): "link to {} lost", dt.datetime(2026, 3, 6, 0): "link to {} lost", dt.datetime(2026, 3, 7, 9): None}
    rows = []
    for host in ("h1", "h2"):
        for hour in range(12 * 24):
            start = dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)
            storm = host == "h1" and start in storms
            for k in range(20):
                error = k < (15 if storm else 1)
                text = storms[start] if storm and error and k else "disk slow" if error else "all is well"
                rows.append((len(rows), host, start + dt.timedelta(minutes=3 * k), "ERROR" if error else "INFO", text and text.format(("york", "kent", "bath")[k % 3])))
    return [*rows, (-1, "h1", None, "ERROR", "no time"), (-2, "h1", dt.datetime(2026, 3, 5, 23), "error", "lower case"), (-3, "h2", dt.datetime(2026, 3, 5, 23), None, None)]


def test_incidents_join_hours_and_name_their_template(spark):
    found = incidents.incident_report(spark.createDataFrame(made_up_events(), EVENTS_SCHEMA))
    rows = sorted(map(tuple, found.collect()))
    assert rows == [
        ("h1", dt.datetime(2026, 3, 5, 23), dt.datetime(2026, 3, 6, 1), 30, "link to <*> lost", 28),
        ("h1", dt.datetime(2026, 3, 7, 9), dt.datetime(2026, 3, 7, 10), 15, "disk slow", 1),
    ]
    assert incidents.incident_report(spark.createDataFrame([], EVENTS_SCHEMA)).collect() == []
