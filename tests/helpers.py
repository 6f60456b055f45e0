"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from epiboard import schemas

T0 = dt.datetime(2022, 4, 1, 0, 0, 0)


def topic_log(spark, values, topic="city_data", partition=0, first_offset=0, start=T0):
    """A topic log holding ``values`` in order, one second apart."""
    rows = [(topic, partition, first_offset + i, start + dt.timedelta(seconds=i), v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TOPIC_LOG)


def pages(spark, htmls, date_id="20220401"):
    rows = [(i + 1, f"https://example.invalid/p{i}", date_id, T0, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, schemas.AREA_PAGES)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
