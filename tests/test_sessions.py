"""Visits from a stream of page views against a plain reading of all rows."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest

from roaskit.streaming import sessions


def _expected(rows) -> list[tuple]:
    by_visitor, found = defaultdict(set), []
    for r in rows:
        by_visitor[r.visitor_id].add(tuple(r))
    for visitor, views in by_visitor.items():
        visits = []
        for view in sorted(views, key=lambda v: v[1]):
            if not visits or view[1] - visits[-1][-1][1] > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(view)
        for visit in visits:
            clicks = sorted((at, campaign) for _, at, _, campaign, _ in visit if campaign)
            found.append((visitor, visit[0][1], visit[-1][1], len(visit), clicks[0][1] if clicks else None, len({v[4] for v in visit} - {None})))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_all_rows_at_once(spark, data_root, tmp_path, folder):
    """The rows arrive shuffled and some of them again, in files read over two runs of the stream."""
    views = spark.read.parquet(os.path.join(data_root, folder, "site_visits.parquet"))
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    for part in (views.sample(0.6, seed=2), views):
        part.repartition(3).write.mode("append").parquet(source)
        sessions.start_visit_sessions(spark, source, out, state, files_per_batch=2).awaitTermination()
    assert sorted(map(tuple, sessions.visits(spark, out).collect())) == _expected(views.collect())
