"""As-of lookup across time buckets against brute force."""

import datetime as dt
import random

from sluice.operators.asof import latest_before

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_latest_event_at_or_before_each_probe(spark):
    rnd = random.Random(7)
    # made-up arrivals of three keys over ten hours, and probes at random times
    events = [(rnd.choice("abc"), T0 + dt.timedelta(minutes=rnd.randrange(600))) for _ in range(300)]
    probes = [(i, rnd.choice("abcd"), T0 + dt.timedelta(minutes=rnd.randrange(-30, 660))) for i in range(200)]
    ev = spark.createDataFrame(events, "k string, t timestamp")
    pr = spark.createDataFrame(probes, "id long, k string, t timestamp")
    got = {r["id"]: r["arrived"] for r in latest_before(ev, pr, ["k"], "t", "arrived", bucket_seconds=1800).collect()}
    for i, k, t in probes:
        before = [e for kk, e in events if kk == k and e <= t]
        want = max(before) if before else None
        have = got[i]
        assert (have is None and want is None) or have.astimezone(dt.timezone.utc) == want, (i, k, t)
