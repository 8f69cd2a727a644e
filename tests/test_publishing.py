"""Messages are published exactly once, whatever a crash left behind."""

from collections import Counter

import pytest

from sluice.plans import delivery
from sluice.schema import MESSAGE_KEY
from sluice.streaming.publishing import append_messages, publish_once, published_messages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_missed_message_is_recovered_once(spark, data_dir, folder):
    root = str(data_dir / folder)
    got = Counter((r[0], r[1], r[2]) for r in delivery.recover_missed_messages(spark, root).collect())
    audit = delivery.audit_delivery(spark, root).where("status in ('lost', 'waiting')").select(*MESSAGE_KEY)
    assert got == Counter({tuple(r): 1 for r in audit.collect()}) and got


def test_batch_that_is_out_in_part(spark, tmp_path):
    # made-up messages, of which equal ones count separately
    rows = spark.createDataFrame([("t", "same", "in", 0, i) for i in range(50)], "topic string, value string, source_topic string, source_partition int, source_offset long")
    sink, ledger = {"path": str(tmp_path / "topics")}, str(tmp_path / "ledger")
    append_messages(rows.where("source_offset % 3 = 0"), sink)
    for _ in range(2):
        publish_once(rows, sink, ledger, ["t"], batches=3)
        out = published_messages(spark, sink, ["t"]).collect()
        assert sorted(r.source_offset for r in out) == list(range(50))
