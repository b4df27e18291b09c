"""Micro-batch tests for streaming tables: late data, duplicates, and a crash before commit."""

import pytest
from pyspark.errors import StreamingQueryException

from creditloom.streaming.ledgers import StreamingReconciliation
from creditloom.streaming.process import StageCounts
from creditloom.streaming.records import PriceRaises
from tests.support import assert_rows, rows_of, table


class CrashingStageCounts(StageCounts):
    """Fails after merging a batch into the table but before Spark commits it to the checkpoint."""

    def merge(self, batch_df, batch_id):
        super().merge(batch_df, batch_id)
        raise RuntimeError("simulated crash")


def test_batch_replayed_after_crash_is_counted_once(spark, tmp_path, out):
    input_dir = str(tmp_path / "inbox")

    def append_events(*event_ids):
        events = [{"event_id": event_id} for event_id in event_ids]
        defaults = dict(
            stage="APPLY", ts="2024-03-01 10:30:00", logged_at="2024-03-01 10:30:01"
        )
        events_df = table(spark, "process_event", events, **defaults)
        events_df.write.mode("append").parquet(f"{input_dir}/process_event")

    def process_available(stream):
        stream.follow(input_dir, availableNow=True).awaitTermination()
        return stream.read()

    append_events(1, 2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        process_available(CrashingStageCounts(spark, out))
    append_events(2, 3)
    assert_rows(
        process_available(StageCounts(spark, out)),
        [("2024-03-01 10:00:00", "APPLY", 3, 0)],
    )


def test_price_raise_is_inserted_updated_by_late_approval_and_removed(spark, out):
    stream = PriceRaises(spark, out)

    def merge_approval(batch_id, day, rate):
        approval = {
            "application_id": batch_id,
            "biz_date": f"2024-03-0{day}",
            "annual_rate": rate,
        }
        defaults = dict(customer_id=1, product="A", status="APPROVED")
        stream.merge(
            stream.prepare(table(spark, "credit_application", [approval], **defaults)),
            batch_id,
        )
        raises_df = stream.read().select("change_bp")
        assert rows_of(stream.table.compact(), "change_bp") == rows_of(raises_df)
        return raises_df

    assert_rows(merge_approval(0, day=1, rate="0.12"), [])
    assert_rows(merge_approval(1, day=5, rate="0.18"), [("600.00",)])
    assert_rows(merge_approval(2, day=3, rate="0.17"), [("100.00",)])
    assert_rows(merge_approval(3, day=6, rate="0.18"), [])


def test_unmatched_entry_is_retracted_when_counterpart_arrives(spark, out):
    stream = StreamingReconciliation(spark, out)

    def merge_postings(batch_id, left_times, right_times):
        ledger_dfs = [
            table(
                spark,
                name,
                [{"posted_at": time} for time in times],
                application_id=1,
                amount=5,
            )
            for name, times in (
                ("ledger_left", left_times),
                ("ledger_right", right_times),
            )
        ]
        stream.merge(stream.prepare(*ledger_dfs), batch_id)
        stream.table.compact()
        return stream.read().select("outcome")

    noon = "2024-03-01 12:00:00"
    next_noon = "2024-03-02 12:00:00"
    assert_rows(
        merge_postings(0, [noon], [f"{next_noon}.000001"]),
        [("LEFT_ONLY",), ("RIGHT_ONLY",)],
    )
    for _ in range(2):
        assert_rows(
            merge_postings(1, [noon], [next_noon]), [("MATCH",)] * 2 + [("RIGHT_ONLY",)]
        )
    assert_rows(merge_postings(2, [noon], []), [("MATCH",)] * 3 + [("RIGHT_ONLY",)])
