"""Tests for as-of joins against document versions, with hand-computed expected results."""

from concordex.operators.history import with_version_as_of
from tests.support.frames import assert_same_rows, create_df, settings
from tests.support.odd_tables import timestamp_at

OLD = "a b c d e f"
PASSING = "k l m n o"
NEW = "p q r s t"


def test_as_of_join_handles_document_versions_spanning_partitions(spark, no_broadcasts):
    schema = "doc_id BIGINT, version_no BIGINT, change_id BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP"
    versions_df = create_df(
        spark,
        schema,
        [
            (1, k, -k, timestamp_at(3 * k), timestamp_at(3 * k + 2))
            for k in range(1, 500)
        ],
    )
    queries_df = create_df(
        spark,
        "doc_id BIGINT, time TIMESTAMP",
        [(1, timestamp_at(minute)) for minute in range(1500)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_version_as_of(queries_df, versions_df, "time").select(
            "time", "version_no"
        )
        assert_same_rows(
            result_df,
            [
                (timestamp_at(minute), minute // 3)
                for minute in range(3, 1500)
                if minute % 3 < 2
            ],
        )
