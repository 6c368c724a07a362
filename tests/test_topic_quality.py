"""Topic reports on hand-made hostile payloads."""

import pytest

from podium.plans import enrichment

# Made-up message payloads for the test: repeated keys, nested values, huge numbers,
# a control character, JSON literals and an empty object.
PAYLOADS = [
    '{"sport":"A","sport":"B"}',
    '{"athlete_id": 12345678901234567890123}',
    '{"sport": {"x": [1,2]}}',
    "\x00",
    '{"medal":"nan"}',
    "null",
    '"str"',
    "{}",
    None,
    '{"Athlete_ID": "7", "edition_id": 3.0, "isTeamSport": "True"}',
]


@pytest.fixture()
def messages(spark):
    rows = [(i, 0, None, None if p is None else bytearray(p.encode())) for i, p in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp, value binary")


def test_decode_reads_values_as_text(messages):
    rows = enrichment.decode_messages(messages, keep=("offset",)).collect()
    by_offset = {r.offset: r for r in rows}
    assert len(rows) == len(PAYLOADS)
    assert by_offset[1].athlete_id == "12345678901234567890123"
    assert by_offset[2].sport == '{"x":[1,2]}'
    assert by_offset[4].medal is None
    assert by_offset[9].athlete_id is None and by_offset[9].edition_id == "3.0" and by_offset[9].isTeamSport == "True"
