"""Which lines of an extract file become rows, and what their fields become."""

from citescope import schemas
from citescope.sources.jsonl import parse_extract_lines, quarantine_lines

# Made-up lines, several of them deliberately malformed.
ROWS = {
    1: '{"pubid": "a", "times_cited": 12.0, "score": "12d", "latitude": "0x1p3"}',
    2: '{"pubid": "b", "times_cited": "1e3", "score": "NaN", "longitude": -1.5e1}',
    3: '{"pubid": "c", "concept": "vaccines", "research_orgs": ["g1", null]}',
    4: '  {"pubid": "d", "times_cited": 1.5}  ',
}
MALFORMED = {5: '{"pubid": "d"}, {"pubid": "e"}]', 6: '{"pubid": "f"', 7: '{"pubid": "g"} x', 8: "[1]", 9: '{"pubid": "h"}, 1'}


def test_every_line_is_a_row_or_quarantined_or_blank(spark):
    lines = [(i, "f.jsonl", text) for i, text in {**ROWS, **MALFORMED, 10: " ", 11: ""}.items()]
    df = spark.createDataFrame(lines, schemas.EXTRACT_LINES)
    rows = {r.line_id: r for r in parse_extract_lines(df).collect()}
    assert set(rows) == set(ROWS)
    assert {r.line_id for r in quarantine_lines(df).collect()} == set(MALFORMED)
    assert (rows[1].times_cited, rows[1].score, rows[1].latitude) == (12, None, None)
    assert rows[2].times_cited == 1000 and rows[2].score != rows[2].score and rows[2].longitude == -15.0
    assert rows[3].concept is None and rows[3].research_orgs == ["g1", None]
    assert rows[4].times_cited is None
