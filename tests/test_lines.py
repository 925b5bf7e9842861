"""Strict reading of JSON lines. All lines are made up for the test, most of them broken on purpose."""

from pitwall.operators.storage import TableStore
from pitwall.plans.feeds import load_result_lines
from pitwall.sources.lines import parse_lines

SOUND = {
    '{"id":7,"name":"a"}': (7, "a"),
    ' {"name":"say \\"hi\\"","id":null,"more":[1]}\t': (None, 'say "hi"'),
    '{"id":"\\\\N","name": "\\\\N"}': (None, None),
    '{"name":"a:\\\\N","id":1}': (1, "a:\\N"),
    "{}": (None, None),
}
BROKEN = ['{"id":7', '{"id":7}}', '{"id":7} x', '{"id":7},{"id":8}', '[{"id":7}]', "{'id':7}", "null", "7", "",
          '{"id":"n/a"}', '{"id":"7"}', '{"id":1.5}', '{"id":99999999999}', '{"id":""}', '{"id":7,"name":"a}']


def test_sound_lines_give_values_and_broken_ones_their_text(spark):
    lines = spark.createDataFrame([(t, t) for t in [*SOUND, *BROKEN]] + [(None, None)], "id_text string, line string")
    rows = parse_lines(lines, "id INT, name STRING").collect()
    got = {r.id_text: tuple(r)[1:] for r in rows}
    assert len(rows) == len(SOUND) + len(BROKEN) + 1
    assert got == ({t: (*v, None) for t, v in SOUND.items()} | {t: (None, None, t) for t in BROKEN}
                   | {None: (None, None, "")})


def test_repaired_delivery_replaces_its_broken_lines(spark, tmp_root):
    def load(*lines):
        return {tuple(r) for r in load_result_lines(
            spark.createDataFrame(lines, "file_date string, line string"), TableStore(spark, tmp_root)).collect()}

    good, bad = '{"resultId":1,"raceId":2,"driverId":3,"position":4}', '{"resultId":5,"raceId":2'
    assert load(("2024-01-31", good), ("2024-01-31", bad), ("2024-02-29", bad)) == {
        ("2024-01-31", 1, 2, 3, 4, None), ("2024-01-31", None, None, None, None, bad),
        ("2024-02-29", None, None, None, None, bad)}
    assert load(("2024-01-31", good), ("2024-01-31", bad + "}")) == {
        ("2024-01-31", 1, 2, 3, 4, None), ("2024-01-31", 5, 2, None, None, None)}
    kept = TableStore(spark, tmp_root).read("quarantine", "result_lines", "broken_line string, file_date string")
    assert [tuple(r) for r in kept.collect()] == [(bad, "2024-02-29")]
